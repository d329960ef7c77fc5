import numpy as np

from strata.llm import repeated_bytes


def without_repeats(docs, length):
    """Every string of every text looked up among all earlier ones."""
    seen, results = set(), []
    for _, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=int)
        for start in range(len(data) - length + 1):
            part = data[start:start + length]
            if part in seen:
                gone[start + 1:start + length + 1] = 1
            seen.add(part)
        kept = bytes(byte for byte, out in zip(data, gone[1:]) if not out)
        results.append((len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), kept))
    return results


def made_up_texts():
    """Texts put together from few parts, so that many strings repeat."""
    draw = np.random.default_rng(19)
    words = ["".join(draw.choice(list("abcdé"), draw.integers(1, 7))) for _ in range(400)]
    parts = [" ".join(draw.choice(words, draw.integers(5, 40))) for _ in range(25)]
    texts = []
    for _ in range(120):
        own = [parts[draw.integers(25)] if draw.random() < 0.5 else " ".join(draw.choice(words, draw.integers(1, 30)))
               for _ in range(draw.integers(0, 6))]
        texts.append(" ".join(own))
    texts += [None, "", "x" * 99, "x" * 100, "x" * 450, "ab" * 200, "\x00" * 130, "\x00" * 300, texts[3], texts[3], texts[5]]
    return list(zip(draw.permutation(len(texts)).tolist(), texts))


def test_equal_to_looking_up_every_string(spark):
    docs = made_up_texts()
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, n_bytes int")
    found = {row.doc_id: row for row in repeated_bytes.remove_repeats(table.repartition(4)).collect()}
    texts = dict(docs)
    for i, (size, removed, spans, kept) in enumerate(without_repeats(docs, 100)):
        row = found[i]
        left = (texts[i] or "").encode() if row.kept is None else bytes(row.kept)
        assert (row.n_bytes, row.n_removed, row.n_spans, left) == (size, removed, spans, kept), (i, texts[i])


def test_rows_without_id_and_repeated_rows(spark):
    text = "".join(map(str, range(90)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, "a" + text)], "doc_id long, text string")
    found = sorted(repeated_bytes.remove_repeats(docs).collect(), key=lambda row: row.doc_id or 0)
    assert [(row.doc_id, row.n_removed) for row in found] == [(None, len(text)), (4, 0), (4, 0), (5, len(text))]
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
