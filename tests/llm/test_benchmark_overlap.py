"""Passages shared with benchmark items, against a comparison of every run of words."""

import re

import numpy as np
import pytest

from strata.llm.benchmark_overlap import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def covered(text, items, window, shingle, containment):
    """Words of a text inside any item window, and the items found, by trying every place."""
    words, hit, named = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        part = min(shingle, size)
        for i in range(len(own) - size + 1 if own else 0):
            for place in range(len(words) - size + 1):
                same = [own[i + j:i + j + part] == words[place + j:place + j + part] for j in range(size - part + 1)]
                if sum(same) >= max(1, containment * len(same) - 1e-9):
                    hit.update(range(place, place + size))
                    named.add(item)
    return len(words), hit, {item for item in named if item is not None}


@pytest.mark.parametrize("window,shingle,containment", [(6, 3, 1.0), (6, 3, 0.5), (4, 4, 1.0), (5, 1, 0.6)])
def test_equals_trying_every_place(spark, window, shingle, containment):
    draw = np.random.default_rng(5)
    # Made up for the test: texts over few words, so runs often agree.
    texts = [" ".join(draw.choice(["Ab", "cd", "é1", "x"], draw.integers(0, 40))) for _ in range(60)]
    items = [(i, texts[i][3:60]) for i in range(8)] + [(3, "cd cd x"), (None, texts[9]), (20, None), (21, "?!"),
                                                       (22, "x"), (23, texts[0][3:60])]
    texts += [None, "", "AB-cd.x", texts[0], "漢字 " * 9]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)] + [(None, texts[1], "", 2)],
                                 "doc_id long, text string, items string, row int").repartition(3)
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"),
                                    window=window, shingle=shingle, containment=containment).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        n_words, hit, named = covered(texts[1 if row.doc_id is None else row.doc_id], items, window, shingle,
                                      containment)
        assert row.n_words == n_words and set(row["items"]) == named and len(row["items"]) == len(named)
        assert [i for start, end in row.spans for i in range(start, end)] == sorted(hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    row = find_benchmark_passages(docs, items.limit(0)).first()
    assert (row.doc_id, row.n_words, row.spans, row["items"]) == (1, 3, [], [])
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items).first()["items"] == ["q"]


def test_very_long_text(spark):
    text = "w0 " * 400_000 + " ".join(f"w{i}" for i in range(12)) + " w0" * 400_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(f"w{i}" for i in range(1, 12)))], "item_id long, text string")
    row = find_benchmark_passages(docs, items).first()
    assert row.n_words == 800_012 and [tuple(span) for span in row.spans] == [(400_001, 400_012)]
