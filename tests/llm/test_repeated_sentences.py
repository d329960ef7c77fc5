import re

import numpy as np

from strata.llm.repeated_sentences import RUN_WORDS, WORD_PLACES, remove_shared_sentences, word_run_hashes
from tests.llm.test_repeated_bytes import made_up_texts


def without_shared(docs, run, min_chars):
    """Every run looked up among all earlier ones."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        parts = re.split(r"(?<=[.!?,;:]\s)|(?<=\n)", text or "")
        gone = set()
        for i in range(len(parts) - run + 1):
            own = tuple(part.strip().lower() for part in parts[i:i + run])
            if sum(map(len, own)) >= min_chars:
                gone |= set(range(i, i + run)) if own in seen else set()
                seen.add(own)
        sentence = [i for i, part in enumerate(parts) for _ in part]
        dropped = {at for at, i in enumerate(sentence) if i in gone}
        words = list(re.finditer(r"\S+\s*", text or ""))
        for place in word_run_hashes([text or ""])[2] - WORD_PLACES:
            own = words[place:place + RUN_WORDS]
            key = " ".join(word[0].strip().lower() for word in own)
            dropped |= set(range(own[0].start(), own[-1].end())) if key in seen else set()
            seen.add(key)
        gone |= {sentence[at] for at in dropped}
        results[doc_id] = (len(parts), len(gone), "".join(c for at, c in enumerate(text or "") if at not in dropped))
    return results


def test_equal_to_looking_up_every_run(spark):
    docs = [(i, text and text.replace("d ", "d. ").replace("ab ", "ab\n")) for i, text in made_up_texts()]
    expected = without_shared(docs, 3, 20)
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 20
    rows = remove_shared_sentences(spark.createDataFrame(docs, "doc_id long, text string"), run=3, min_chars=20)
    assert {row.doc_id: (row.n_sentences, row.n_removed, row.text) for row in rows.collect()} == expected


def test_rows_without_id_and_repeated_rows(spark):
    text = "One shared sentence here. Another shared sentence here. And a third one that is shared."
    docs = spark.createDataFrame([(None, text, 1), (4, text, 1), (4, text, 1), (5, text + " Own end.", 1)],
                                 "doc_id long, text string, n_removed int")
    found = remove_shared_sentences(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_removed) for row in found] == [(None, 3), (4, 0), (4, 0), (5, 3)]
    assert remove_shared_sentences(docs.limit(0)).count() == 0


def test_long_passages_of_few_sentences(spark):
    draw = np.random.default_rng(29)

    def words(n):  # made-up words
        return " ".join("".join(draw.choice(list("abcdefgh"), 6)) for _ in range(n))

    one, two, inner = words(60) + ".", f"{words(30)}. {words(25)}.", words(50)
    chinese = "".join(map(chr, draw.integers(0x4E00, 0x9FA0, 70))) + "。"
    own = [words(20) for _ in range(6)]
    docs = [(0, one), (1, two), (2, f"{own[0]} {inner} {own[1]}"), (3, chinese), (4, one),
            (5, f"{own[2]}. {one} {own[3]}"), (6, f"{own[2][::-1]}. {two} {own[3][::-1]}"),
            (7, f"{own[4]} {inner} {own[5]}"), (8, chinese), (9, words(5) + "。" + chinese)]
    left = {row.doc_id: row.text for row in remove_shared_sentences(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()}
    assert [left[i] for i in range(4)] == [text for _, text in docs[:4]]
    assert left[4] == left[8] == "" and left[9] == docs[9][1][:-len(chinese)]
    assert left[5] == f"{own[2]}. {own[3]}" and left[6] == f"{own[2][::-1]}. {own[3][::-1]}"
    assert left[7].startswith(own[4]) and left[7].endswith(own[5]) and len(left[7].split()) <= 40 + 11


def test_every_passage_of_50_words_holds_a_run_wherever_it_stands():
    draw = np.random.default_rng(31)
    for _ in range(200):
        passage, before, after = (" ".join(map(str, draw.integers(0, 1000, n))) for n in (50, 30, 30))
        first, second = (set(word_run_hashes([text])[0].tolist()) for text in (
            f"{before} {passage} {after}", f"x{after} {passage} {before}"))
        assert first & second
