import numpy as np
import pytest

from strata.llm import near_copies
from strata.llm.components import connected_components


def shingles(text):
    words = [word for word in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if word]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in words]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components_of(docs):
    """Every pair compared, and links followed."""
    sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    root = {doc_id: doc_id for doc_id, _ in docs}
    links = [(a, b) for i, (a, left) in enumerate(sets) for b, right in sets[:i]
             if left and 100 * len(left & right) >= 75 * len(left | right)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return {doc_id: (len(own), root[doc_id]) for doc_id, own in sets}


def edited_texts():
    """Made-up texts with copies edited again and again, so that chains arise."""
    draw = np.random.default_rng(23)
    words = ["".join(draw.choice(list("abcdefgÄ"), 6)) for _ in range(500)]
    texts = [None, "", " \n", "one two", "One  two", "one two three four", "a b c d e", "A b c d\te", "a a a a a a a"]
    for _ in range(25):
        own = draw.choice(words, draw.integers(20, 120)).tolist()
        for _ in range(draw.integers(1, 14)):
            texts.append(" ".join(own))
            for _ in range(draw.integers(0, 3)):
                own[draw.integers(len(own))] = draw.choice(words)
    return list(zip(draw.permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize("at_once", [(512, 2048), (2, 3)])
def test_components_equal_comparing_every_pair(spark, monkeypatch, at_once):
    monkeypatch.setattr(near_copies, "OTHERS_AT_ONCE", at_once[0])
    monkeypatch.setattr(near_copies, "MEMBERS_AT_ONCE", at_once[1])
    docs = edited_texts()
    table = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, n_shingles int")
    found = near_copies.near_copy_groups(table.repartition(3)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == components_of(docs)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(7, text, "a"), (7, text, "a"), (3, text + " ", "b"), (None, text, None), (None, None, "c"), (8, "", "d"),
            (9, "another text of six words here", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {(row.doc_id, row.component_id) for row in kept.collect()} == {
        (None, "c"), (3, "b"), (8, "d"), (9, "e")}
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_unrelated_texts_without_own_ids_all_stay(spark):
    rows = [(None, "one two three four five six"), (None, "seven eight nine ten eleven twelve"),
            (None, "Seven eight nine ten eleven twelve"), (5, "red green blue white black grey"),
            (5, "north south east west up down")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.text.lower() for row in kept) == sorted({text.lower() for _, text in rows})


def test_long_paths_are_one_component(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
