"""Ranked documents against scores of every document, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def ranking(docs, query, k):
    """(doc_id, score) of the best documents, scoring each of them."""
    counts = [(doc_id, terms_of(text)) for doc_id, text in docs]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    n_docs, n_words = len(counts), sum(own.total() for _, own in counts)
    found = []
    for doc_id, own in counts:
        m = 100 - 75 + (75 * own.total() * n_docs) // n_words
        score = 0
        for term, times in terms_of(query).items():
            df = sum(term in other for _, other in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += times * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
        if score > 0:
            found.append((-score, doc_id is None, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k]]


@pytest.mark.parametrize("part_bytes,bundle", [(1 << 24, 256), (400, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, part_bytes, bundle):
    monkeypatch.setattr(lexical_search, "PART_BYTES", part_bytes)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", bundle)
    draw = np.random.default_rng(11)
    vocabulary = [f"t{i}" for i in range(60)] + ["É", "漢字"]
    chance = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(draw.choice(vocabulary, n, p=chance / chance.sum()))

    docs = [(i, text(draw.integers(0, 50))) for i in range(300)]
    docs += [(400, docs[5][1]), (401, docs[5][1]), (401, docs[5][1]), (402, None), (403, "-"), (None, docs[5][1])]
    queries = [(i, text(12)) for i in range(9)] + [(8, docs[5][1]), (50, None), (51, "nowhere"), (None, "T1 t1, t9")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    got, expected = Counter(map(tuple, found)), Counter()
    for item, query in queries:
        expected.update((item, rank + 1, *row) for rank, row in enumerate(ranking(docs, query, 7)))
    assert got == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "two")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(row)[:3] for row in lexical_search.rank_documents(docs, items).collect()] == [("q", 1, "a")]
