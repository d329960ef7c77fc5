"""Hard negatives against all inner products, on made-up vectors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives


@pytest.mark.parametrize("reach", [1, 20, 1 << 20, 1 << 28])
def test_packed_products_are_exact(reach):
    draw = np.random.default_rng(3)
    anchors, rows = draw.integers(-reach, reach, (5, 7)), draw.integers(-reach, reach // 2 + 1, (30, 7))
    assert np.array_equal(list(hard_negatives.packed_products(anchors, rows)), anchors @ rows.T)


def test_components_too_large_for_exact_products():
    with pytest.raises(ValueError):
        next(hard_negatives.packed_products(np.full((1, 4), 1 << 40), np.full((1, 4), 1 << 40)))


def mined(rows, anchors, k):
    for anchor, label, vector in anchors:
        scored = sorted((-int(vector @ v), i, name) for i, name, v in rows if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:k]:
            limit = -score
            fits = [(i, -s) for s, i, name in scored if name != label and 80 * limit <= -100 * s <= 100 * limit]
            for rank, (negative, own) in enumerate(fits[:k]):
                yield anchor, positive, rank + 1, negative, limit, own


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "PACKET_ANCHORS", 7)
    draw = np.random.default_rng(23)
    # Few values, so many equal scores.
    rows = [(i, int(draw.integers(3)), draw.integers(-2, 5, 4)) for i in range(200)]
    odd = [(300, None, [1, 1, 1, 1]), (None, 1, [9, 9, 9, 9]), (301, 1, None), (302, 1, [None, 9, 9, 9])]
    table = [(i, label, v.tolist()) for i, label, v in rows] + odd
    table.append(table[10])  # an exact repeat counts once
    vectors = spark.createDataFrame([(*row, "x") for row in table],
                                    "vec_id long, label int, vector array<long>, row string").repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=3)
    assert Counter(map(tuple, found.collect())) == Counter(mined(rows, rows[::10], 3))


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, 1, [2, 2]), (1, 1, [2]), (2, 2, [1, 1]), (3, 2, [])],
                                    "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 4, 4)]
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
