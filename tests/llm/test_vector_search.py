import numpy as np
from pyspark.sql import functions as F

from strata.llm import vector_search


def test_blocks_find_the_same_rows_as_all_products():
    draw = np.random.default_rng(17)
    rows = draw.integers(-20, 20, (1000, 6)).astype(float)  # few values, so many equal scores
    ids = draw.permutation(1000)
    query, found, scores = vector_search.search_blocks(ids, rows, ids[:40], rows[:40], 5)
    for i in range(40):
        products = sorted((-int(rows[i] @ row), int(name)) for row, name in zip(rows, ids) if name != ids[i])[:5]
        assert list(zip(-scores[query == i], found[query == i])) == products


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [3.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (None, [9.0, 9.0]), (7, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in found] == [(1, 1, 3), (2, 2, 3), (3, 7, 0)]
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [2]), (0, [2]), (0, [-1]), (1, [5]), (1, [5]), (2, [3]), (3, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") == 0, k=2).collect()
    assert sorted((row.rank, row.vec_id, row.score) for row in found) == [(1, 1, 10), (1, 3, -1), (2, 2, -3), (2, 2, 6)]


def test_each_group_has_one_part_and_one_packet_of_queries(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "PART_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_PACKET", 10)
    rows = np.random.default_rng(37).integers(-20, 20, (120, 4))
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 3 == 0, k=2)
    expected = {(i, rank + 1, name, -score) for i in range(0, 120, 3) for rank, (score, name) in enumerate(
        sorted((-int(rows[i] @ row), name) for name, row in enumerate(rows) if name != i)[:2])}
    assert {tuple(row) for row in found.collect()} == expected
    found.explain()
    groups = next(line for line in capsys.readouterr().out.splitlines() if "CoGroups" in line)
    assert groups.count("part#") >= 2 and groups.count("packet#") >= 2
