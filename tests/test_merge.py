"""Upsert semantics, persisted through a warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import (
    AmbiguousMergeError,
    merge_into,
    replace_key_groups,
    upsert,
    upsert_latest,
)
from strata.sources.warehouse import scratch_warehouse

SCHEMA = "k int, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0] is None, t[0] or 0, t[1] or ""))


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "d"), (4, "e"), (None, "m")], SCHEMA)
    want = [(1, "a"), (2, "B"), (3, None), (4, "d"), (4, "e"), (None, "m"), (None, "n")]
    assert _rows(upsert(target, source, keys=["k"])) == want
    assert _rows(upsert(target, source, condition="target.k = source.k")) == want


def test_two_source_rows_for_one_target_row_is_refused(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, keys=["k"])
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, condition="target.k = source.k")


def test_extra_source_columns_are_ignored(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "b", 9)], "k int, v string, extra int")
    assert _rows(upsert(target, source, keys=["k"])) == [(1, "b")]


def test_merge_into_creates_then_upserts_and_survives_refusal(spark):
    wh = scratch_warehouse(spark, "merge_test")
    merge_into(wh, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == [(1, "a"), (2, "b")]
    merge_into(wh, spark.createDataFrame([(2, "B"), (3, "c")], SCHEMA), "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == [(1, "a"), (2, "B"), (3, "c")]
    with pytest.raises(AmbiguousMergeError):
        merge_into(wh, spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA), "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == [(1, "a"), (2, "B"), (3, "c")]


def test_upserting_unique_source_twice_changes_nothing(spark):
    wh = scratch_warehouse(spark, "merge_twice")
    src = spark.createDataFrame([(i, f"v{i}") for i in range(50)], SCHEMA)
    merge_into(wh, src, "silver", "t", keys=["k"])
    first = _rows(wh.scan("silver", "t"))
    merge_into(wh, src, "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == first


def test_replace_key_groups_swaps_whole_sets(spark):
    target = spark.createDataFrame([("o1", "p1"), ("o1", "p2"), ("o2", "p1")], "order_id string, product_id string")
    source = spark.createDataFrame([("o1", "p3"), ("o1", "p3"), ("o3", "p1")], "order_id string, product_id string")
    got = sorted(tuple(r) for r in replace_key_groups(target, source, "order_id").collect())
    assert got == [("o1", "p3"), ("o1", "p3"), ("o2", "p1"), ("o3", "p1")]


def test_upsert_latest_never_goes_back(spark):
    target = spark.createDataFrame([(1, 5, "new"), (2, 1, "old")], "k int, ver int, v string")
    source = spark.createDataFrame([(1, 3, "older"), (2, 4, "newer")], "k int, ver int, v string")
    got = sorted(tuple(r) for r in upsert_latest(target, source, ["k"], ["ver"]).collect())
    assert got == [(1, 5, "new"), (2, 4, "newer")]


def test_failed_snapshot_write_keeps_the_table(spark):
    from pyspark.sql import functions as F
    wh = scratch_warehouse(spark, "failed_write")
    wh.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), "silver", "t")
    # A made-up failure in the middle of the write.
    broken = spark.createDataFrame([(2, "b")], SCHEMA).withColumn(
        "v", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        merge_into(wh, broken, "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == [(1, "a")]


def _files_by_month(wh):
    files = {}
    for path in wh.scan("silver", "t").inputFiles():
        files.setdefault(path.split("_part=")[1][:7], set()).add(path)
    return files


def test_a_merge_rewrites_only_the_months_it_changes(spark):
    schema = "k int, v string, _ingested_at timestamp"
    wh = scratch_warehouse(spark, "merge_months")

    def rows(*values):
        return spark.createDataFrame([(k, v, dt.datetime(2025, month, 3)) for k, v, month in values], schema)

    def state():
        return sorted((r["k"], r["v"]) for r in wh.scan("silver", "t").collect())

    merge_into(wh, rows((1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 3)), "silver", "t", keys=["k"])
    before = _files_by_month(wh)
    # Key 3 leaves its month empty; key 5 is new.
    merge_into(wh, rows((3, "C", 4), (5, "e", 4)), "silver", "t", keys=["k"])
    after = _files_by_month(wh)
    assert state() == [(1, "a"), (2, "b"), (3, "C"), (4, "d"), (5, "e")]
    assert wh.scan("silver", "t").columns == ["k", "v", "_ingested_at"]
    assert sorted(after) == ["2025-01", "2025-03", "2025-04"]
    assert after["2025-01"] == before["2025-01"] and after["2025-03"] == before["2025-03"]

    merge_into(wh, rows((1, "A", 4)), "silver", "t", condition="target.k = source.k")
    assert state() == [(1, "A"), (2, "b"), (3, "C"), (4, "d"), (5, "e")]
    assert _files_by_month(wh)["2025-03"] == before["2025-03"]
    merge_into(wh, rows(), "silver", "t", keys=["k"])
    assert len(state()) == 5


def test_a_reader_sees_a_merge_wholly_or_not_at_all(spark, monkeypatch):
    schema = "k int, v string, _ingested_at timestamp"
    wh = scratch_warehouse(spark, "merge_seen")
    months = [dt.datetime(2025, month, 3) for month in range(1, 7)]
    old = spark.createDataFrame([(k, "old", month) for k, month in enumerate(months)], schema)
    new = spark.createDataFrame([(k, "new", dt.datetime(2025, 7, 3)) for k in range(6)], schema)
    merge_into(wh, old, "silver", "t", keys=["k"])

    def state():
        return sorted((r["k"], r["v"]) for r in wh.scan("silver", "t").collect())

    before, run_sql, seen = wh.scan("silver", "t"), spark.sql, []

    def read_around(statement, *args, **kwargs):
        seen.append(state())
        result = run_sql(statement, *args, **kwargs)
        seen.append(state())
        return result

    monkeypatch.setattr(spark, "sql", read_around)
    merge_into(wh, new, "silver", "t", keys=["k"])
    monkeypatch.undo()
    whole = [[(k, version) for k in range(6)] for version in ("old", "new")]
    assert [rows for i, rows in enumerate(seen) if not i or rows != seen[i - 1]] == whole
    # A query that was set up before the merge still reads what it was set up for.
    assert {r["v"] for r in before.collect()} == {"old"}


def test_a_merge_stopped_before_its_switch_changes_nothing(spark, monkeypatch):
    wh = scratch_warehouse(spark, "merge_stopped")
    merge_into(wh, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "silver", "t", keys=["k"])
    new, run_sql = spark.createDataFrame([(1, "A"), (3, "c")], SCHEMA), spark.sql

    def stop(statement, *args, **kwargs):
        if "VIEW" in statement:
            raise RuntimeError("stopped")
        return run_sql(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stop)
    with pytest.raises(RuntimeError):
        merge_into(wh, new, "silver", "t", keys=["k"])
    monkeypatch.undo()
    assert _rows(wh.scan("silver", "t")) == [(1, "a"), (2, "b")]
    merge_into(wh, new, "silver", "t", keys=["k"])
    assert _rows(wh.scan("silver", "t")) == [(1, "A"), (2, "b"), (3, "c")]


def test_merge_computes_its_source_once(spark):
    from strata.sources.warehouse import scratch_warehouse
    seen = spark.sparkContext.accumulator(0)

    def count(key):
        seen.add(1)
        return key

    wh = scratch_warehouse(spark, "merge_once")
    merge_into(wh, spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string"), "silver", "t", keys=["k"])
    key = F.udf(count, "long").asNondeterministic()
    source = spark.createDataFrame([(2, "new"), (3, "new")], "k long, v string").withColumn("k", key("k"))
    merge_into(wh, source, "silver", "t", keys=["k"], check=False)
    assert sorted(wh.scan("silver", "t").collect()) == [(1, "old"), (2, "new"), (3, "new")]
    assert seen.value == 2
