"""Orphan checks, gates and load audits."""

import datetime as dt

import pytest

from strata.operators import quality


def test_orphans_keep_their_columns_and_compare_ids_as_written(spark):
    lines = spark.createDataFrame([("A", 1), ("a", 2), ("A ", 3), ("B", 4), ("B", 4)], "order_ref string, line int")
    orders = spark.createDataFrame([("A", None), ("A", "again")], "order_id string, order_ref string")
    orphans = quality.find_orphans(lines, orders, "order_ref", "order_id")
    assert orphans.columns == lines.columns
    assert sorted(r.line for r in orphans.collect()) == [2, 3, 4, 4]


def test_null_child_keys_are_orphans_and_null_parents_match_nothing(spark):
    child = spark.createDataFrame([(1,), (None,), (2,), (2,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "pk int")
    got = sorted((r.k for r in quality.find_orphans(child, parent, "k", "pk").collect()), key=lambda v: v or -1)
    assert got == [None, 2, 2]
    counted = quality.orphan_counts(child, parent, "k", "pk").first()
    assert (counted.child_rows, counted.orphan_count) == (4, 3)


def test_orphans_plus_matched_rows_are_the_child_table(spark):
    child = spark.createDataFrame([(i % 11,) for i in range(100)], "k int")
    parent = spark.createDataFrame([(i,) for i in range(0, 11, 2)], "k int")
    orphans = quality.find_orphans(child, parent, "k", "k").count()
    matched = child.join(parent.distinct(), "k", "left_semi").count()
    assert orphans + matched == 100


def test_gate_no_orphans_raises_with_label_count_and_key(spark):
    child = spark.createDataFrame([("o1", "c9"), ("o2", "c9")], "order_id string, customer_id string")
    parent = spark.createDataFrame([("c1",)], "customer_id string")
    with pytest.raises(quality.GateError, match="orders -> customers failed: customer_id has no match in 2 rows"):
        quality.assert_no_orphans(child, parent, "customer_id", "customer_id", "orders -> customers")
    assert quality.assert_no_orphans(parent, parent, "customer_id", "customer_id", "self")


def test_gate_non_empty_names_every_empty_table(spark):
    full = spark.createDataFrame([(1,)], "a int")
    empty = full.where("a > 1")
    report = quality.non_empty_report({"full": full, "e1": empty, "e2": empty})
    assert {(r.table_name, r.row_count, r.passed) for r in report.collect()} == {
        ("full", 1, True), ("e1", 0, False), ("e2", 0, False)}
    with pytest.raises(quality.GateError, match="e1, e2"):
        quality.gate_non_empty({"full": full, "e1": empty, "e2": empty})


def test_load_audit_spots_reloaded_files(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [("f1", t1), ("f1", t1), ("f2", t1), ("f1", t2), ("f3", t2)], "_source_file string, _ingested_at timestamp")
    got = {(r._ingested_at, r.row_count, r.file_count, r.reloaded)
           for r in quality.load_audit({"t": df}).collect()}
    assert got == {(t1, 3, 2, False), (t2, 2, 2, True)}


def test_latest_load_report(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2026, 7, 1)
    a = spark.createDataFrame([(t1,), (t2,), (t2,)], "_ingested_at timestamp")
    b = spark.createDataFrame([(t1,)], "_ingested_at timestamp")
    got = {(r.table_name, r.latest_rows, r.passed)
           for r in quality.latest_load_report({"a": a, "b": b}, "2026-06-30 00:00:00").collect()}
    assert got == {("a", 2, True), ("b", 0, False)}


def test_latest_run_defaults_to_the_newest_load_day(spark):
    utc = dt.timezone.utc
    a = spark.createDataFrame([(dt.datetime(2026, 6, 29, 9, tzinfo=utc),), (dt.datetime(2026, 6, 30, 9, tzinfo=utc),)],
                              "_ingested_at timestamp")
    b = spark.createDataFrame([(dt.datetime(2026, 6, 29, 9, tzinfo=utc),)], "_ingested_at timestamp")
    assert quality.latest_run_start({"a": a, "b": b}) == dt.datetime(2026, 6, 30, tzinfo=utc)
    got = {(r.table_name, r.latest_rows, r.passed) for r in quality.latest_load_report({"a": a, "b": b}).collect()}
    assert got == {("a", 1, True), ("b", 0, False)}


def test_orphans_are_found_without_sorting_the_child_rows(spark, capsys):
    child = spark.createDataFrame([(None,), (1,), (1,), (2,)], "k long")
    orphans = quality.find_orphans(child, spark.createDataFrame([(1,), (1,), (None,)], "k long"), "k", "k")
    assert sorted(orphans.collect(), key=str) == [(2,), (None,)]
    orphans.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
