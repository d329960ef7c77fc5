"""Completeness filter, latest-version pick, order dates and conforming."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import order_date_from_text, utc_timestamp_from_text
from strata.operators.refine import (
    conform,
    dedupe_latest,
    latest_load_rows,
    rejected_rows,
    require_not_null,
)


def test_only_null_counts_as_missing(spark):
    df = spark.createDataFrame(
        [("a", 1.0), (None, 2.0), ("", float("nan")), ("  ", 3.0)], "k string, v double")
    kept = require_not_null(df, ["k", "v"]).collect()
    assert sorted(r.k for r in kept) == ["", "  ", "a"]
    assert require_not_null(df, []).count() == 4


def test_rejects_and_kept_rows_make_the_table(spark):
    df = spark.createDataFrame(
        [("o1", "c1"), (None, "c2"), ("o3", None), (None, None), ("o1", "c1")], "order_id string, customer_id string")
    rejected = {(r.order_id, r.customer_id, r.reason) for r in rejected_rows(df, ["order_id", "customer_id"]).collect()}
    assert rejected == {(None, "c2", "missing order_id"), ("o3", None, "missing customer_id"),
                        (None, None, "missing order_id, customer_id")}
    kept = require_not_null(df, ["order_id", "customer_id"])
    assert kept.count() + len(rejected) == df.count()


def test_dedupe_null_keys_and_null_orders(spark):
    df = spark.createDataFrame(
        [("k1", None, "x"), ("k1", None, "y"), (None, 1, "a"), (None, 2, "b"), ("k2", 5, "c"), ("k2", None, "d")],
        "k string, v int, payload string")
    out = {(r.k, r.v, r.payload) for r in dedupe_latest(df, ["k"], ["v"]).collect()}
    # One row per group; NULL ordering values lose; ties are broken the same way every run.
    assert out == {("k1", None, "y"), (None, 2, "b"), ("k2", 5, "c")}


def test_dedupe_is_idempotent_and_partition_independent(spark):
    rows = [(f"k{i % 7}", i % 5, f"p{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, payload string")
    once = dedupe_latest(df, ["k"], ["v"])
    twice = dedupe_latest(once, ["k"], ["v"])
    spread = dedupe_latest(df.repartition(13), ["k"], ["v"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())


def test_dedupe_keeps_a_column_named_like_its_helper(spark):
    df = spark.createDataFrame([("a", 1, 9), ("a", 2, 8)], "k string, v int, _version_rank int")
    assert dedupe_latest(df, ["k"], ["v"]).collect()[0]._version_rank == 8


def test_latest_load_rows_keeps_repeats_of_the_latest_load(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    df = spark.createDataFrame(
        [("o1", "p1", t1), ("o1", "p2", t2), ("o1", "p2", t2), ("o2", "p1", t1), (None, "p9", t2)],
        "order_id string, product_id string, _ingested_at timestamp")
    out = sorted((r.order_id, r.product_id) for r in latest_load_rows(df, "order_id").collect())
    assert out == [("o1", "p2"), ("o1", "p2"), ("o2", "p1")]


def test_order_date_from_text(spark):
    cases = {
        "2025-03-14T09:21:33Z": dt.date(2025, 3, 14),
        "2025-03-14 09:21:33": dt.date(2025, 3, 14),
        "2025-03-14T23:30:00-03:00": dt.date(2025, 3, 14),
        "2025-03-14T09:21:33.123+00:00": dt.date(2025, 3, 14),
        "2025-02-30T10:00:00": None,
        "2025-13-01 08:00:00": None,
        "2025-03-14T24:00:00": None,
        "31/12/2025 10:00": None,
        "N/A": None,
        "": None,
        "2025-03-14": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", order_date_from_text("t").alias("d")).collect()}
    assert got == cases


def test_order_date_does_not_follow_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = spark.createDataFrame([("2025-03-14T23:30:00Z",)], "t string")
        assert df.select(order_date_from_text("t")).first()[0] == dt.date(2025, 3, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_time_is_read_as_utc(spark):
    df = spark.createDataFrame([("2025-03-12T18:21:43.122Z",), ("2025-03-12T18:21:43",), ("bad",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(utc_timestamp_from_text("t"))).collect()]
    base = int(dt.datetime(2025, 3, 12, 18, 21, 43, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 122_000, base, None]


def test_conform_casts_adds_and_drops(spark):
    df = spark.createDataFrame([("c1", "2024-02-29", "2025-01-01T10:00:00", "x@example.com", "7"),
                                ("c2", "2024-02-30", "garbage", None, "x")],
                               "id string, signup string, updated string, email string, n string")
    schema = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("signup", T.DateType()),
        T.StructField("updated", T.TimestampType()), T.StructField("n", T.IntegerType()),
        T.StructField("tier", T.StringType()),
    ])
    out = conform(df, schema).collect()
    assert out[0].signup == dt.date(2024, 2, 29) and out[0].updated == dt.datetime(2025, 1, 1, 10)
    assert out[0].n == 7 and out[0].tier is None
    assert out[1].signup is None and out[1].updated is None and out[1].n is None
    assert conform(df, schema).columns == ["id", "signup", "updated", "n", "tier"]


def test_conform_strict_raises_on_bad_text(spark):
    import pytest
    df = spark.createDataFrame([("2024-02-30",)], "d string")
    schema = T.StructType([T.StructField("d", T.DateType())])
    assert conform(df, schema).first().d is None
    with pytest.raises(Exception):
        conform(df, schema, strict=True).collect()


def test_date_text_with_a_trailing_newline_is_no_date(spark):
    texts = spark.createDataFrame([("2025-03-14T09:21:33Z",), ("2025-03-14T09:21:33Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(order_date_from_text("t")).collect()] == [False, True]
