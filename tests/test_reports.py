"""The as-of join against brute force, and groups that one task must not hold."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.columns import instant_from_text
from strata.operators.asof import asof_join
from strata.operators.reports import abandoned_carts, delivery_times, products_bought_together

START = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def feeds(spark):
    """Made-up orders and events; the key 'hot' has most of both."""
    draw = np.random.default_rng(7)

    def rows(n):
        keys = draw.choice(["hot", "a", "b", None], n, p=[0.7, 0.1, 0.1, 0.1])
        times = [None if draw.random() < 0.05 else START + dt.timedelta(hours=int(h)) for h in draw.integers(0, 240, n)]
        return [(i, None if k is None else str(k), t) for i, (k, t) in enumerate(zip(keys, times))]

    left, right = rows(200), rows(300)
    right += right[:50]  # delivered twice
    return (left, right, spark.createDataFrame(left, "id int, key string, at timestamp"),
            spark.createDataFrame(right, "event int, key string, seen timestamp"))


def latest_before(row, events):
    _, key, at = row
    fits = [(seen, event) for event, own, seen in events if key and own == key and at and seen and seen <= at]
    return max(fits, default=(None, None))


@pytest.mark.parametrize("slice_seconds", [3600, 86_400, 10 ** 9])
def test_asof_join_equals_brute_force(feeds, slice_seconds):
    left, right, left_rows, right_rows = feeds
    got = asof_join(left_rows, right_rows, on="key", left_time="at", right_time="seen", take=["event", "seen"],
                    slice_seconds=slice_seconds)
    assert got.columns == ["id", "key", "at", "event", "seen"]
    assert {row.id: (row.seen, row.event) for row in got.collect()} == {row[0]: latest_before(row, right) for row in left}


def test_one_key_is_spread_over_tasks(spark, feeds):
    _, _, left_rows, right_rows = feeds
    hot = [df.where("key = 'hot'") for df in (left_rows, right_rows)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = asof_join(*hot, on="key", left_time="at", right_time="seen", take=["event"])
        assert got.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set(setting, before)


def test_asof_join_of_empty_tables(feeds):
    _, _, left, right = feeds
    names = dict(on="key", left_time="at", right_time="seen", take=["event"])
    assert asof_join(left.limit(0), right, **names).count() == 0
    assert asof_join(left, right.limit(0), **names).where("event is null").count() == left.count()


@pytest.mark.parametrize("text,instant", [
    ("2026-03-01T10:00:00Z", "2026-03-01 10:00:00"), ("2026-03-01 10:00:00.1234567", "2026-03-01 10:00:00.123456"),
    ("2026-03-01T10:00:00-03:30", "2026-03-01 13:30:00"), ("2026-03-01T00:00:00+23:59", "2026-02-28 00:01:00"),
    ("2026-02-30T10:00:00", None), ("2026-03-01", None), ("2026-03-01T10:00:00Z ", None), ("", None), (None, None),
])
def test_instants(spark, text, instant):
    row = spark.createDataFrame([(text,)], "t string").select(instant_from_text("t").cast("string")).first()
    assert row[0] == instant


@pytest.mark.parametrize("basket_products", [1, 3, 1000])
def test_large_baskets_are_paired_in_parts(spark, basket_products):
    baskets = {"big": range(12), "two": (3, 7), "one": (3,), "unknown": (1, 2)}
    lines = spark.createDataFrame([(o, f"p{p:02}") for o, ps in baskets.items() for p in ps] * 2 + [("two", None)],
                                  "order_id string, product_id string")
    orders = spark.createDataFrame([("big",), ("two",), ("one",), ("none",)], "order_id string")
    got = {(r.product_a, r.product_b): (r.orders_both, r.orders_a, r.orders_b)
           for r in products_bought_together(orders, lines, basket_products).collect()}
    held = {p: 1 + (p in (3, 7)) + (p == 3) for p in range(12)}
    assert got == {(f"p{a:02}", f"p{b:02}"): (1 + ((a, b) == (3, 7)), held[a], held[b])
                   for a in range(12) for b in range(a + 1, 12)}


def test_delivery_times_fall_on_an_order(spark):
    # Ten made-up orders delivered after 1 to 10 hours, one never, one without a time of placement.
    placed = [(f"o{h}", " Web", "2026-01-31T23:30:00Z") for h in range(1, 12)] + [("o12", None, "soon")]
    orders = spark.createDataFrame(placed, "order_id string, channel string, order_timestamp string")
    records = [(f"o{h}", "delivered", f"2026-02-01T{h - 1:02}:30:00") for h in range(1, 11)]
    records += [("o1", "delivered", "2026-03-01T00:00:00"), ("o2", "paid", "2026-01-31T23:40:00"),
                ("o12", "delivered", "2026-02-01T00:00:00")]
    bronze = spark.createDataFrame(records + records, "order_id string, order_status string, updated_at string")
    got = {tuple(row) for row in delivery_times(orders, bronze).collect()}
    assert got == {(dt.date(2026, 1, 1), "web", 11, 10, 5.0, 9.0), (None, None, 1, 0, None, None)}


def test_abandoned_carts_and_later_orders(spark):
    def event(number, session, product, customer, kind, minute):
        return (f"e{number}", session, product, customer, kind, f"2026-01-01T10:{minute:02}:00")

    clicks = spark.createDataFrame([
        event(1, "s1", "p1", "c1", "ADD_TO_CART", 5), event(2, "s1", "p1", "c1", "page_view", 9),
        event(3, "s1", "p2", "c1", "add_to_cart", 5), event(4, "s1", "p2", "c1", "remove_from_cart", 6),
        event(5, "s2", "p1", None, "add_to_cart", 7), event(6, "s3", "p3", "c1", "purchase", 8),
        event(7, "s3", "p3", "c1", "add_to_cart", 8), event(8, None, "p3", "c1", "add_to_cart", 8),
    ], "event_id string, session_id string, product_id string, customer_id string, event_type string, event_time string")
    orders = spark.createDataFrame([
        ("early", "c1", "2026-01-01T10:04:59"), ("same", "c1", "2026-01-01T10:05:00"),
        ("late", "c1", "2026-01-02T10:05:00"), ("other", "c2", "2026-01-01T10:09:00"),
    ], "order_id string, customer_id string, order_timestamp string")
    lines = spark.createDataFrame([(o, "p1") for o in ("early", "same", "late", "other")] + [("late", None)],
                                  "order_id string, product_id string")
    got = {(r.session_id, r.product_id): r.ordered_at and str(r.ordered_at)
           for r in abandoned_carts(clicks, orders, lines)
           .withColumn("ordered_at", F.col("ordered_at").cast("string")).collect()}
    assert got == {("s1", "p1"): "2026-01-01 10:05:00", ("s2", "p1"): None, ("s3", "p3"): None}
