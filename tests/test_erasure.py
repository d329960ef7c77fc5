"""Erasure of inactive customers from small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import erasure

OLD, NEW = dt.datetime(2025, 6, 1), dt.datetime(2026, 6, 1)


def test_only_rows_of_inactive_customers_go(spark):
    since = F.lit("2026-01-01T00:00:00Z").cast("timestamp")
    customers = spark.createDataFrame([("C1", OLD), (" c1", OLD), ("C2", OLD), ("c2 ", NEW), (None, OLD)],
                                      "customer_id string, _ingested_at timestamp")
    orders = spark.createDataFrame([
        ("gone", "c1", OLD), ("gone", None, OLD), ("shared", "C1", OLD), ("shared", "C2", OLD), ("kept", "C2", OLD),
        ("kept", "C2", OLD), ("nobody", None, OLD), (None, "C1", OLD), (None, None, OLD),
    ], "order_id string, customer_id string, _ingested_at timestamp")
    lines = spark.createDataFrame([(o,) for o in ("gone", "gone", "shared", "kept", "kept", "nobody", None)],
                                  "order_id string")

    gone = erasure.inactive_customers([customers, orders], since)
    assert [row.person for row in gone.collect()] == ["C1"]
    erased = erasure.orders_of_only(orders, gone)
    assert [row.order_id for row in erased.collect()] == ["gone"]

    def left(rows):
        return sorted((tuple(r)[:2] for r in erasure.without_customers(rows, gone, erased).collect()), key=str)

    assert [row[0] for row in left(customers)] == ["C2", "c2 ", None]
    assert left(orders) == sorted([("shared", "C2"), ("kept", "C2"), ("kept", "C2"), ("nobody", None), (None, None)],
                                  key=str)
    assert [row[0] for row in left(lines)] == ["kept", "kept", "nobody", "shared", None]

    # A second run over what is left finds nobody.
    rest = [erasure.without_customers(rows, gone, erased) for rows in (customers, orders)]
    assert erasure.inactive_customers(rest, since).isEmpty()
