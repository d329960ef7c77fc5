"""The daily sales mart after many small steps equals one made at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import history
from strata.plans import from_bronze
from strata.plans.live_marts import CHANGES, MART, refresh_daily_sales
from strata.sources.bronze import BronzeFolder
from strata.sources.warehouse import scratch_warehouse
from tests.bags import bag, spark_rows


def _sales(df):
    return bag(spark_rows(df.where("orders > 0").select("order_date", "orders", "units", "revenue")))


def test_ten_refreshes_equal_a_full_one(spark, odd, monkeypatch):
    wh, bronze = scratch_warehouse(spark, "live_marts_test"), BronzeFolder(spark, odd)
    dates = sorted(row[0] for row in bronze.orders.select(history.load_date()).distinct().collect())
    steps = dates[59::60][:9] + [dates[-1] + dt.timedelta(days=9)]
    for number, through in enumerate(steps):
        if number == 5:
            # Stopped after the changes were written, before the mart was.
            monkeypatch.setattr("strata.plans.live_marts.merge_into", lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh_daily_sales(wh, bronze.orders, bronze.order_lines, through)
            monkeypatch.undo()
        refresh_daily_sales(wh, bronze.orders, bronze.order_lines, through)
    assert _sales(wh.scan("gold", MART)) == _sales(from_bronze.daily_sales(spark, odd))
    report = wh.scan("gold", CHANGES)
    assert report.groupBy("as_of_date", "order_date").count().where(F.col("count") > 1).isEmpty()
    refresh_daily_sales(wh, bronze.orders, bronze.order_lines, steps[-1])
    assert wh.scan("gold", CHANGES).count() == report.count()
