"""The daily sales mart, kept current from what each day's loads changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.merge import merge_into
from strata.sources.warehouse import Warehouse

MART, CHANGES = "daily_sales", "daily_sales_changes"
THROUGH = "strata.loads_through"


def refresh_daily_sales(warehouse: Warehouse, bronze_orders: DataFrame, bronze_lines: DataFrame,
                        through: dt.date) -> None:
    """Bring gold ``daily_sales`` up to the loads of a date, whose loads must be complete.

    Only orders that the new loads carry are looked at, and only order dates whose sales changed are
    written.  What changed is appended to gold ``daily_sales_changes``.  A run stopped halfway is
    mended by running it again; running it twice for a date changes nothing.
    """
    last = warehouse.table_property("gold", MART, THROUGH)
    loaded = history.load_date()
    seen = [df.where(loaded <= F.lit(through)) for df in (bronze_orders, bronze_lines)]
    opening = None
    if last is not None:
        if last >= through.isoformat():
            return
        fresh = [df.where(loaded > F.lit(last).cast("date")).select("order_id") for df in seen]
        carried = fresh[0].union(fresh[1]).where(F.col("order_id").isNotNull()).distinct()
        seen = [df.join(carried, "order_id", "left_semi") for df in seen]
        opening = warehouse.scan("gold", MART)
    changes = history.order_changes(*seen)
    if last is not None:
        changes = changes.where(F.col("as_of_date") > F.lit(last).cast("date"))
    report = history.daily_sales_changes(changes, opening)
    warehouse.append(report, "gold", CHANGES, once=f"through-{through}")

    # Each date's last change holds its sales from now on.
    newest = F.max_by(F.struct("orders", "units", "revenue", "balance"), "as_of_date").alias("now")
    written = warehouse.scan("gold", CHANGES)
    if last is not None:
        written = written.where(F.col("as_of_date") > F.lit(last).cast("date"))
    sales = written.groupBy("order_date").agg(newest).select("order_date", "now.*")
    merge_into(warehouse, sales, "gold", MART, condition="target.order_date <=> source.order_date", check=False)
    warehouse.set_table_property("gold", MART, THROUGH, through.isoformat())
