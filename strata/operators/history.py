"""How sales looked after each day's loads, reckoned from what each load changed.

An order's sales are the silver lines of its silver order.  ``order_changes`` lists the load
dates on which they changed, with the state before and after.  Histories add the new
state and take back the old one, then sum up in time: one pass over the loads,
whatever the number of days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import MONEY_BALANCE, balance_total, line_amount, money_balance, order_date_from_text
from strata.operators.refine import VERSION_ORDER, dedupe_latest, require_not_null
from strata.sources.schemas import INGESTED_AT

# What is known of an order's lines; all but the digests can be added up over orders.
TOTALS = ("units", "counted", *MONEY_BALANCE)


def load_date() -> Column:
    """UTC date of a row's load, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(INGESTED_AT) / 86_400_000_000).cast("int"))


def _order_versions(bronze_orders: DataFrame) -> DataFrame:
    """Each order's customer and date after each load date that carries it."""
    valid = require_not_null(bronze_orders, ["order_id", "customer_id"]).select(
        "order_id", "customer_id", order_date_from_text("order_timestamp").alias("order_date"), *VERSION_ORDER)
    last = dedupe_latest(valid.withColumn("as_of_date", load_date()), ["order_id", "as_of_date"], VERSION_ORDER)
    return last.select("order_id", "as_of_date", F.struct("customer_id", "order_date").alias("order"))


def _line_versions(bronze_lines: DataFrame) -> DataFrame:
    """Totals and digests of each order's lines after each load date that carries them.

    Lines are summed up per load on the map tasks.  Two sums of hashes tell whether the
    lines of two loads are the same, in any order.
    """
    columns = ["product_id", "quantity", "unit_price"]
    parts = [*columns, *[F.col(c).isNull() for c in columns]]
    per_load = (bronze_lines.where(F.col("order_id").isNotNull()).groupBy("order_id", INGESTED_AT).agg(
        *[F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")).alias(f"digest{seed}") for seed in (1, 2)],
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.count("quantity").alias("counted"),
        *[total.alias(name) for name, total in money_balance(line_amount()).items()]))
    state = F.struct("digest1", "digest2", *TOTALS)
    return (per_load.groupBy("order_id", load_date().alias("as_of_date"))
            .agg(F.max_by(state, INGESTED_AT).alias("lines")))


def order_changes(bronze_orders: DataFrame, bronze_lines: DataFrame) -> DataFrame:
    """The load dates on which an order's sales changed, with the state before and after.

    Columns: ``order_id``, ``as_of_date``, ``before`` and ``after``: the order's ``customer_id``,
    ``order_date`` and ``lines``, or NULL while it has no silver order or no silver line.
    Reloads of the same rows are no change.  Orders and lines are shuffled once,
    by order.
    """
    orders, lines = _order_versions(bronze_orders), _line_versions(bronze_lines)
    both = (orders.withColumn("lines", F.lit(None).cast(lines.schema["lines"].dataType))
            .unionByName(lines.withColumn("order", F.lit(None).cast(orders.schema["order"].dataType)))
            .groupBy("order_id", "as_of_date").agg(F.max("order").alias("order"), F.max("lines").alias("lines")))
    in_time = Window.partitionBy("order_id").orderBy("as_of_date")
    filled = both.select("order_id", "as_of_date", *[
        F.last(c, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
        for c in ("order", "lines")])
    state = F.when(F.col("order").isNotNull() & F.col("lines").isNotNull(),
                   F.struct("order.customer_id", "order.order_date", "lines"))
    return (filled.withColumn("after", state).withColumn("before", F.lag("after").over(in_time))
            .where(~F.col("before").eqNullSafe(F.col("after")))
            .select("order_id", "as_of_date", "before", "after"))


def _signed(changes: DataFrame) -> DataFrame:
    """The state after each change with the sign 1 and the one before it with -1."""
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("state")),
                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))
    return (changes.select("as_of_date", F.explode(both).alias("s")).where(F.col("s.state").isNotNull())
            .select("as_of_date", F.col("s.sign").alias("sign"), F.col("s.state").alias("state"))
            .select("as_of_date", "sign", "state.*"))


def _sums() -> list[Column]:
    return [F.sum("sign").alias("orders"),
            *[F.sum(F.when(F.col("sign") > 0, F.col(f"lines.{name}")).otherwise(-F.col(f"lines.{name}"))).alias(name)
              for name in TOTALS]]


def _running(names, window) -> dict[str, Column]:
    return {name: F.sum(name).over(window) for name in names}


def kpi_history(bronze_orders: DataFrame, bronze_lines: DataFrame) -> DataFrame:
    """The KPI row as it stood after each day's loads.

    One row for each UTC date on which either table was loaded: ``as_of_date``,
    ``total_orders``, ``total_customers`` and ``total_revenue``.  A customer counts while any
    of their orders has sales.  Late, amended and reloaded rows change the figures from their own load
    date on; the last row equals the KPI row over the whole tables.
    """
    signed = _signed(order_changes(bronze_orders, bronze_lines))
    # Customers gain and lose orders; only the first gained and the last lost one matter.
    held = (signed.groupBy("customer_id", "as_of_date").agg(F.sum("sign").alias("gained")))
    of_customer = Window.partitionBy("customer_id").orderBy("as_of_date")
    now = F.sum("gained").over(of_customer)
    customers = (held.select("as_of_date", (now > 0).cast("int").alias("now"),
                             (now - F.col("gained") > 0).cast("int").alias("was"))
                 .groupBy("as_of_date").agg(F.sum(F.col("now") - F.col("was")).alias("customers")))
    days = reduce(DataFrame.union, [t.select(load_date().alias("as_of_date")) for t in (bronze_orders, bronze_lines)])
    per_day = (signed.groupBy("as_of_date").agg(*_sums())
               .unionByName(customers, allowMissingColumns=True)
               .unionByName(days.where("as_of_date is not null").distinct(), allowMissingColumns=True)
               .groupBy("as_of_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                            for c in ("orders", "customers", *MONEY_BALANCE)]))
    # One row a day is left here, so a single task can sum them up.
    total = _running(("orders", "customers", *MONEY_BALANCE), Window.orderBy("as_of_date"))
    return per_day.select("as_of_date", total["orders"].alias("total_orders"),
                          total["customers"].alias("total_customers"), balance_total(total).alias("total_revenue"))


def daily_sales_changes(changes: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Which order dates' sales each load date changed, with their figures since then.

    ``changes`` comes from :func:`order_changes`.  Columns: ``as_of_date``, ``order_date``
    (NULL for orders without a valid one), ``orders``, ``units``, ``revenue``, ``previous_revenue``
    and ``balance``, which a later call takes as ``opening`` (with ``order_date``) to go on from
    there.  An order that moves to another date changes both.  A date's last row has
    its final sales.
    """
    # A new customer alone leaves a date's sales as they are.
    before, after = [F.struct(f"{side}.order_date", f"{side}.lines") for side in ("before", "after")]
    names = ("orders", *TOTALS)
    per_date = _signed(changes.where(~before.eqNullSafe(after))).groupBy("order_date", "as_of_date").agg(*_sums())
    if opening is not None:
        per_date = per_date.unionByName(opening.select(
            "order_date", F.lit(None).cast("date").alias("as_of_date"), *[F.col(f"balance.{n}").alias(n) for n in names]))
    in_time = Window.partitionBy("order_date").orderBy("as_of_date")
    total = _running(names, in_time)
    figures = per_date.select("order_date", "as_of_date", total["orders"].alias("orders"),
                              F.when(total["counted"] > 0, total["units"]).alias("units"),
                              balance_total(total).alias("revenue"),
                              F.struct(*[total[n].cast(per_date.schema[n].dataType).alias(n) for n in names]).alias("balance"))
    return (figures.withColumn("previous_revenue", F.lag("revenue").over(in_time))
            .where(F.col("as_of_date").isNotNull())
            .select("as_of_date", "order_date", "orders", "units", "revenue", "previous_revenue", "balance"))
