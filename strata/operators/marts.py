"""Gold star schema and the marts built on it.

Dimensions and facts are keyed on natural ids.  Facts join silver lines to
silver orders; the KPI row and reports aggregate the facts.  Aggregations
are combined on each map task before the shuffle, and where a report joins
a dimension it first aggregates to the join key, so a customer or product
holding a large share of the rows reaches the join as a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.calendar import calendar_columns
from strata.functions.columns import line_amount, money_parts, money_sum, money_total, utc_date_from_text

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "country", "customer_segment"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category", "subcategory"]
FACT_SALES_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price"]


# -- dimensions ------------------------------------------------------------------

def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """The four descriptive attributes of each silver customer, as written."""
    return silver_customers.select(*CUSTOMER_ATTRIBUTES)


def dim_product(silver_products: DataFrame) -> DataFrame:
    """The four descriptive attributes of each silver product, as written."""
    return silver_products.select(*PRODUCT_ATTRIBUTES)


def _spine(bounds: DataFrame) -> DataFrame:
    # One row holds the bounds; the exploded sequence has one row per day,
    # so its size is set by the date range, not by the data volume.
    days = F.sequence(F.col("_start"), F.col("_end"), F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("calendar_date"))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; start after end raises."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("_start"),
                                   F.lit(end).cast("date").alias("_end"))
    return _spine(bounds)


def dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Date dimension: date_key (yyyyMMdd), calendar_date, year, quarter, month,
    day_of_month, day_name, one row per day of the range."""
    return date_spine(spark, start, end).select(*calendar_columns("calendar_date"))


def date_spine_for_orders(silver_orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per day from the earliest to the latest order date present."""
    bounds = silver_orders.agg(F.min(date_col).alias("_start"), F.max(date_col).alias("_end"))
    return _spine(bounds)


def dim_date_for_orders(silver_orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Date dimension from the earliest to the latest order date present.

    The bounds are a global aggregate, so the range follows the data with
    nothing collected to the driver.  No dated orders gives no rows.
    """
    return date_spine_for_orders(silver_orders, date_col).select(*calendar_columns("calendar_date"))


def dim_date_covering(silver_orders: DataFrame, start: dt.date | str, end: dt.date | str,
                      date_col: str = "order_date") -> DataFrame:
    """Date dimension over a standard calendar, widened to cover every order date.

    The range runs from the earlier of ``start`` and the first order date to
    the later of ``end`` and the last order date, so facts never point at a
    day the dimension lacks.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    bounds = silver_orders.agg(
        F.least(lo, F.coalesce(F.min(date_col), lo)).alias("_start"),
        F.greatest(hi, F.coalesce(F.max(date_col), hi)).alias("_end"))
    return _spine(bounds).select(*calendar_columns("calendar_date"))


# -- facts --------------------------------------------------------------------

def order_line_totals(silver_lines: DataFrame) -> DataFrame:
    """Per order: line_count (lines with a product) and order_total.

    A line without a product adds to the total but not to the count; a line
    without quantity or price adds to the count but not to the total, which
    is NULL when no line has both.
    """
    return silver_lines.groupBy("order_id").agg(
        F.count("product_id").alias("line_count"),
        money_sum(line_amount()).alias("order_total"),
    )


def fact_sales(silver_lines: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Sales fact at line grain: each line with its order's customer and date.

    Lines whose order is not a silver order are dropped.
    """
    orders = silver_orders.select("order_id", "customer_id", F.col("order_date").cast("date"))
    return silver_lines.join(orders, on="order_id", how="inner").select(*FACT_SALES_COLUMNS)


def fact_orders(silver_orders: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Order fact: every silver order with its line count and total.

    Totals are aggregated before the join.  An order without lines keeps
    NULL line_count and order_total, not 0.
    """
    totals = order_line_totals(silver_lines)
    orders = silver_orders.select("order_id", "customer_id", F.col("order_date").cast("date"))
    return orders.join(totals, on="order_id", how="left").select(
        "order_id", "customer_id", "order_date", "line_count", "order_total")


def order_document_lines(documents: DataFrame) -> DataFrame:
    """Order lines of documents that hold an order's items and their quantities in two arrays.

    Columns: ``order_id``, ``product_id``, ``quantity``, ``unit_price`` and ``discount``.  The
    documents may lack any column or field that no document has had yet; it is NULL then.
    """
    def field(name: str, kind: T.DataType) -> bool:
        return isinstance(kind, T.StructType) and name in kind.names

    has = {f.name: f.dataType for f in documents.schema}
    none = F.lit(None)
    lines = documents.select(
        F.col("order_id") if "order_id" in has else none.alias("order_id"),
        (F.col("discount") if "discount" in has else none).cast("double").alias("discount"),
        F.posexplode("items").alias("place", "item"),
        F.col("quantities") if "quantities" in has else none.cast("array<double>").alias("quantities"))
    item = lines.schema["item"].dataType
    return lines.select(
        F.col("order_id").cast("string").alias("order_id"),
        (F.col("item.product_id") if field("product_id", item) else none).cast("string").alias("product_id"),
        F.get("quantities", "place").cast("double").alias("quantity"),
        (F.col("item.unit_price") if field("unit_price", item) else none).cast("double").alias("unit_price"),
        "discount")


# -- KPI row ------------------------------------------------------------------

def _per_order(sales: DataFrame) -> DataFrame:
    # Lines of one order sit in one partition after the fact join, so this
    # combine needs no shuffle of its own and leaves one row per order.
    return sales.groupBy("order_id", "customer_id").agg(money_parts(line_amount()).alias("_revenue"))


def kpi_summary(sales: DataFrame) -> DataFrame:
    """One row: total_orders, total_customers (exact distinct counts over the
    sales fact) and total_revenue.  An empty fact gives (0, 0, NULL).

    The distinct counts run over per-order rows, not lines.  Spark computes
    the fact once, expands each per-order row per distinct count and
    combines on each map task before the exchange, so about one row per
    order is shuffled.  Counting orders and customers in separate branches
    would run the fact join twice.
    """
    return _per_order(sales).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        money_total("_revenue").alias("total_revenue"),
    )


def kpi_summary_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The KPI row with HyperLogLog++ distinct counts, in one pass with no
    distinct shuffle.  With the default ``rsd`` (1% standard error) the
    estimates stay within 5% of the exact counts with near certainty;
    revenue stays exact.  The 16K-register sketch costs a fixed few seconds
    of code generation per query, whatever the data size.  A looser ``rsd``
    is cheaper but only 0.02 or tighter keeps 5% beyond two standard errors."""
    return sales.agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        money_sum(line_amount()).alias("total_revenue"),
    )


# -- marts ----------------------------------------------------------------------

def daily_sales(sales: DataFrame) -> DataFrame:
    """Per order date (NULL dates together): distinct orders, units, revenue."""
    return sales.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        money_sum(line_amount()).alias("revenue"),
    )


def customer_lifetime_value(orders_fact: DataFrame) -> DataFrame:
    """Per customer: orders (lines or not), revenue, first and last order date."""
    return orders_fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("order_total").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def revenue_reconciliation(sales: DataFrame, orders_fact: DataFrame, kpi: DataFrame,
                           tolerance: float = 1e-9) -> DataFrame:
    """One row comparing revenue in the sales fact, the order fact and the KPI row.

    ``agree`` is true when all three are NULL or equal within a relative
    ``tolerance``.  The three one-row aggregates are stacked and folded into
    one row, so no join is needed.
    """
    stacked = (sales.agg(money_sum(line_amount()).alias("v")).select(F.lit(0).alias("k"), "v")
               .unionByName(orders_fact.agg(money_sum("order_total").alias("v")).select(F.lit(1).alias("k"), "v"))
               .unionByName(kpi.select(F.lit(2).alias("k"), F.col("total_revenue").alias("v"))))
    row = stacked.agg(*[F.max(F.when(F.col("k") == i, F.col("v"))).alias(n)
                        for i, n in enumerate(["sales_revenue", "orders_revenue", "kpi_revenue"])])
    s, o, k = F.col("sales_revenue"), F.col("orders_revenue"), F.col("kpi_revenue")
    scale = F.greatest(F.abs(s), F.abs(o), F.abs(k), F.lit(1e-300))

    def close(a, b):
        return F.abs(a - b) <= F.lit(tolerance) * scale

    all_null = s.isNull() & o.isNull() & k.isNull()
    none_null = s.isNotNull() & o.isNotNull() & k.isNotNull()
    agree = all_null | (none_null & close(s, o) & close(s, k) & close(o, k))
    return row.withColumn("agree", F.coalesce(agree, F.lit(False)))


def orders_without_lines(silver_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Silver orders whose order_id equals no non-NULL order_id of ``order_lines``."""
    line_orders = order_lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (silver_orders.join(line_orders, on="order_id", how="left_anti")
            .select("order_id", "customer_id", F.col("order_date").cast("date"), "order_status"))


def revenue_by_country_month(silver_orders: DataFrame, silver_lines: DataFrame,
                             silver_customers: DataFrame) -> DataFrame:
    """Orders and revenue per customer country and calendar month of order date.

    Orders are first combined per (customer, year, month), so the join to
    customers sees at most one row per customer and month however many
    orders a customer has; the country is then looked up and the rows
    combined again.  Orders whose customer is unknown count under NULL.
    """
    totals = order_line_totals(silver_lines).select("order_id", "order_total")
    orders = (silver_orders.select("order_id", "customer_id", F.col("order_date").cast("date").alias("d"))
              .join(totals, on="order_id", how="left"))
    per_customer = orders.groupBy(
        "customer_id", F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), money_parts("order_total").alias("revenue"))
    countries = silver_customers.select("customer_id", "country")
    return (per_customer.join(countries, on="customer_id", how="left")
            .groupBy("country", "year", "month")
            .agg(F.sum("orders").alias("orders"), money_total("revenue").alias("revenue")))


def revenue_by_category(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per product category and subcategory.

    Lines are first combined per (product, order); a best-selling product
    then reaches the product join as one row per order rather than one per
    line, and the distinct order count needs no second pass over the lines.
    """
    pairs = sales.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), money_parts(line_amount()).alias("revenue"))
    products = silver_products.select("product_id", "category", "subcategory")
    return (pairs.join(products, on="product_id", how="left")
            .groupBy("category", "subcategory")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("units").alias("units"),
                 money_total("revenue").alias("revenue")))


def top_products_by_revenue(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue: rank, product_id, revenue, units.

    Ties rank by product_id.  Products without a priced line are left out.
    The per-product sums are combined per map task; the top ``n`` is taken
    per partition before one small final sort.
    """
    per_product = (sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(money_sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units"))
                   .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "product_id", "revenue", "units")


# Funnel steps in order, as clickstream event types (compared lower-cased).
FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout_start", "purchase"]


def funnel_by_day(silver_events: DataFrame) -> DataFrame:
    """Per event date: sessions, and sessions reaching each funnel step.

    Events are first combined per (date, session) into one row of step
    flags, so a busy session is one row by the time dates are counted.
    Event types are compared lower-cased and trimmed; the date is that of
    the UTC event time, NULL when unreadable; events without a session are
    left out.  ``purchase_rate`` is purchase sessions over all sessions.
    """
    events = (silver_events.where(F.col("session_id").isNotNull())
              .select(utc_date_from_text("event_time").alias("event_date"), "session_id",
                      F.lower(F.trim("event_type")).alias("_type")))
    flags = events.groupBy("event_date", "session_id").agg(
        *[F.max((F.col("_type") == step).cast("int")).alias(step) for step in FUNNEL_STEPS])
    per_day = flags.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(F.coalesce(F.col(step), F.lit(0))).cast("long").alias(f"{step}_sessions") for step in FUNNEL_STEPS])
    return per_day.withColumn("purchase_rate", F.col("purchase_sessions") / F.col("sessions"))
