"""Silver, gold and report results computed straight from a bronze folder.

Each function takes a session and a folder holding the bronze tables
(``order_records.parquet`` ...) and returns a lazy DataFrame; nothing is
written.  They are the read-only face of the pipeline: what the silver and
gold tables would hold after a refresh over that bronze data, and the
reports on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import utc_timestamp_from_text
from strata.operators import history, marts, quality, refine, reports
from strata.plans import silver as recipes
from strata.plans.gold import Silver
from strata.plans.stages import CALENDAR_END, CALENDAR_START
from strata.sources.bronze import BRONZE_TABLES, BronzeFolder
from strata.sources.schemas import INGESTED_AT, SOURCE_FILE


# Silver columns the gold builders and reports read; the rest stay unread.
ORDER_COLUMNS = ["order_id", "customer_id", "order_status"]
CUSTOMER_COLUMNS = marts.CUSTOMER_ATTRIBUTES
PRODUCT_COLUMNS = marts.PRODUCT_ATTRIBUTES


def silver_of(spark: SparkSession, folder: str) -> Silver:
    """Silver tables over a bronze folder, narrowed to what gold reads.

    Nothing is read until a result is asked for, and then only the bronze
    tables and columns that result needs.
    """
    bronze = BronzeFolder(spark, folder)
    return Silver(
        orders=lambda: recipes.silver_orders(bronze.orders, ORDER_COLUMNS),
        order_lines=lambda: recipes.silver_order_lines(bronze.order_lines),
        customers=lambda: recipes.silver_customers(bronze.customers, CUSTOMER_COLUMNS),
        products=lambda: recipes.silver_products(bronze.products, PRODUCT_COLUMNS),
    )


def _all_bronze(spark: SparkSession, folder: str, feeds=None) -> dict[str, DataFrame]:
    bronze = BronzeFolder(spark, folder)
    feeds = feeds or list(BRONZE_TABLES)
    return {BRONZE_TABLES[f]: bronze.table(f) for f in feeds}


# -- scans and refinement ---------------------------------------------------------

def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the bronze orders table."""
    return BronzeFolder(spark, folder).table("order_records")


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders that have both an order_id and a customer_id."""
    return refine.require_not_null(BronzeFolder(spark, folder).orders, recipes.ORDER_REQUIRED)


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders the completeness filter drops, with the reason."""
    return refine.rejected_rows(BronzeFolder(spark, folder).orders, recipes.ORDER_REQUIRED)


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each customer record, NULL ids forming one group."""
    return refine.latest_version(BronzeFolder(spark, folder).customers, ["customer_id"])


def derive_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders with the order_date of a valid placement timestamp."""
    return refine.derive_order_date(BronzeFolder(spark, folder).orders)


# Declared silver schema of customers: text ids and attributes, a parsed
# signup date and update time, and a loyalty tier the feed does not send yet.
SILVER_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField(INGESTED_AT, T.TimestampType()),
    T.StructField(SOURCE_FILE, T.StringType()),
])


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records conformed to the declared silver customer schema."""
    return refine.conform(BronzeFolder(spark, folder).customers, SILVER_CUSTOMER_SCHEMA)


def silver_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clickstream event_id, redelivered copies dropped."""
    return recipes.silver_clickstream(BronzeFolder(spark, folder).clickstream)


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel over silver clickstream events (redelivered copies dropped)."""
    clicks = recipes.silver_clickstream(BronzeFolder(spark, folder).clickstream.select(
        "event_id", "session_id", "event_type", "event_time", INGESTED_AT, SOURCE_FILE))
    return marts.funnel_by_day(clicks)


def clickstream_latest_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest clickstream event by event time (anonymous events
    form one group).  Unreadable times rank lowest."""
    clicks = BronzeFolder(spark, folder).clickstream
    order = [utc_timestamp_from_text("event_time").desc_nulls_last(),
             F.col(INGESTED_AT).desc_nulls_last(), F.col("event_id").desc_nulls_last()]
    return refine.dedupe_latest(clicks, ["customer_id"], order)


# -- gold -------------------------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_customer(silver_of(spark, folder).customers)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_product(silver_of(spark, folder).products)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the earliest to the latest order date of silver orders."""
    return marts.date_spine_for_orders(silver_of(spark, folder).orders)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Gold date dimension: the 2024-2027 calendar, widened to every order date present."""
    return marts.dim_date_covering(silver_of(spark, folder).orders, CALENDAR_START, CALENDAR_END)


def dim_date_data_range(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the span of order dates actually present."""
    return marts.dim_date_for_orders(silver_of(spark, folder).orders)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).fact_sales


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).fact_orders


def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.order_line_totals(silver_of(spark, folder).order_lines)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).kpi_summary()


def kpi_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_summary_approx(silver_of(spark, folder).fact_sales)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_sales(silver_of(spark, folder).fact_sales)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_lifetime_value(silver_of(spark, folder).fact_orders)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).revenue_reconciliation()


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders with no line at all in bronze order lines."""
    bronze = BronzeFolder(spark, folder)
    return marts.orders_without_lines(recipes.silver_orders(bronze.orders, ORDER_COLUMNS), bronze.order_lines)


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_of(spark, folder)
    customers = recipes.silver_customers(BronzeFolder(spark, folder).customers, ["country"])
    return marts.revenue_by_country_month(silver.orders, silver.order_lines, customers)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_of(spark, folder)
    products = recipes.silver_products(BronzeFolder(spark, folder).products, ["category", "subcategory"])
    return marts.revenue_by_category(silver.fact_sales, products)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products_by_revenue(silver_of(spark, folder).fact_sales, 20)


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver_of(spark, folder).integrity_report()


# -- customers and time ---------------------------------------------------------------

def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each silver order with the customer's last event before it was placed."""
    bronze = BronzeFolder(spark, folder)
    return reports.order_attribution(recipes.silver_orders(bronze.orders, ORDER_COLUMNS), bronze.clickstream)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, with their numbers of orders."""
    silver = silver_of(spark, folder)
    return reports.products_bought_together(silver.orders, silver.order_lines)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who order again, per month of first order and months since."""
    silver = silver_of(spark, folder)
    return reports.customer_retention(silver.orders, silver.order_lines)


def discount_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Paid against list prices in force, per product."""
    silver = silver_of(spark, folder)
    return reports.discount_by_product(silver.orders, silver.order_lines, BronzeFolder(spark, folder).products)


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from placement to delivery, per month and channel."""
    orders = BronzeFolder(spark, folder).orders
    return reports.delivery_times(recipes.silver_orders(orders, ["order_id", "order_status", "channel"]), orders)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in the cart, and when the customer ordered them after all."""
    silver = silver_of(spark, folder)
    clicks = BronzeFolder(spark, folder).clickstream.select(
        "event_id", "session_id", "customer_id", "event_type", "event_time", "product_id", INGESTED_AT, SOURCE_FILE)
    return reports.abandoned_carts(recipes.silver_clickstream(clicks), silver.orders, silver.order_lines)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row after each day's loads."""
    bronze = BronzeFolder(spark, folder)
    return history.kpi_history(bronze.orders, bronze.order_lines)


# -- quality ------------------------------------------------------------------------

def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders whose customer_id matches no customer record."""
    bronze = BronzeFolder(spark, folder)
    return quality.find_orphans(bronze.orders, bronze.customers, "customer_id", "customer_id")


def find_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze order lines whose order_id matches no order record."""
    bronze = BronzeFolder(spark, folder)
    return quality.find_orphans(bronze.order_lines, bronze.orders, "order_id", "order_id")


def find_orphan_line_products(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze order lines whose product_id matches no product record."""
    bronze = BronzeFolder(spark, folder)
    return quality.find_orphans(bronze.order_lines, bronze.products, "product_id", "product_id")


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of each bronze table."""
    return quality.row_counts(_all_bronze(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and reloads per bronze table and load."""
    return quality.load_audit(_all_bronze(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the source changed a record it reached bronze, per table.

    Orders, customers and products carry the source's updated_at; clickstream
    events carry their event time.  Order lines carry no source time.
    """
    bronze = BronzeFolder(spark, folder)
    return quality.arrival_delays({
        "order_records": (bronze.orders, quality.source_time("updated_at")),
        "customer_records": (bronze.customers, quality.source_time("updated_at")),
        "product_records": (bronze.products, quality.source_time("updated_at")),
        "clickstream_records": (bronze.clickstream, quality.source_time("event_time", event=True)),
    })
