"""Writing jobs over a bronze folder, each in a fresh warehouse of its own.

Each function takes a session and a folder of bronze tables, runs one stage
of the refresh into a new warehouse below the shared scratch folder, and
returns what the stage leaves behind (the table read back, or its report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import erasure, quality
from strata.operators.history import load_date
from strata.plans import stages
from strata.plans import silver as recipes
from strata.plans.from_bronze import silver_of
from strata.plans.live_marts import CHANGES, refresh_daily_sales
from strata.sources.bronze import BronzeFolder
from strata.sources.warehouse import scratch_warehouse

# Raw tables with data of customers or of their orders.
PERSONAL_TABLES = ("customer_records", "order_records", "order_line_records", "order_item_records",
                   "clickstream_records")


def _context(spark: SparkSession, label: str) -> stages.RefreshContext:
    return stages.RefreshContext(warehouse=scratch_warehouse(spark, label))


def _silver(spark: SparkSession, folder: str, ctx: stages.RefreshContext, tables) -> None:
    bronze = BronzeFolder(spark, folder)
    ctx.warehouse.ensure_layer("silver")
    stages.concurrently(
        lambda t=t: stages.refresh_silver_table(ctx.warehouse, t, bronze.table(t))
        for t in tables)


def _silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ctx = _context(spark, f"silver_{table}")
    _silver(spark, folder, ctx, [table])
    return ctx.warehouse.scan("silver", table)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bronze orders into an empty silver orders table; the table after."""
    return _silver_table(spark, folder, "orders")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "products")


def silver_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "order_lines")


def silver_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "clickstream")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changed order lines into silver; the lines that are on their order now."""
    ctx = _context(spark, "silver_order_items")
    items = BronzeFolder(spark, folder).table("order_item_records")
    stages.refresh_silver_table(ctx.warehouse, "order_items", items)
    return recipes.items_on_order(ctx.warehouse.scan("silver", "order_items"))


def daily_sales_changes(spark: SparkSession, folder: str, every_months: int = 6) -> DataFrame:
    """Keep the daily sales mart current, some months of loads at a time; what each load date changed."""
    wh, bronze = _context(spark, "daily_sales_changes").warehouse, BronzeFolder(spark, folder)
    dates = bronze.orders.select(load_date().alias("d")).union(bronze.order_lines.select(load_date()))
    month = F.floor((F.year("d") * 12 + F.month("d")) / every_months)
    for _, through in sorted(dates.where("d IS NOT NULL").groupBy(month).agg(F.max("d")).collect()):
        refresh_daily_sales(wh, bronze.orders, bronze.order_lines, through)
    return wh.scan("gold", CHANGES).drop("balance")


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refine bronze orders into silver; the quarantined rows it dropped."""
    ctx = _context(spark, "order_rejects")
    _silver(spark, folder, ctx, ["orders"])
    return ctx.warehouse.scan("silver", "orders_rejects")


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole silver stage; rows per silver table."""
    ctx = _context(spark, "silver_refresh")
    _silver(spark, folder, ctx, stages.SILVER_TABLES)
    return stages.silver_row_counts(ctx.warehouse)


def gold_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers and products, then the three gold dimensions; rows per table."""
    ctx = _context(spark, "gold_dimensions")
    _silver(spark, folder, ctx, ["customers", "products"])
    return stages.gold_dimensions(ctx)


def gold_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders and lines, then both gold facts; rows per table."""
    ctx = _context(spark, "gold_facts")
    _silver(spark, folder, ctx, ["orders", "order_lines"])
    return stages.gold_facts(ctx)


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold, then count the five gold tables (raising if one is empty)."""
    ctx = _context(spark, "gold_validation")
    _silver(spark, folder, ctx, stages.SILVER_TABLES)
    stages.gold_dimensions(ctx)
    stages.gold_facts(ctx)
    return stages.gold_validation(ctx)


def kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facts, then the KPI row; the published row."""
    ctx = _context(spark, "kpi_refresh")
    _silver(spark, folder, ctx, ["orders", "order_lines"])
    stages.gold_facts(ctx)
    return stages.kpi_refresh(ctx)


def _orphan_gate(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Run the orphan gate on a report and return the report.

    Orphans are expected in bronze data, so a failed gate is no failure of the
    job; its error must then name what failed, or it is raised on.
    """
    row = report.first()
    try:
        quality.raise_on_orphans(row)
    except quality.GateError as error:
        if row["passed"] or not all(str(row[name]) in str(error) for name in ("label", "child_key", "orphan_count")):
            raise
    else:
        if row["orphan_count"]:
            raise AssertionError(f"the orphan gate let {row['orphan_count']} rows of {row['label']} pass")
    return spark.createDataFrame([tuple(row)], report.schema)


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze orders, customers, products and clickstream; raise if any is empty."""
    bronze = BronzeFolder(spark, folder)
    tables = {t: bronze.table(t) for t in
              ("order_records", "customer_records", "product_records", "clickstream_records")}
    report = quality.non_empty_report(tables)
    rows = quality.raise_on_failures(report, "empty bronze table(s)")
    return spark.createDataFrame([tuple(row) for row in rows], report.schema)


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan gate between silver orders and silver customers; the report."""
    silver = silver_of(spark, folder)
    report = quality.orphan_report(silver.orders, silver.customers, "customer_id", "customer_id",
                                   "orders -> customers")
    return _orphan_gate(spark, report)


def gate_no_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan gate between bronze order lines and bronze orders; the report."""
    bronze = BronzeFolder(spark, folder)
    report = quality.orphan_report(bronze.order_lines, bronze.orders, "order_id", "order_id",
                                   "order_lines -> orders")
    return _orphan_gate(spark, report)


def silver_orders_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version an order has had in silver, with the time it was valid."""
    return recipes.orders_history(BronzeFolder(spark, folder).orders)


def silver_orders_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders as if every bronze load had been upserted in load order."""
    return recipes.replay_loads(BronzeFolder(spark, folder).orders)


def erase_inactive_customers(spark: SparkSession, folder: str, since: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write the raw tables anew without customers not heard of since an instant; rows erased and left per table.

    The new tables never hold an erased row.  The files they were written from are the
    owner's to delete.
    """
    wh, bronze = scratch_warehouse(spark, "erase_customers"), BronzeFolder(spark, folder)
    tables = {name: bronze.table(name) for name in PERSONAL_TABLES}
    naming = [rows for rows in tables.values() if "customer_id" in rows.columns]
    wh.overwrite(erasure.inactive_customers(naming, F.lit(since).cast("timestamp")), "silver", "inactive_customers")
    gone = wh.scan("silver", "inactive_customers")
    wh.overwrite(erasure.orders_of_only(bronze.orders, gone), "silver", "erased_orders")
    order_ids = wh.scan("silver", "erased_orders")
    stages.concurrently(
        lambda name=name, rows=rows: wh.overwrite(erasure.without_customers(rows, gone, order_ids), "bronze", name)
        for name, rows in tables.items())
    left = {name: wh.scan("bronze", name).count() for name in tables}
    return spark.createDataFrame([(name, rows.count() - left[name], left[name]) for name, rows in tables.items()],
                                 "table_name string, rows_erased long, rows_left long")
