"""The tasks of the daily refresh, each reading and writing warehouse tables.

bronze_ingestion -> bronze_validation -> silver_incremental_processing ->
silver_validation -> (gold_dimensions, gold_facts) -> gold_validation ->
kpi_refresh.  Each task is a plain function of a ``RefreshContext``; the
runner in ``strata.plans.refresh`` orders them and stops downstream work
when a gate raises.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import marts, quality
from strata.operators.merge import merge_into, merge_latest_into, replace_groups_into
from strata.operators.refine import VERSION_ORDER, rejected_rows
from strata.plans import silver as recipes
from strata.plans.gold import Silver
from strata.plans.parking import merge_or_park
from strata.sources.ingest import ingest_batch
from strata.sources.schemas import FEEDS, INGESTED_AT
from strata.sources.warehouse import Staged, Warehouse

# Feed -> (landing sub-folder, bronze table, landing file format).
LANDING = {
    "orders": ("orders", "orders", "json"),
    "order_lines": ("order_lines", "order_lines", "json"),
    "customers": ("customers", "customers", "json"),
    "products": ("products", "products", "json"),
    "clickstream": ("clickstream", "clickstream", "json"),
}

SILVER_TABLES = ("orders", "customers", "products", "order_lines")
GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_orders")

# The calendar the gold date dimension covers unless told otherwise.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2027-12-31"


@dataclass
class RefreshContext:
    """Where a refresh reads and writes, and its parameters.

    With ``park_orders``, orders of unknown customers wait in a table of their own instead of
    stopping the run.  ``staged`` collects gold tables until their gate has passed; where it is
    None, each is shown as soon as it is written.
    """

    warehouse: Warehouse
    landing_root: str | None = None
    feeds: dict = field(default_factory=lambda: dict(LANDING))
    calendar_start: str = CALENDAR_START
    calendar_end: str = CALENDAR_END
    ingested_at: dt.datetime | None = None
    park_orders: bool = False
    staged: dict[str, Staged] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark


def concurrently(actions):
    """Run independent Spark actions from a few driver threads; their results in order.

    Writes to different tables do not depend on each other.  Submitting them
    together lets the jobs of small tables fill cores a single job leaves
    idle.  Each action is still one ordinary distributed Spark job, and the
    first error is raised once all have finished.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    # Reports hold one row per table or task: a handful of values.
    return spark.createDataFrame(rows, schema)


# -- bronze --------------------------------------------------------------------

# Bronze column with the text of a landing record that could not be read.
UNREADABLE = "_corrupt_record"


def bronze_ingestion(ctx: RefreshContext) -> DataFrame:
    """Append every landing folder to its bronze table; rows ingested per feed.

    A record that is no valid JSON becomes a row of NULLs with its text in
    ``UNREADABLE``, to be repaired and loaded again.  All feeds of one run carry the same ``_ingested_at``: the context's, or
    the time the task started.
    """
    stamp = ctx.ingested_at or dt.datetime.now(dt.timezone.utc)
    rows = []
    for feed, (folder, table, fmt) in ctx.feeds.items():
        n = ingest_batch(ctx.warehouse, f"{ctx.landing_root.rstrip('/')}/{folder}", table, fmt,
                         schema=FEEDS[feed], ingested_at=stamp, corrupt_record_column=UNREADABLE)
        rows.append((table, n))
    return _report(ctx.spark, rows, "table_name string, rows_ingested bigint")


def bronze_tables(ctx: RefreshContext) -> dict[str, DataFrame]:
    return {table: ctx.warehouse.scan("bronze", table).drop(UNREADABLE) for _, table, _ in ctx.feeds.values()}


def bronze_validation(ctx: RefreshContext) -> DataFrame:
    """Count each bronze table (all of it); raise once naming every empty one."""
    report = quality.non_empty_report(bronze_tables(ctx))
    rows = quality.raise_on_failures(report, "empty bronze table(s)")
    return _report(ctx.spark, [tuple(r) for r in rows], "table_name string, row_count bigint, passed boolean")


# -- silver --------------------------------------------------------------------

# Table property holding the greatest bronze load (``_ingested_at`` as
# microseconds since the epoch) already merged into a silver table.
WATERMARK_PROPERTY = "strata.loaded_through_micros"


def silver_watermark(warehouse: Warehouse, table: str) -> int | None:
    """Greatest ``_ingested_at`` already merged into a silver table, in microseconds.

    Read from the table's properties, recorded by each merge; a table
    without the property is scanned once.  None when the table is absent.
    """
    if not warehouse.exists("silver", table):
        return None
    recorded = warehouse.table_property("silver", table, WATERMARK_PROPERTY)
    if recorded is not None:
        return int(recorded)
    return newest_load(warehouse.scan("silver", table))


def newest_load(df: DataFrame) -> int | None:
    """Greatest ``_ingested_at`` in microseconds; reads that column alone."""
    return df.agg(F.unix_micros(F.max(INGESTED_AT))).first()[0]


def newer_loads(bronze: DataFrame, watermark: int | None) -> DataFrame:
    """Bronze rows of loads after the watermark; the filter reaches the scan."""
    if watermark is None:
        return bronze
    return bronze.where(F.col(INGESTED_AT) > F.timestamp_micros(F.lit(watermark)))


def quarantine_rejects(warehouse: Warehouse, table: str, bronze: DataFrame) -> None:
    """Append the rows the completeness filter drops, with the reason, to
    silver ``<table>_rejects``, so they can be inspected and replayed.

    Loads come in order, so those up to the newest one in the rejects table
    were quarantined by an earlier run and are left out.
    """
    required = recipes.SILVER_KEYS[table][1]
    rejects = f"{table}_rejects"
    done = newest_load(warehouse.scan("silver", rejects)) if warehouse.exists("silver", rejects) else None
    warehouse.append(rejected_rows(newer_loads(bronze, done), required), "silver", rejects)


def refresh_silver_table(warehouse: Warehouse, table: str, bronze: DataFrame,
                         incremental: bool = True, quarantine: bool = True,
                         by_delivery: bool = False, park: bool = False) -> None:
    """Merge bronze into one silver table.

    Incrementally, only loads newer than the table's watermark are read:
    their versions are newer than anything merged before, so upserting the
    latest of them gives the same table as refining all of bronze again.
    When there is no newer load nothing is rewritten.  Records are upserted
    on their key; order lines replace an order's whole set of lines.  With
    ``quarantine`` the rows dropped for missing keys go to the table's
    rejects table.  With ``by_delivery`` the landing folders tell apart the
    deliveries of one load.  With ``park``, orders of unknown customers are kept out (see
    ``strata.plans.parking``), and those whose customer has arrived come in.  The watermark is recorded after the data is committed:
    a run stopped in between leaves it low, and the next run merges those
    loads again, which changes nothing.
    """
    watermark = silver_watermark(warehouse, table) if incremental else None
    fresh = newer_loads(bronze, watermark)
    through = newest_load(fresh)
    if through is None and warehouse.exists("silver", table) and not park:
        return
    if quarantine:
        quarantine_rejects(warehouse, table, fresh)
    if table == "order_lines":
        lines = recipes.silver_order_lines(fresh, by_delivery)
        replace_groups_into(warehouse, lines, "silver", table, "order_id")
    elif table == "order_items":
        merge_latest_into(warehouse, recipes.silver_order_items(fresh), "silver", table,
                          recipes.SILVER_KEYS[table][0], recipes.ORDER_ITEM_ORDER)
    elif table == "clickstream":
        merge_into(warehouse, recipes.silver_clickstream(fresh), "silver", table, keys=["event_id"], check=False)
    else:
        build = {"orders": recipes.silver_orders, "customers": recipes.silver_customers,
                 "products": recipes.silver_products}[table]
        keys = recipes.SILVER_KEYS[table][0]
        order_by = recipes.delivery_order() if by_delivery else VERSION_ORDER
        source = build(fresh, order_by=order_by)
        if park:
            merge_or_park(warehouse, source, order_by)
        else:
            # The refined source holds one row per key by construction.
            merge_into(warehouse, source, "silver", table, keys=keys, check=False)
    if through is not None:
        warehouse.set_table_property("silver", table, WATERMARK_PROPERTY,
                                     str(max(through, watermark or through)))


def silver_row_counts(warehouse: Warehouse, tables=SILVER_TABLES) -> DataFrame:
    return quality.row_counts({t: warehouse.scan("silver", t) for t in tables})


def silver_incremental_processing(ctx: RefreshContext, bronze: dict[str, DataFrame] | None = None,
                                  tables=SILVER_TABLES, incremental: bool = True) -> DataFrame:
    """Refine the run's bronze orders, customers, products and lines into silver; rows per table.

    A run loads every delivery since the last one under one ``_ingested_at``,
    so the landing folders decide which delivery of a record is the newest.
    """
    bronze = bronze or bronze_tables(ctx)
    tables = [table for table in tables if table in bronze]
    ctx.warehouse.ensure_layer("silver")
    # Which orders wait depends on the customers, so those come first.
    last = ["orders"] if ctx.park_orders and "orders" in tables else []
    concurrently(lambda t=t: refresh_silver_table(ctx.warehouse, t, bronze[t], incremental, by_delivery=True)
                 for t in tables if t not in last)
    for table in last:
        refresh_silver_table(ctx.warehouse, table, bronze[table], incremental, by_delivery=True, park=True)
    return silver_row_counts(ctx.warehouse, tables)


def silver_validation(ctx: RefreshContext) -> DataFrame:
    """Orphan gate: silver orders whose customer is not a silver customer."""
    wh = ctx.warehouse
    report = quality.orphan_report(wh.scan("silver", "orders"), wh.scan("silver", "customers"),
                                   "customer_id", "customer_id", "orders -> customers")
    row = report.first()
    result = _report(ctx.spark, [tuple(row)], "label string, child_key string, orphan_count bigint, passed boolean")
    quality.raise_on_orphans(row)
    return result


# -- gold ----------------------------------------------------------------------

def gold_tables(spark: SparkSession, silver: Silver, names=GOLD_TABLES, calendar_start: str = CALENDAR_START,
                calendar_end: str = CALENDAR_END) -> dict[str, DataFrame]:
    """The named dimensions and facts that silver gives, none of them written yet."""
    build = {
        "dim_customer": lambda: marts.dim_customer(silver.customers),
        "dim_product": lambda: marts.dim_product(silver.products),
        "dim_date": lambda: marts.dim_date(spark, calendar_start, calendar_end),
        "fact_sales": lambda: silver.fact_sales,
        "fact_orders": lambda: silver.fact_orders,
    }
    return {name: build[name]() for name in names}


def stage_gold(warehouse: Warehouse, tables: dict[str, DataFrame]) -> tuple[dict[str, Staged], dict[str, int]]:
    """Write gold tables without showing them; their rows are counted as they are written."""
    warehouse.ensure_layer("gold")

    def stage(name: str, df: DataFrame) -> tuple[Staged, int]:
        observed = Observation(f"stage_{name}")
        staged = warehouse.stage(df.observe(observed, F.count(F.lit(1)).alias("rows")), "gold", name)
        return staged, int(observed.get["rows"])

    done = dict(zip(tables, concurrently(lambda n=n, d=d: stage(n, d) for n, d in tables.items())))
    return {name: staged for name, (staged, _) in done.items()}, {name: rows for name, (_, rows) in done.items()}


def publish_gold(warehouse: Warehouse, silver: Silver) -> None:
    """Build all of gold and its KPI row, and show them together if no table is empty.

    Otherwise raises one error that names every empty table, and gold stays as it was.
    """
    staged, _ = stage_gold(warehouse, gold_tables(warehouse.spark, silver))
    quality.raise_on_failures(_gold_report(staged), "empty gold table(s)")
    kpi, _ = stage_gold(warehouse, {"kpi_summary": marts.kpi_summary(staged["fact_sales"].rows)})
    warehouse.show("gold", staged | kpi)


def _gold_report(staged: dict[str, Staged]) -> DataFrame:
    return quality.non_empty_report({name: table.rows for name, table in staged.items()})


def _write_gold(ctx: RefreshContext, names: list[str]) -> DataFrame:
    wh = ctx.warehouse
    silver = Silver(**{table: lambda t=table: wh.scan("silver", t) for table in SILVER_TABLES})
    staged, rows = stage_gold(wh, gold_tables(ctx.spark, silver, names, ctx.calendar_start, ctx.calendar_end))
    if ctx.staged is None:
        wh.show("gold", staged)
    else:
        ctx.staged.update(staged)
    return _report(ctx.spark, list(rows.items()), "table_name string, row_count bigint")


def gold_dimensions(ctx: RefreshContext) -> DataFrame:
    """Write the customer, product and date dimensions anew; rows per table."""
    return _write_gold(ctx, ["dim_customer", "dim_product", "dim_date"])


def gold_facts(ctx: RefreshContext) -> DataFrame:
    """Write the sales and order facts anew; rows per table."""
    return _write_gold(ctx, ["fact_sales", "fact_orders"])


def gold_validation(ctx: RefreshContext) -> DataFrame:
    """Count the run's gold tables; show them together, or raise once naming every empty one."""
    if ctx.staged:
        report = _gold_report(ctx.staged)
    else:
        report = quality.non_empty_report({t: ctx.warehouse.scan("gold", t) for t in GOLD_TABLES})
    rows = quality.raise_on_failures(report, "empty gold table(s)")
    if ctx.staged:
        ctx.warehouse.show("gold", ctx.staged)
    return _report(ctx.spark, [tuple(r) for r in rows], "table_name string, row_count bigint, passed boolean")


def kpi_refresh(ctx: RefreshContext) -> DataFrame:
    """Recompute the KPI row from the gold sales fact and publish it."""
    kpi = marts.kpi_summary(ctx.warehouse.scan("gold", "fact_sales"))
    ctx.warehouse.overwrite(kpi, "gold", "kpi_summary")
    return ctx.warehouse.scan("gold", "kpi_summary")
