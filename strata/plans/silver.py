"""Silver recipes: from bronze rows to one current row per record.

Each recipe is a pure function of a bronze DataFrame.  The order of steps
matters where it changes results: the completeness filter runs before the
latest version is chosen, so an invalid newest version lets an older valid
one win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.refine import (
    VERSION_ORDER,
    dedupe_latest,
    derive_order_date,
    latest_load_rows,
    require_not_null,
)
from strata.sources.schemas import INGESTED_AT, SOURCE_FILE

ORDER_REQUIRED = ("order_id", "customer_id")

# Silver table name -> (key columns, columns that must be present).  Lines of the plain feed have no key.
SILVER_KEYS = {
    "orders": (["order_id"], ORDER_REQUIRED),
    "customers": (["customer_id"], ("customer_id",)),
    "products": (["product_id"], ("product_id",)),
    "clickstream": (["event_id"], ("event_id",)),
    "order_lines": ([], ("order_id",)),
    "order_items": (["order_id", "line_number"], ("order_id", "line_number")),
}


def delivery_folder() -> Column:
    """The landing folder a row's file lies in."""
    name = F.substring_index(SOURCE_FILE, "/", -1)
    return F.substring(F.col(SOURCE_FILE), F.lit(1), F.length(SOURCE_FILE) - F.length(name))


def delivery_order() -> tuple:
    """``VERSION_ORDER`` for runs that load several deliveries at once.

    All files of a run share one ``_ingested_at``.  The landing folders, named
    so that they sort by delivery time, then tell which delivery is the newest.
    """
    return (INGESTED_AT, delivery_folder().desc_nulls_last(), "updated_at", SOURCE_FILE)


def refine(bronze: DataFrame, keys, required, order_by=VERSION_ORDER, columns=None) -> DataFrame:
    """Require columns, then keep the latest version per key.

    ``columns`` narrows the result to the columns a consumer needs (keys and
    ordering columns are always kept).  The narrowing happens before the
    latest-version pick, so the scan reads only those columns; ties on every
    ordering value are then broken among the kept columns.
    """
    if columns is not None:
        named = {c for c in order_by if isinstance(c, str)}
        wanted = set(keys) | set(required) | named | set(columns)
        bronze = bronze.select(*[c for c in bronze.columns if c in wanted])
    return dedupe_latest(require_not_null(bronze, required), keys, order_by)


def silver_orders(bronze_orders: DataFrame, columns=None, order_by=VERSION_ORDER) -> DataFrame:
    """Orders with both ids, latest version per order_id, plus order_date."""
    if columns is not None:
        columns = set(columns) | {"order_timestamp"}
    return derive_order_date(refine(bronze_orders, ["order_id"], ORDER_REQUIRED, order_by, columns))


def silver_customers(bronze_customers: DataFrame, columns=None, order_by=VERSION_ORDER) -> DataFrame:
    """Customers with an id, latest version per customer_id, values as written."""
    return refine(bronze_customers, ["customer_id"], ["customer_id"], order_by, columns)


def silver_products(bronze_products: DataFrame, columns=None, order_by=VERSION_ORDER) -> DataFrame:
    """Products with an id, latest version per product_id; NaN prices kept."""
    return refine(bronze_products, ["product_id"], ["product_id"], order_by, columns)


def silver_order_lines(bronze_lines: DataFrame, by_delivery: bool = False) -> DataFrame:
    """Every line of each order's latest load, repeats kept.

    Lines have no key of their own: a load carries an order's complete set
    of lines, and a later load replaces it.  With ``by_delivery`` each landing
    folder counts as a load of its own (see ``delivery_order``), so an order
    amended between two runs keeps only its newest lines.
    """
    lines = require_not_null(bronze_lines, ["order_id"])
    if not by_delivery:
        return latest_load_rows(lines, "order_id", INGESTED_AT)
    delivered = lines.withColumn("_delivery", F.struct(F.col(INGESTED_AT), delivery_folder()))
    return latest_load_rows(delivered, "order_id", "_delivery").drop("_delivery")


# What decides between the revisions of a line, in the feed that sends changed lines only.
ORDER_ITEM_ORDER = ("revision", INGESTED_AT, SOURCE_FILE, "removed", "product_id", "quantity", "unit_price")


def silver_order_items(bronze_items: DataFrame) -> DataFrame:
    """The latest revision of every order line that has both keys, removals included.

    A removal stays in the silver table, so an older revision that arrives late can't bring its
    line back; :func:`items_on_order` leaves removed lines out.
    """
    keys, required = SILVER_KEYS["order_items"]
    return dedupe_latest(require_not_null(bronze_items, required), keys, ORDER_ITEM_ORDER)


def items_on_order(silver_items: DataFrame) -> DataFrame:
    """The lines that are on their order now."""
    return silver_items.where(~F.coalesce("removed", F.lit(False)))


def orders_history(bronze_orders: DataFrame) -> DataFrame:
    """Every version an order has had in silver, with the time it was valid.

    A load opens a version when the order's row differs from the one before in
    any column but the lineage; ``valid_to`` is NULL for the current version.
    """
    valid = require_not_null(bronze_orders, ORDER_REQUIRED)
    loads = dedupe_latest(valid, ["order_id", INGESTED_AT], ("updated_at", SOURCE_FILE))
    state = F.struct(*[c for c in bronze_orders.columns if c not in (INGESTED_AT, SOURCE_FILE)])
    in_time = Window.partitionBy("order_id").orderBy(INGESTED_AT)
    opened = (loads.withColumn("_before", F.lag(state).over(in_time))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before"))
    return (derive_order_date(opened)
            .withColumn("valid_from", F.col(INGESTED_AT))
            .withColumn("valid_to", F.lead(INGESTED_AT).over(in_time)))


def silver_clickstream(bronze_clicks: DataFrame) -> DataFrame:
    """One row per event_id: redelivered copies of an event are dropped."""
    return refine(bronze_clicks, ["event_id"], ["event_id"], (INGESTED_AT, SOURCE_FILE))


def replay_loads(bronze_orders: DataFrame) -> DataFrame:
    """Silver orders after applying every load, in load order, as its own upsert.

    Each load's upsert source is its valid rows, one per order_id (greatest
    updated_at, then _source_file), and applying loads in increasing
    ``_ingested_at`` lets the last load that carries an order decide its
    row.  That fold picks, per order, the row first in (``_ingested_at``,
    ``updated_at``, ``_source_file``) descending, so it runs as one top-1
    pass per order: distributed, with the limit applied on each map task
    before the shuffle, and no per-load loop on the driver.
    """
    valid = require_not_null(bronze_orders, ORDER_REQUIRED)
    last_load_wins = (INGESTED_AT, "updated_at", SOURCE_FILE)
    return derive_order_date(dedupe_latest(valid, ["order_id"], last_load_wins))
