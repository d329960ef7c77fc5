"""Bronze tables kept as Parquet files in one folder.

A bronze folder holds one Parquet table per feed, named as below.  Each
holds every delivered record, load after load, with the two lineage columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import FEEDS, with_lineage

# Feed name -> bronze table name in a bronze folder.
BRONZE_TABLES = {
    "orders": "order_records",
    "order_lines": "order_line_records",
    "customers": "customer_records",
    "products": "product_records",
    "clickstream": "clickstream_records",
}


def bronze_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


# Bronze table name -> its declared schema (business and lineage columns).
BRONZE_SCHEMAS = {table: with_lineage(FEEDS[feed]) for feed, table in BRONZE_TABLES.items()}


def read_bronze(spark: SparkSession, folder: str, feed_or_table: str) -> DataFrame:
    """Read one bronze table from a bronze folder, by feed or table name.

    Known tables are read with their declared schema, so no job is spent
    reading Parquet footers to learn it.
    """
    table = BRONZE_TABLES.get(feed_or_table, feed_or_table)
    reader = spark.read
    if table in BRONZE_SCHEMAS:
        reader = reader.schema(BRONZE_SCHEMAS[table])
    return reader.parquet(bronze_path(folder, table))


class BronzeFolder:
    """The five bronze tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, feed_or_table: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, feed_or_table)

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def clickstream(self) -> DataFrame:
        return self.table("clickstream")
