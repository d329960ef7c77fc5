"""Silver orders of unknown customers wait in a table of their own.

A refresh can then go on to gold without them.  Once a customer arrives, their
orders are released into silver.  An order moves as a whole: its newest version
decides whether it waits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.merge import merge_parts
from strata.operators.refine import dedupe_latest
from strata.session import new_workspace
from strata.sources.warehouse import Warehouse, load_month

PARKED = "orders_parked"


def merge_or_park(warehouse: Warehouse, orders: DataFrame, order_by) -> None:
    """Merge new versions of orders, one for each order, into silver; park those of unknown customers.

    Parked orders are looked at again each time.  Silver is merged before the parked table is
    replaced: a run stopped in between leaves released orders in both, and the next run
    releases them again, which changes nothing.
    """
    spark = warehouse.spark
    if warehouse.exists("silver", PARKED):
        orders = dedupe_latest(orders.unionByName(warehouse.scan("silver", PARKED)), ["order_id"], order_by)
    customers = (warehouse.scan("silver", "customers").select("customer_id").distinct()
                 .withColumn("_known", F.lit(True)))
    folder = new_workspace(spark, "parking")
    (orders.join(customers, "customer_id", "left").select(*orders.columns, F.col("_known").isNotNull().alias("_known"))
     .write.parquet(folder))
    incoming = spark.read.parquet(folder)

    def newest_known(silver: DataFrame, new: DataFrame) -> DataFrame:
        both = silver.withColumn("_known", F.lit(True)).unionByName(new)
        return dedupe_latest(both, ["order_id"], order_by).where("_known").drop("_known")

    if warehouse.exists("silver", "orders"):
        merge_parts(warehouse, incoming, "silver", "orders", ["order_id"], newest_known)
    else:
        known = incoming.where("_known").drop("_known")
        warehouse.overwrite(known, "silver", "orders", by=load_month(known))
    warehouse.overwrite(incoming.where("NOT _known").drop("_known"), "silver", PARKED)
