"""Silver orders kept current from a stream of bronze orders.

Each micro-batch is refined (completeness filter, latest version per
order, order date) and merged into the silver table with an upsert that
never lets an older version replace a newer one.  Because that merge keeps
the greater version whatever order batches arrive in, the final table is
the same for any split into micro-batches, and replaying a batch after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.merge import merge_latest_into
from strata.operators.refine import VERSION_ORDER
from strata.plans import silver as recipes
from strata.sources.warehouse import Warehouse
from strata.streaming.ingest import FORMAT_OPTIONS


def stream_silver_orders(warehouse: Warehouse, source_path: str, checkpoint_path: str,
                         schema: T.StructType, file_format: str = "parquet",
                         max_files_per_trigger: int | None = None,
                         table: str = "orders") -> StreamingQuery:
    """Upsert every available file of bronze orders into silver orders, then stop.

    ``schema`` is the bronze schema (business and lineage columns): the
    stream reads bronze rows as they are, lineage included.
    """
    spark = warehouse.spark
    opts = dict(FORMAT_OPTIONS.get(file_format, {}))
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = spark.readStream.format(file_format).options(**opts).schema(schema).load(source_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        refined = recipes.silver_orders(batch)
        merge_latest_into(warehouse, refined, "silver", table, ["order_id"], VERSION_ORDER)

    query = (stream.writeStream.option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).foreachBatch(upsert).start())
    query.awaitTermination()
    return query
