"""Batch ingestion of landing files into bronze tables.

Landing files are read with a declared schema (no inference pass), stamped
with the two lineage columns and appended to a bronze table.  The number of
rows is observed while the append runs, so the count is of what was written
and needs no second read of the files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import PIPELINE_CONF
from strata.sources.schemas import INGESTED_AT, SOURCE_FILE
from strata.sources.warehouse import Warehouse

# Reader options per landing format.  Landing folders are nested by date, so
# files are found recursively and no partition column is derived from the
# folder names.  CSV files carry one header line; an empty field is NULL there and
# a quoted empty field is an empty text, which needs a NULL mark no text holds.
FORMAT_OPTIONS = {
    "json": {"recursiveFileLookup": "true"},
    "csv": {"recursiveFileLookup": "true", "header": "true", "nullValue": "\x00"},
    "parquet": {"recursiveFileLookup": "true"},
    "orc": {"recursiveFileLookup": "true"},
}


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """List landing folders many to a task, also in sessions without the pipeline's settings."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), int(PIPELINE_CONF[LISTING_TASKS])))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingestion_metadata(df: DataFrame, ingested_at: dt.datetime | str | None = None) -> DataFrame:
    """Add ``_ingested_at`` and ``_source_file`` to rows read from files.

    ``_ingested_at`` is one value for the whole run (or micro-batch):
    ``current_timestamp()`` is fixed once per query, or pass a value to pin
    it.  ``_source_file`` is the URI of the file each row was read from
    (``file:/...`` form for local files).
    """
    stamp: Column
    if ingested_at is None:
        stamp = F.current_timestamp()
    else:
        stamp = F.lit(ingested_at).cast(T.TimestampType())
    return df.withColumns({
        INGESTED_AT: stamp,
        SOURCE_FILE: F.col("_metadata.file_path"),
    })


def read_landing(spark: SparkSession, path: str, file_format: str = "json",
                 schema: T.StructType | None = None, multi_line: bool = False,
                 options: dict[str, str] | None = None,
                 corrupt_record_column: str | None = None) -> DataFrame:
    """Read a landing folder.

    ``multi_line`` is for files that each hold one JSON document, such as a
    JSON array spread over many lines.  It is off by default: turned on
    against JSON Lines files it would keep only each file's first record.

    A malformed JSON or CSV record becomes a row of NULLs.  Name a
    ``corrupt_record_column`` to keep such a record's raw text in that
    column (NULL for good records), so bad input stays visible in bronze.
    ``options={"mode": "FAILFAST"}`` fails the read instead.
    """
    opts = dict(FORMAT_OPTIONS.get(file_format, {}))
    if multi_line:
        opts["multiLine"] = "true"
    if corrupt_record_column and schema is not None:
        opts["columnNameOfCorruptRecord"] = corrupt_record_column
        schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_record_column, T.StringType())])
    opts.update(options or {})
    reader = spark.read.format(file_format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    with listing_many_folders(spark):
        return reader.load(path)


def ingest_batch(warehouse: Warehouse, source_path: str, table: str, file_format: str = "json",
                 schema: T.StructType | None = None, multi_line: bool = False,
                 options: dict[str, str] | None = None,
                 ingested_at: dt.datetime | str | None = None,
                 layer: str = "bronze", corrupt_record_column: str | None = None) -> int:
    """Append one landing folder to a bronze table; return the rows read.

    Not idempotent by design: every run appends every file again with a
    new ``_ingested_at``.  The checkpointed stream in
    ``strata.streaming.ingest`` is the exactly-once path.
    """
    df = read_landing(warehouse.spark, source_path, file_format, schema, multi_line, options,
                      corrupt_record_column)
    df = ingestion_metadata(df, ingested_at)
    observed = Observation(f"ingest_{table}")
    df = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    warehouse.append(df, layer, table)
    return int(observed.get["rows"])
