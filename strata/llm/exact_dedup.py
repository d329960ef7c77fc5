"""Exact deduplication with streaming state.

Texts are equal when nothing but white space tells them apart.  Each
document's digest, with its id and where it lies, goes through a streaming
aggregation keyed by digest.  Its state lives on disk (RocksDB, with
checkpoints in the shared scratch folder) and never expires, so it covers every
row however many micro-batches there are.  The state keeps no text; where a
digest was hit more than once, the full texts are compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.batches import unused_name
from strata.session import new_workspace

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Many small stores: room reserved in advance would outweigh their content.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without space and U+0009 to U+000D; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space) and ``keep_file``, the
    file that holds the row that stays.  Of equal texts the longest original
    stays, then the smallest id (null ids last); of fully repeated rows one
    stays.  A null text counts as empty.  Other columns are ignored.

    Raises if different texts have one digest, so none is taken for a copy.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "exact-dedup")
    digests = docs.select(
        _digest(F.col(text_col)).alias("text_sha256"),
        F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"),
        F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"),
        F.input_file_name().alias("file"))
    digests.write.parquet(f"{folder}/digests")

    stream = spark.readStream.schema(digests.schema).parquet(f"{folder}/digests")
    state = stream.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                       "doc_id", "row_id", "file")).alias("keep"))

    def save(changed: DataFrame, batch: int) -> None:
        # A repeated micro-batch replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{folder}/state/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/checkpoint").start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    saved = spark.read.schema(f"{_ddl(state)}, batch int").parquet(f"{folder}/state")
    groups = saved.groupBy("text_sha256").agg(
        F.max("group_size").alias("group_size"), F.max_by("keep", "batch").alias("keep"))
    _compare_texts(docs, groups, text_col)
    return (spark.read.parquet(f"{folder}/digests").join(groups, "text_sha256")
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("keep.row_id")).alias("kept"), "text_sha256",
                    F.col("keep.file").alias("keep_file")))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema.fields)


def _compare_texts(docs: DataFrame, groups: DataFrame, text_col: str) -> None:
    """Raise unless all texts with one digest are equal to the last byte.

    The smallest and the largest text of a digest are combined per task before
    the shuffle, so a text with very many copies moves once per task.
    """
    hits = groups.where("group_size > 1").select("text_sha256")
    texts = docs.select(_digest(F.col(text_col)).alias("text_sha256"), normalised(F.col(text_col)).alias("text"))
    different = (texts.join(hits, "text_sha256", "left_semi").groupBy("text_sha256")
                 .agg(F.min("text").alias("least"), F.max("text").alias("most"))
                 .where("least != most").select("text_sha256").first())
    if different:
        raise ValueError(f"different texts share the digest {different.text_sha256}")


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; see :func:`find_copies`."""
    own, keep_id, keep_digest = (unused_name(docs, name) for name in ("own_digest", "keep_id", "keep_digest"))
    kept = (find_copies(docs, id_col=id_col, text_col=text_col).where("kept")
            .select(F.col("doc_id").alias(keep_id), F.col("text_sha256").alias(keep_digest)))
    staying = docs.withColumn(own, _digest(F.col(text_col))).join(
        kept, F.col(own).eqNullSafe(F.col(keep_digest)) & F.col(id_col).eqNullSafe(F.col(keep_id)), "left_semi")
    # Fully repeated rows, and equal texts under one id, match together.
    return staying.dropDuplicates([own]).select(*docs.columns)
