"""The training-data jobs over a folder of tables, each as one result.

Every function takes a session and a folder with ``documents.parquet`` and the
other tables, and applies a job to all rows and whole texts of its table.
Tokenizer files are looked up in the folder named by the TOKENIZER_DIR
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm import (
    benchmark_overlap, exact_dedup, hard_negatives, language_id, lexical_search, near_copies, packing,
    personal_data, piece_encoding, quality, repeated_bytes, repeated_sentences, vector_search)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learnt on three of four folds."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(_fold(4) != 2))
    return (language_id.identify_languages(docs, model)
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    encoded = piece_encoding.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_shared_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without sentences that occur earlier."""
    return repeated_sentences.remove_shared_sentences(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span.kind.isin(*personal_data.BASE_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component under links of 75 % equal word shingles."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents")).drop("text_key")


def _whole_vector() -> Column:
    """Embeddings as whole 256ths; null stands for a component that is not finite."""
    return F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_inner_products(
        vectors.select("vec_id", _whole_vector().alias("vector")), F.col("vec_id") % 50 == 0, k=5)


def near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with some labels shifted.

    Every seventh vector gets the next of the ten labels, as if mislabelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), _whole_vector().alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_per_benchmark_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten words of a benchmark item, and of which."""
    found = benchmark_overlap.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document, learnt on four of five folds of the labels."""
    docs = _table(spark, folder, "documents")
    weights = quality.train_quality_model(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, weights).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without strings of 100 bytes that occur earlier."""
    left = repeated_bytes.remove_repeats(_table(spark, folder, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.coalesce(F.sha2("kept", 256), F.col("text_sha256")).alias("kept_sha256"))
