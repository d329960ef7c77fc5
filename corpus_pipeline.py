"""From raw documents to packed training sequences.

Every stage takes a session, the documents that the stage before it kept, and
the folder of the source tables.  ``run`` applies them in turn and writes each
result to the shared scratch folder, so a lost executor costs one stage at
most.  The stages keep all columns of the documents; the last one returns the token
ids of each piece of each document, and where it lies in which sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact_dedup, near_copies, packing, personal_data, quality
from strata.llm.queries import tokenizer_file
from strata.session import new_workspace

# Documents scoring lower are rejected.
LEAST_QUALITY = 0.3
# Executors still hold memory of earlier stages when near copies are sought, so buckets are small.
BUCKET_SHINGLES = 1 << 19


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labels does not reject."""
    weights = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, weights, LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group linked by 75 % equal word shingles."""
    return near_copies.drop_near_copies(docs, bucket_shingles=BUCKET_SHINGLES)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact_documents(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their place in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-copy dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
