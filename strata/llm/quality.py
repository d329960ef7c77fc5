"""Quality classifier: logistic regression over hashed word n-grams.

The weights are learnt with follow-the-regularised-leader updates (per
coordinate steps, L1 and L2 penalties).  A bounded sample of labelled texts is
split into shards; each pass trains every shard in its own task, from the
shared weights, and averages the results.  A score is a sparse dot product.

Besides the words themselves, n-grams run over the words' forms (runs of
lower-case letters, capitals, digits and single symbols; a word that repeats
the one before has a form of its own), so unseen words still say something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import bounded_sample, text_slices, texts_of
from strata.llm.words import mix, word_hashes

BITS = 18
BIAS = (1 << BITS)  # the bias has the weight after all buckets
SHARDS = 8


def _form_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a"):ord("z") + 1] = 1
    table[ord("A"):ord("Z") + 1] = 2
    table[ord("0"):ord("9") + 1] = 3
    table[128:] = 1
    return table


_FORMS = _form_table()


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, their values, and the text each belongs to.

    An n-gram counts by its share in its text, so long texts weigh no more.
    """
    words, owner, forms = word_hashes(texts, _FORMS)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    forms = np.where(again, np.uint64(7), forms)
    scale = 1 / np.bincount(owner, minlength=len(texts))
    buckets, owners = [], []
    for kind, stream, orders in ((1, words, (1, 2)), (2, forms, (1, 2, 3))):
        for order in orders:
            size = len(stream) - order + 1
            if size <= 0:
                continue
            value = np.full(size, kind * 16 + order, dtype=np.uint64)
            for i in range(order):
                value = mix(value ^ stream[i:i + size])
            inside = owner[:size] == owner[order - 1:]
            buckets.append((value >> np.uint64(64 - BITS)).astype(np.int64)[inside])
            owners.append(owner[:size][inside])
    owners = np.concatenate(owners)
    return np.concatenate(buckets), scale[owners] * 4, owners


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, l1: float, l2: float) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
    return -shrunk / ((1 + np.sqrt(n)) / alpha + l2)


def _train_shard(texts: list[str], labels: np.ndarray, z: np.ndarray, n: np.ndarray,
                 alpha: float, l1: float, l2: float) -> None:
    """One pass of updates over the shard, in place."""
    for start in range(0, len(texts), 200):
        buckets, values, owner = features(texts[start:start + 200])
        order = np.argsort(owner, kind="stable")
        buckets, values, owner = buckets[order], values[order], owner[order]
        cuts = np.searchsorted(owner, np.arange(len(texts[start:start + 200]) + 1))
        for i, label in enumerate(labels[start:start + 200]):
            index, place = np.unique(buckets[cuts[i]:cuts[i + 1]], return_inverse=True)
            value = np.append(np.bincount(place, values[cuts[i]:cuts[i + 1]], len(index)), 1.0)
            index = np.append(index, BIAS)
            weight = _weights(z[index], n[index], alpha, l1, l2)
            margin = np.clip(weight @ value, -30, 30)
            gradient = (1 / (1 + np.exp(-margin)) - label) * value
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / alpha * weight
            n[index] = grown


def train_quality_model(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality", max_rows: int = 24_000,
                        passes: int = 3, alpha: float = 0.5, l1: float = 0.0005,
                        l2: float = 0.01) -> np.ndarray:
    """Weights learnt from about ``max_rows`` labelled documents at most.

    Null ids and labels are left out; of several labels for one document the
    lowest counts.  Without labelled rows all weights are 0 and every score
    is 0.5.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("double").alias("_label")))
    known = bounded_sample(known, "_id", max_rows)
    shard = F.pmod(F.xxhash64(F.col("_id"), F.lit("shard")), F.lit(SHARDS)).alias("shard")
    # The sample is bounded, so it may be broadcast; it is reread in each pass.
    rows = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(known), "_id").select("_id", "text", "_label", shard)
            .persist())
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)
    for _ in range(passes):
        start = docs.sparkSession.sparkContext.broadcast((z, n))

        def train(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["_id", "text"], kind="stable")
            group = group.iloc[np.random.default_rng(1).permutation(len(group))]
            own_z, own_n = (part.copy() for part in start.value)
            _train_shard(group["text"].tolist(), group["_label"].to_numpy(), own_z, own_n, alpha, l1, l2)
            return pd.DataFrame({"z": [own_z.astype("f4").tobytes()], "n": [own_n.astype("f4").tobytes()]})

        found = rows.groupBy("shard").applyInPandas(train, "z binary, n binary").collect()
        if not found:
            break
        z = np.mean([np.frombuffer(row.z, "f4") for row in found], axis=0, dtype="f8")
        n = np.mean([np.frombuffer(row.n, "f4") for row in found], axis=0, dtype="f8")
    rows.unpersist()
    return _weights(z, n, alpha, l1, l2).astype("f4")


def quality_scores(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """Probability of good quality for each text."""
    buckets, values, owner = features(texts)
    margin = np.bincount(owner, weights[buckets] * values, len(texts)) + weights[BIAS]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the likelihood of good quality.

    The whole text counts.  Null and empty texts get the score of a text
    without words; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = quality_scores(shared.value, texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, schema)


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3, *,
              text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            yield batch.filter(pa.array(quality_scores(shared.value, texts_of(batch, text_col)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
