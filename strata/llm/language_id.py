"""Language identification with naive Bayes over hashed character n-grams.

Training counts the character n-grams of labelled texts per language, in
Spark, and turns the counts into a matrix of log-probabilities with one row
per hash bucket and one column per language.  The matrix has a fixed size and
is broadcast.  A batch of texts is then a sparse matrix of bucket counts, and
its product with the log-probabilities gives the log-likelihoods.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.batches import bounded_sample, text_slices, texts_of

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and their log-probabilities per bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; a space for everything else."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text each belongs to, and letters per text.

    N-grams run over lower-cased letters; a run of other characters counts as
    one space, and n-grams of spaces only are left out.
    """
    joined = " ".join(texts) + " "
    points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    letter = points != 32
    letters = np.bincount(owner[letter], minlength=len(texts))
    keep = letter | np.concatenate(([True], letter[:-1]))
    points, owner, letter = points[keep], owner[keep], letter[keep]
    buckets, owners = [], []
    for order in ORDERS:
        size = len(points) - order + 1
        if size <= 0:
            continue
        value = np.full(size, order, dtype=np.uint32)
        for i in range(order):
            value = (value ^ points[i:i + size]) * _MIX[i]
            value ^= value >> 15
        inside = (owner[:size] == owner[order - 1:]) & (letter[:size] | (order > 1))
        buckets.append((value * _MIX[0] >> (32 - BUCKET_BITS))[inside])
        owners.append(owner[:size][inside])
    return np.concatenate(buckets), np.concatenate(owners), letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one task per language, and its texts as bucket -1."""
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in text_slices(batches):
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        buckets, owner, _ = ngram_buckets(texts_of(batch))
        for language in set(languages):
            rows = languages == language
            found = np.bincount(buckets[rows[owner]], minlength=1 << BUCKET_BITS)
            counts[language] = counts.get(language, 0) + found
            texts[language] = texts.get(language, 0) + int(rows.sum())
    for language, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([language] * (len(used) + 1), pa.string()),
            "bucket": pa.array(np.append(used, -1), pa.int32()),
            "n": pa.array(np.append(found[used], texts[language]), pa.int64()),
        })


def train_language_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", max_rows: int = 50_000) -> LanguageModel:
    """Fit on about ``max_rows`` labelled rows at most; null labels are left out.

    Only counts reach the driver: at most one per bucket and language.
    Without labelled rows the model knows no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample(rows, id_col, max_rows)
    counts = (rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts["lang"].to_pylist(), dtype=object)
    buckets, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    languages = sorted(set(names))
    likelihood = np.ones((1 << BUCKET_BITS, len(languages)))
    prior = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = names == language
        grams = own & (buckets >= 0)
        likelihood[buckets[grams], i] += n[grams]
        prior[i] = n[own & (buckets < 0)].sum()
    return LanguageModel(languages, np.log(prior / max(prior.sum(), 1)),
                         np.log(likelihood / likelihood.sum(axis=0, keepdims=True)))


def predict_languages(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Most likely language and its posterior probability for each text.

    Texts without letters are undetermined with probability 0.
    """
    if not model.languages or not texts:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    buckets, owner, letters = ngram_buckets(texts)
    total = np.tile(model.log_prior, (len(texts), 1))
    for i in range(len(model.languages)):
        column = model.log_likelihood[:, i]
        total[:, i] += np.bincount(owner, weights=column[buckets], minlength=len(texts))
    best = total.argmax(axis=1)
    posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    known = letters > 0
    names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
    return names, np.where(known, posterior, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).

    The whole text counts.  Null texts and texts without letters get
    ``und`` and 0; repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, probability = predict_languages(shared.value, texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(probability)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, schema)
