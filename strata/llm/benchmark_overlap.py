"""Find passages of benchmark items in documents, exactly or nearly word for word.

An item's windows are its runs of ``window`` consecutive words; a shorter item is
one window.  A window occurs in a document where enough of its shingles (short
runs of words) stand at their places.  So at least one of a few shingles must
be there, and those are chosen to be the rarest over all documents:

1. One pass over the documents finds the shingles that any item has, and keeps
   each with the words around it.  A filter of fixed size holds the items' shingles.
2. Shingles are counted over all documents, and each window keeps only its necessary
   prefix in order of rarity.
3. A join on those shingles gives candidates.  A window that would begin before the
   document or end after it is left out, and the rest is compared word by word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.batches import text_slices
from strata.llm.terms import FILTER_BITS, in_filter, slot_filter, split_words
from strata.llm.words import ODD, mix
from strata.session import new_workspace


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        total = total * ODD + codes[place:place + len(total)]
    return mix(total + np.uint64(size))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _item_windows(items: DataFrame, id_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """Distinct windows with their words, the hashes of their shingles and the items that have them."""
    kind = items.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for item, text in zip(batch.column("item"), batch.column("text").to_pylist()):
                words = split_words(text)
                size = min(window, len(words))
                hashes = shingle_hashes(words, min(shingle, size)).view(np.int64)
                runs = range(len(words) - size + 1 if words else 0)
                held = size - min(shingle, size) + 1
                yield pa.RecordBatch.from_pydict({
                    "item": pa.array([item.as_py()] * len(runs), item.type),
                    "words": pa.array([words[i:i + size] for i in runs], pa.list_(pa.binary())),
                    "shingles": pa.array([hashes[i:i + held] for i in runs], pa.list_(pa.int64()))})

    return (items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"item {kind}, words array<binary>, shingles array<long>")
            .groupBy("words", "shingles").agg(F.collect_set("item").alias("items")))


def _shared_shingles(docs: DataFrame, found: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """Every document's number of words and its shingles that pass the filter.

    A shingle comes with its place and with the words that any window around it can
    hold; ``before`` of them stand before the shingle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(found)
    kind = docs.schema["id"].dataType.simpleString()
    hit = pa.struct([("shingle", pa.int64()), ("place", pa.int32()), ("before", pa.int32()),
                     ("around", pa.list_(pa.binary()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, hits = [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                own = []
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    for place in np.flatnonzero(in_filter(shared.value, _slots(hashes))).tolist():
                        # A window shorter than the shingles' full length is one shingle.
                        rest = window - size if size == sizes[-1] else 0
                        start = max(0, place - rest)
                        own.append({"shingle": hashes[place].view(np.int64), "place": place, "before": place - start,
                                    "around": words[start:place + size + rest]})
                counts.append(len(words))
                hits.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(hit))],
                ["row", "id", "n_words", "hits"])

    return docs.mapInArrow(
        find, f"row long, id {kind}, n_words long, "
              "hits array<struct<shingle: long, place: int, before: int, around: array<binary>>>")


def _rarest(windows: DataFrame, counts: DataFrame, containment: float) -> DataFrame:
    """Each window's necessary shingles: if all of them are missing, too few are left."""
    held = F.size("shingles")
    needed = F.ceil(held * F.lit(containment) - 1e-9)
    numbered = windows.withColumn("needed", F.greatest(F.lit(1), needed)).select(
        "*", F.posexplode("shingles").alias("offset", "shingle"))
    rarity = Window.partitionBy("words").orderBy(F.coalesce("n", F.lit(0)), "shingle", "offset")
    return (numbered.join(counts, "shingle", "left").withColumn("rank", F.row_number().over(rarity))
            .where(F.col("rank") <= held - F.col("needed") + 1)
            .select("shingle", "offset", "words", "items", "needed", held.alias("held")))


def _occurs(containment: float) -> Column:
    """Whether the words at the window's place hold enough of its shingles."""
    there = F.slice("around", F.col("before") - F.col("offset") + 1, F.size("words"))
    if containment == 1:
        return there == F.col("words")
    size = F.size("words") - F.col("held") + 1
    same = F.filter(F.sequence(F.lit(1), F.col("held")),
                    lambda i: F.slice(there, i, size) == F.slice("words", i, size))
    return F.size(same) >= F.col("needed")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, *, window: int = 10, shingle: int = 5,
                            containment: float = 1.0, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: the passages it shares with benchmark items.

    Returns ``doc_id``, ``n_words``, ``spans`` (start and end of each covered run of
    words, end exclusive, in order) and ``items`` (ids of the items found, without
    order).  ``containment`` is the share of a window's shingles that must stand at
    their places; at 1 the words must be equal.

    Null and empty texts have no words and no passages.  Repeated documents get a row
    each, equal items are all named, and items without an id mark words
    but are not named.  Without items or documents nothing is found.  Other columns
    are ignored.
    """
    if not 1 <= shingle <= window or not 0 < containment <= 1:
        raise ValueError("shingles must fit the window, and containment lie above 0 and up to 1")
    spark = docs.sparkSession
    folder = new_workspace(spark, "benchmark")
    _item_windows(items, item_col, item_text_col, window, shingle).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    length = F.size("words") - F.size("shingles") + 1
    sizes = sorted({row[0] for row in windows.select(length).distinct().collect()} | {shingle})
    found = slot_filter(windows.select(F.explode("shingles").alias("s")).select(
        F.shiftrightunsigned("s", 64 - FILTER_BITS)))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    _shared_shingles(rows, found, sizes, window).write.parquet(f"{folder}/documents")
    seen = spark.read.parquet(f"{folder}/documents")
    hits = seen.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    prefixes = _rarest(windows, hits.groupBy("shingle").agg(F.count("*").alias("n")), containment)

    fits = ((F.col("before") >= F.col("offset"))
            & (F.col("before") - F.col("offset") + F.size("words") <= F.size("around")))
    places = (hits.join(prefixes, "shingle").where(fits & _occurs(containment))
              .select("row", (F.col("place") - F.col("offset")).alias("start"),
                      (F.col("place") - F.col("offset") + F.size("words")).alias("end"), "items"))

    # Overlapping places join into spans: one begins where no earlier place reaches.
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (places.select("row", "start", "end").distinct()
             .withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
             .withColumn("span", F.sum("new").over(in_order))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    named = (places.select("row", F.explode("items").alias("item")).distinct()
             .groupBy("row").agg(F.collect_list("item").alias("items")))
    return (seen.select("row", "id", "n_words").join(spans, "row", "left").join(named, "row", "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("spans", F.array()).alias("spans"),
                    F.coalesce("items", F.array()).alias("items")))
