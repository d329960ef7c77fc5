"""Ranked full-text search of documents, one term owner after another.

Documents lie in parts of a few thousand.  Each part keeps an index: for every term
that any query has, the places and counts of the documents that hold it.  The terms
have owners by their rarity.  Bundles of queries pass from owner to owner, and carry
the scores gathered so far for each document of a part (an accumulator); an owner
adds what its terms are worth.  Rare terms come first: documents that
can't reach a query's best ``k`` any more, even with all that later owners could
add, are left behind on the way.

Parts and bundles have a bounded size, so a group never grows with the table.  All
weights and scores are whole numbers, so the result doesn't depend on the order
in which they are added.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.batches import text_slices
from strata.llm.terms import FILTER_BITS, slot_filter, split_words
from strata.session import new_workspace

PART_BYTES = 16 << 20
BUNDLE_QUERIES = 256
# Shares of documents that hold a term, above which the next owner has it.
OWNED_BELOW = (0.01, 0.1)

# Saturation and length correction of a term's count, in whole numbers.
SCALE, SATURATION, LENGTH_SHARE = 1_000_000_000, 8, 75


def _terms_of_queries(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Terms and their counts of every query, which gets a number."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = [Counter(split_words(text)) for text in batch.column("text").to_pylist()]
            yield batch.select(["query", "id"]).append_column("terms", pa.array(
                [list(own) for own in counts], pa.list_(pa.binary()))).append_column("times", pa.array(
                    [list(own.values()) for own in counts], pa.list_(pa.int64())))

    kind = queries.schema[id_col].dataType.simpleString()
    return (queries.select(F.monotonically_increasing_id().alias("query"), F.col(id_col).alias("id"),
                           F.col(text_col).alias("text"))
            .mapInArrow(split, f"query long, id {kind}, terms array<binary>, times array<long>"))


def _index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Parts of documents with an entry for each term that passes the filter ``wanted``.

    An entry has three numbers a document: its place in the part, the term's count
    and the document's length.  An entry without a term names the documents of the part
    instead, in order of their ids, and has their lengths.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted.tobytes())
    kind = docs.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        part = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, max_bytes=PART_BYTES):
            batch = batch.sort_by("id")
            entries: dict[bytes, array] = defaultdict(lambda: array("q"))
            lengths = array("q")
            for place, text in enumerate(batch.column("text")):
                words = split_words(text.as_py())
                lengths.append(len(words))
                for term, count in Counter(words).items():
                    slot = zlib.crc32(term) >> (32 - FILTER_BITS)
                    if bits[slot >> 3] >> (slot & 7) & 1:
                        entries[term].extend((place, count, len(words)))
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * (len(entries) + 1), pa.int64()),
                pa.array([None, *entries], pa.binary()),
                pa.ListArray.from_arrays(
                    np.cumsum([0, len(lengths), *map(len, entries.values())]).astype(np.int32),
                    np.concatenate([np.frombuffer(own, np.int64) for own in (lengths, *entries.values())])),
                pa.ListArray.from_arrays(np.array([0] + [len(ids)] * (len(entries) + 1), np.int32), ids),
            ], ["part", "term", "entry", "ids"])
            part += 1

    return docs.mapInArrow(index, f"part long, term binary, entry array<long>, ids array<{kind}>")


def _add(k: int, documents: int, words: int):
    """The work of a term owner on one bundle of queries and one part of documents."""
    def add(bundle: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        if not len(owned):
            return bundle
        size = 1 + max([int(places.max()) for places in bundle["places"] if len(places)]
                       + [int(entry[::3].max()) for entry in owned["entry"]])
        scores: dict[int, np.ndarray] = {}
        for query, places, gathered in zip(bundle["query"], bundle["places"], bundle["scores"]):
            scores[query] = np.zeros(size, np.int64)
            scores[query][places] = gathered
        later: dict[int, int] = {}
        for entry, weight, queries, times, rest in zip(
                owned["entry"], owned["weight"], owned["queries"], owned["times"], owned["rest"]):
            places, count, length = entry[::3], entry[1::3], entry[2::3]
            long = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // words
            worth = weight * (SCALE * count // (1000 * count + SATURATION * long))
            for query, n, more in zip(queries, times, rest):
                if query not in scores:
                    scores[query] = np.zeros(size, np.int64)
                scores[query][places] += n * worth
                later[query] = more
        rows = []
        for query, own in scores.items():
            least = max(1, np.partition(own, -k)[-k] if size >= k else 0)
            places = np.flatnonzero((own > 0) & (own + later.get(query, np.iinfo(np.int64).max // 4) >= least))
            rows.append((query, places, own[places]))
        out = pd.DataFrame(rows, columns=["query", "places", "scores"])
        return out.assign(part=owned["part"].iloc[0], bundle=owned["bundle"].iloc[0])

    return add


def rank_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query row.

    Returns the query's id as ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``, rows without one last.  A term counts the more, the fewer documents
    hold it, the more often it stands in the document and query and the shorter the
    document is.

    Null and empty texts have no terms: such documents are never found, and such queries
    find nothing.  Repeated documents are found each, and repeated queries answered each.
    Without documents or queries there are no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "lexical-search")
    _terms_of_queries(queries, query_col, query_text_col).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    terms = asked.select("query", F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        "query", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))
    wanted = slot_filter(terms.select(F.shiftright(F.crc32("term"), 32 - FILTER_BITS)))
    _index(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), wanted).write.parquet(
        f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    parts = index.where("term is null")
    documents, words = parts.select(F.explode("entry").alias("n")).where("n > 0").agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    # Weights of terms by the number of documents that hold them.
    held = index.where("term is not null").groupBy("term").agg((F.sum(F.size("entry")) / 3).alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("n") + 1)))
    owner = sum((F.col("n") > share * documents).cast("int") for share in OWNED_BELOW)
    weighted = terms.join(held, "term").select("query", "term", "times", weight.alias("weight"), owner.alias("owner"))
    # What the later owners can add at most: a term's count is worth less than SCALE / 1000.
    most = F.sum(F.col("times") * F.col("weight") * (SCALE // 1000))
    after = Window.partitionBy("query").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    bundles = max(1, -(-asked.count() // BUNDLE_QUERIES))
    owned = (weighted.withColumn("rest", F.coalesce(most.over(after), F.lit(0)))
             .groupBy("term", "weight", "owner", F.pmod(F.xxhash64("query"), F.lit(bundles)).alias("bundle"))
             .agg(F.collect_list(F.struct("query", "times", "rest")).alias("q"))
             .select("term", "weight", "owner", "bundle", F.col("q.query").alias("queries"),
                     F.col("q.times").alias("times"), F.col("q.rest").alias("rest")))
    owned.write.parquet(f"{folder}/owned")
    owned = spark.read.parquet(f"{folder}/owned")

    schema = "query long, places array<long>, scores array<long>, part long, bundle long"
    gathered = spark.createDataFrame([], schema)
    for number in range(len(OWNED_BELOW) + 1):
        entries = index.where("term is not null").drop("ids").join(owned.where(F.col("owner") == number), "term")
        gathered = gathered.groupBy("part", "bundle").cogroup(entries.groupBy("part", "bundle")).applyInPandas(
            _add(k, documents, words), schema)

    # A part's documents stand in order of their ids, so its own best k are final.
    score = F.col("found.scores")
    in_part = Window.partitionBy("query", "part").orderBy(score.desc(), "found.places")
    best = (gathered.select("query", "part", F.explode(F.arrays_zip("places", "scores")).alias("found"))
            .withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= k))
    named = best.join(parts.select("part", "ids"), "part").select(
        "query", F.get("ids", F.col("found.places").cast("int")).alias("doc_id"), score.alias("score"))
    overall = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (named.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= k)
            .join(asked.select("query", F.col("id").alias("item_id")), "query")
            .select("item_id", "rank", "doc_id", "score"))
