"""Exact top-k inner products with block-at-a-time pruning.

Rows lie in blocks.  Each block knows the largest and the smallest value of
every dimension, which bounds the score any of its rows can reach with a query.
Each query meets the blocks by falling bound and stops once the next bound is
below its k-th best score so far.  Nothing is approximate.

Every part of the table meets every packet of queries in a group of its own, so
a task holds a bounded number of rows and of queries at a time.  Each group keeps
its queries' k best, and the groups' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 128
PART_ROWS = 16_384
QUERY_PACKET = 1_024


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def blocks_of(rows: np.ndarray) -> np.ndarray:
    """Order of the rows that puts similar ones side by side.

    Rows are split at the median of their widest dimension until a block is
    left, which keeps each block's values close together.
    """
    order = []
    todo = [np.arange(len(rows))]
    while todo:
        own = todo.pop()
        if len(own) <= BLOCK_ROWS:
            order.append(own)
            continue
        widest = int(rows[own].var(axis=0).argmax())
        middle = -(-len(own) // 2 // BLOCK_ROWS) * BLOCK_ROWS
        split = np.argpartition(rows[own, widest], min(middle, len(own) - 1))
        todo += [own[split[middle:]], own[split[:middle]]]
    return np.concatenate(order)


def search_blocks(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows: query positions, row ids and scores.

    A row with the query's own id is no candidate; of equal scores the
    smaller id is better.
    """
    order = blocks_of(rows)
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        block = turn[active, step]
        # An equal score can still win by its id, so only lower bounds end a search.
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        by_block = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[by_block])) + 1
        for own in np.split(by_block, cuts):
            query, start = active[own], starts[block[own[0]]]
            found = queries[query] @ rows[start:start + BLOCK_ROWS].T
            names = np.broadcast_to(ids[start:start + BLOCK_ROWS], found.shape)
            found = np.where(names == query_ids[query, None], -np.inf, found)
            scores = np.concatenate([best[query], found], axis=1)
            names = np.concatenate([best_ids[query], names], axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[query] = np.take_along_axis(scores, top, axis=1)
            best_ids[query] = np.take_along_axis(names, top, axis=1)
    query, place = np.nonzero(best > -np.inf)
    return query, best_ids[query, place], best[query, place]


def top_inner_products(vectors: DataFrame, is_query: Column, *, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    ``vectors`` has whole numbers, whose products are exact up to 2**53.
    ``is_query`` picks the queries among the rows; candidates are all rows with
    another id.  Rows without id, null vectors and vectors that hold null or
    non-finite values take no part; a shorter vector counts as filled up with
    zeros.  Queries with fewer than ``k`` candidates get all of them.  Exact repeats of a
    row count once; queries that share an id but differ are answered each.
    """
    value = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & value.isNotNull()
              & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), value.cast("array<double>").alias("v"),
                                        is_query.alias("q")).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    parts, n_packets = max(1, -(-total // PART_ROWS)), max(1, -(-asked // QUERY_PACKET))
    spread = F.xxhash64("id", "v")
    packets = rows.where("q").withColumn("packet", F.pmod(spread, F.lit(n_packets)))
    packed = (packets.groupBy("packet")
              .agg(F.collect_list(F.struct("id", "v", F.xxhash64("v").alias("version"))).alias("queries"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    placed = rows.select(F.pmod(spread, F.lit(parts)).cast("int").alias("part"), "id", "v").withColumn(
        "packet", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_packets - 1).cast("long"))))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "version": [], "vec_id": [], "score": []}, dtype="int64")]
        for queries in right["queries"] if len(left) else []:
            width = max(max(map(len, left["v"])), max(len(own["v"]) for own in queries))
            query_ids = np.array([own["id"] for own in queries])
            query, ids, scores = search_blocks(
                left["id"].to_numpy(), _matrix(left["v"], width), query_ids,
                _matrix([own["v"] for own in queries], width), k)
            versions = np.array([own["version"] for own in queries])
            out.append(pd.DataFrame({"query_id": query_ids[query], "version": versions[query], "vec_id": ids,
                                     "score": scores.astype("int64")}))
        return pd.concat(out)

    found = placed.groupBy("part", "packet").cogroup(packed.groupBy("part", "packet")).applyInPandas(
        search, "query_id long, version long, vec_id long, score long")
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
