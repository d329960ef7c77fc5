"""Mine hard negatives: rows of another label that are nearly as close as a true match.

Scores are exact inner products of whole numbers.  The candidates of a block are
packed: for every component, one wide integer holds that component of all candidates, each
in a field of its own and shifted to be positive.  Multiplying it by an anchor's
component serves all candidates at once.  The sum over the components
has every candidate's product in its field, once the shifts are taken off.

Blocks of candidates meet packets of anchors, both of bounded size, in two passes: the
first finds each anchor's positives, the second the negatives for each of them.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.session import new_workspace

BLOCK_ROWS = 8_192
PACKET_ANCHORS = 2_048


def packed_products(anchors: np.ndarray, rows: np.ndarray):
    """The inner products of each anchor with all rows, one array an anchor.

    Both are matrices of whole numbers with equally many columns.
    """
    low_anchor, low_row = min(0, int(anchors.min(initial=0))), min(0, int(rows.min(initial=0)))
    width = rows.shape[1]
    most = width * (int(anchors.max(initial=0)) - low_anchor) * (int(rows.max(initial=0)) - low_row)
    if most >= 1 << 63:
        raise ValueError("the vectors' components are too large for exact products")
    field = np.dtype("<u4" if most < 1 << 32 else "<u8")
    shifted = rows - low_row
    packed = [int.from_bytes(column.astype(field).tobytes(), "little") for column in shifted.T]
    # What the anchor's shift adds to each row's product.
    excess = low_anchor * shifted.sum(axis=1)
    for anchor in anchors:
        total = sum(map(mul, packed, (anchor - low_anchor).tolist()))
        fields = np.frombuffer(total.to_bytes(len(rows) * field.itemsize, "little"), dtype=field)
        yield fields.astype(np.int64) + excess + low_row * int(anchor.sum())


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _meet(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int],
          choose: Callable[[pd.Series, np.ndarray, np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """Score every anchor against every row, a block and a packet at a time.

    ``choose`` gets an anchor, the scores of the block's rows from the highest down
    and their order; it returns the rows to keep.
    """
    blocks, packets = sizes
    placed = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn(
        "packet", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packets - 1).cast("long"))))
    asked = anchors.withColumn("packet", F.pmod(F.xxhash64("row"), F.lit(packets))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    names = [field.split()[0] for field in schema.split(", ")]

    def score(block: pd.DataFrame, packet: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(packet):
            block = block.sort_values(["id", "row"], ignore_index=True)  # so equal scores rank by id
            width = max(block["v"].map(len).max(), packet["v"].map(len).max())
            products = packed_products(_matrix(packet["v"], width), _matrix(block["v"], width))
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            for anchor, scores in zip(packet.itertuples(), products):
                order = np.argsort(-scores, kind="stable")
                found += choose(anchor, scores[order], ids[order], labels[order])
        return pd.DataFrame(found, columns=names)

    return placed.groupBy("block", "packet").cogroup(asked.groupBy("block", "packet")).applyInPandas(score, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100, id_col: str = "vec_id",
                        vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    product.  For each, the ``negatives`` best rows of other labels are returned whose score
    lies between the given percentages of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores rank by the smaller id.

    ``vectors`` has whole numbers; a shorter vector counts as filled up with zeros.
    Rows with a null id or label and vectors that are null or hold null take no
    part.  Exact repeats of a row count once; rows that share an id but differ are
    rows of their own, though never a positive or negative of each other.  An anchor without
    positives, or a positive without negatives in its range, gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "hard-negatives")
    value = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & value.isNotNull()
              & ~F.exists(value, lambda x: x.isNull()))
    (vectors.where(usable)
     .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
             value.cast("array<long>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
     .distinct().withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    total, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    sizes = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // PACKET_ANCHORS))
    anchors = spark.read.parquet(f"{folder}/rows").where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def matches(anchor, scores, ids, labels):
        own = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))[:positives]
        return [(anchor.row, int(ids[i]), int(scores[i])) for i in own]

    in_order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    near = (_meet(rows, anchors, sizes, matches, "row long, id long, score long")
            .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= positives))
    near.groupBy("row").agg(F.collect_list(F.struct("place", "id", "score")).alias("p")).select(
        "row", F.col("p.place").alias("places"), F.col("p.id").alias("positives"),
        F.col("p.score").alias("limits")).write.parquet(f"{folder}/positives")
    matched = anchors.join(spark.read.parquet(f"{folder}/positives"), "row")

    def mistakes(anchor, scores, ids, labels):
        other = np.flatnonzero((labels != anchor.label) & (ids != anchor.id))
        found = []
        for place, positive, limit in zip(anchor.places, anchor.positives, anchor.limits):
            fits = other[(100 * scores[other] <= most_percent * limit)
                         & (100 * scores[other] >= least_percent * limit)][:negatives]
            found += [(anchor.row, anchor.id, int(place), int(positive), int(limit), int(ids[i]), int(scores[i]))
                      for i in fits]
        return found

    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (_meet(rows, matched, sizes, mistakes,
                  "row long, anchor_id long, place int, positive_id long, positive_score long, "
                  "negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
