"""As-of join: for each row, the latest row of another table up to its time.

Both tables run through one stream sorted by time, in which every row takes the last match
seen so far; no pairs are formed.  A key's time is cut into slices, so a key that holds a large
share of the rows is spread over many tasks: the last match of each slice
is found first, with a partially combined aggregate, and handed on to the slices
after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86_400


def asof_join(left: DataFrame, right: DataFrame, *, on: str, left_time: str, right_time: str,
              take: list[str], ties: list[str] | None = None, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every left row with the columns ``take`` of the latest right row at or before it.

    Rows match on equal ``on``; of several right rows at the same time the one with the greatest
    ``ties`` (by default ``take``) counts, NULL lowest.  Left rows without a match, a key or a time
    get NULLs.  Right rows without a key or time match nothing, and their repeats change
    nothing.  ``slice_seconds`` is the span of time of one key that a single task sorts.
    """
    def slice_of(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (slice_seconds * 1_000_000))

    match = F.struct(F.col(right_time).alias("time"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties or take)],
                     F.struct(*take).alias("taken"))
    events = (right.where(F.col(on).isNotNull() & F.col(right_time).isNotNull())
              .select(F.col(on).alias("key"), slice_of(right_time).alias("slice"), match.alias("match")))
    row = F.struct(*left.columns)
    timed = F.col(on).isNotNull() & F.col(left_time).isNotNull()
    asked = left.where(timed).select(F.col(on).alias("key"), slice_of(left_time).alias("slice"),
                                     F.col(left_time).alias("time"), row.alias("row"))

    # The last match before each slice, for slices that left rows lie in.
    none = F.lit(None).cast(events.schema["match"].dataType)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.unionByName(asked.select("key", "slice", none.alias("match")).distinct())
              .groupBy("key", "slice").agg(F.max("match").alias("match"))
              .select("key", "slice", F.last("match", ignorenulls=True).over(earlier).alias("match"))
              .where(F.col("match").isNotNull()))

    no_row = F.lit(None).cast(asked.schema["row"].dataType)
    stream = (events.unionByName(before)
              .select("key", "slice", F.col("match.time").alias("time"), "match", no_row.alias("row"))
              .unionByName(asked.select("key", "slice", "time", none.alias("match"), "row")))
    # At equal times matches come before left rows, the best of them last.
    in_time = (Window.partitionBy("key", "slice").orderBy("time", F.col("row").isNotNull(), "match")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (stream.withColumn("match", F.last("match", ignorenulls=True).over(in_time))
             .where(F.col("row").isNotNull()).select("row.*", *[F.col(f"match.taken.{c}").alias(c) for c in take]))
    untimed = left.where(~timed).select("*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in take])
    return found.unionByName(untimed)
