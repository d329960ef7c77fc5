"""Upserts: the silver layer's merge of new rows into current state.

``upsert`` is a pure function of two DataFrames; ``merge_into`` persists its
result through a ``Warehouse``.  Semantics (type 1, no history, no deletes):

* a target row matched by a source row is replaced whole by it, every
  column, NULLs included;
* unmatched source rows are inserted, duplicates and all;
* unmatched target rows are kept;
* a target row matched by two or more source rows is an error, raised
  before anything is written;
* NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strata.operators.refine import VERSION_ORDER, dedupe_latest
from strata.sources.warehouse import PART, Warehouse, load_month


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _aligned_source(target: DataFrame, source: DataFrame) -> DataFrame:
    # Extra source columns are ignored; a missing one fails analysis here.
    return source.select(*[F.col(c) for c in target.columns])


def ambiguous_keys(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Keys held by two or more source rows that also occur in the target.

    The source side is counted with a partially combined aggregate, so only
    one row per key and map task is shuffled.
    """
    keys = list(keys)
    repeated = (source.where(~_any_null(keys)).groupBy(*keys).count()
                .where(F.col("count") > 1).drop("count"))
    return repeated.join(target.select(*keys).where(~_any_null(keys)), on=keys, how="left_semi")


def check_unambiguous(target: DataFrame, source: DataFrame, keys) -> None:
    """Raise ``AmbiguousMergeError`` if a target row matches several source rows."""
    sample = ambiguous_keys(target, source, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)) for r in sample)
        raise AmbiguousMergeError(
            f"merge refused: several source rows match one target row on {list(keys)} (e.g. {shown})")


def upsert(target: DataFrame, source: DataFrame, keys=None, condition: str | Column | None = None,
           check: bool = True) -> DataFrame:
    """The target after upserting ``source`` on ``keys`` (or a SQL ``condition``).

    ``condition`` is a boolean expression over the aliases ``target`` and
    ``source``; with ``keys`` the condition is equality of those columns.
    Set ``check=False`` only when the source has one row per key by
    construction.
    """
    if (keys is None) == (condition is None):
        raise ValueError("give exactly one of keys or condition")
    src = _aligned_source(target, source)
    if keys is not None:
        return _upsert_on_keys(target, src, list(keys), check)
    return _upsert_on_condition(target, src, condition, check)


def _upsert_on_keys(target: DataFrame, source: DataFrame, keys: list[str], check: bool) -> DataFrame:
    if check:
        check_unambiguous(target, source, keys)
    cols = target.columns
    # Rows with a NULL key can never match: they bypass the join, so a large
    # NULL group is not funnelled into the one task that owns the NULL hash.
    null_target = target.where(_any_null(keys))
    null_source = source.where(_any_null(keys))
    t = target.where(~_any_null(keys))
    s = source.where(~_any_null(keys)).withColumn("_src_present", F.lit(True))
    kept_target = t.join(s.select(*keys), on=keys, how="left_anti")
    return (kept_target.unionByName(s.drop("_src_present"))
            .unionByName(null_target).unionByName(null_source)
            .select(*cols))


def _upsert_on_condition(target: DataFrame, source: DataFrame, condition, check: bool) -> DataFrame:
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = target.columns
    if check:
        # Number the target rows only to count each one's matches; a row
        # matched twice refuses the merge before anything is written.
        numbered = target.withColumn("_target_row", F.monotonically_increasing_id()).alias("target")
        pairs = numbered.join(source.alias("source"), cond, "inner").groupBy("target._target_row").count()
        if pairs.where(F.col("count") > 1).limit(1).count():
            raise AmbiguousMergeError(f"merge refused: several source rows match one target row on {condition}")
    kept = target.alias("target").join(source.alias("source"), cond, "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def replace_key_groups(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace, for every key present in ``source``, all of its target rows.

    For rows without a key of their own that arrive as complete sets per
    key (an order's lines): a key in the source loses all earlier rows and
    takes the source's rows, repeats included.  Other keys keep their rows.
    """
    src = _aligned_source(target, source)
    keys = src.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(src).select(*target.columns)


def upsert_latest(target: DataFrame, source: DataFrame, keys, order_by=VERSION_ORDER) -> DataFrame:
    """Upsert that never lets an older version replace a newer one.

    Both sides are pooled and the first row per key in ``order_by`` wins, so
    applying batches in any order and any split gives the same state.
    """
    src = _aligned_source(target, source)
    return dedupe_latest(target.unionByName(src), keys, order_by)


def merge_parts(warehouse: Warehouse, source: DataFrame, layer: str, table: str,
                 on: list[str] | Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge into the parts of a table that hold matches, and add parts for all other rows.

    ``merge`` gets the rows of those parts and the source.  Matches are sought
    by the columns or condition ``on`` alone, and only names of parts reach the driver.
    The source is computed once and kept on the executors' disks while it is merged.
    The merge appears in one step.
    """
    if source.storageLevel == StorageLevel.NONE:
        source.persist(StorageLevel.DISK_ONLY)
        try:
            _merge_parts(warehouse, source, layer, table, on, merge)
        finally:
            source.unpersist()
    else:
        _merge_parts(warehouse, source, layer, table, on, merge)


def _merge_parts(warehouse: Warehouse, source: DataFrame, layer: str, table: str,
                 on: list[str] | Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    target = warehouse.scan_parts(layer, table)
    matched = target.alias("target").join(source.alias("source"), on, "left_semi").select(PART).distinct()
    parts = [row[0] for row in matched.collect()]
    if parts or not source.isEmpty():
        merged = merge(target.where(F.col(PART).isin(parts)).drop(PART), source)
        warehouse.replace_parts(merged, layer, table, parts, by=load_month(merged))


def merge_into(warehouse: Warehouse, source: DataFrame, layer: str, table: str, keys=None,
               condition: str | Column | None = None, check: bool = True) -> None:
    """Upsert ``source`` into a warehouse table, creating it on first load.

    Only parts of the table that hold matches are rewritten; a refused merge
    writes nothing.  A ``condition`` without any equality compares every source
    row with every target row, so give one, or ``keys``, for large tables.
    """
    if not warehouse.exists(layer, table):
        warehouse.overwrite(source, layer, table, by=load_month(source))
        return
    if (keys is None) == (condition is None):
        raise ValueError("give exactly one of keys or condition")
    on = list(keys) if keys is not None else F.expr(condition) if isinstance(condition, str) else condition
    merge_parts(warehouse, source, layer, table, on,
                 lambda target, new: upsert(target, new, keys=keys, condition=condition, check=check))


def replace_groups_into(warehouse: Warehouse, source: DataFrame, layer: str, table: str, key: str) -> None:
    """``replace_key_groups`` persisted to a warehouse table, created on first load."""
    if not warehouse.exists(layer, table):
        warehouse.overwrite(source, layer, table, by=load_month(source))
        return
    merge_parts(warehouse, source, layer, table, [key],
                 lambda target, new: replace_key_groups(target, new, key))


def merge_latest_into(warehouse: Warehouse, source: DataFrame, layer: str, table: str, keys,
                      order_by=VERSION_ORDER) -> None:
    """``upsert_latest`` persisted to a warehouse table, created on first load."""
    if not warehouse.exists(layer, table):
        warehouse.overwrite(dedupe_latest(source, keys, order_by), layer, table, by=load_month(source))
        return
    merge_parts(warehouse, source, layer, table, list(keys),
                 lambda target, new: upsert_latest(target, new, keys, order_by))
