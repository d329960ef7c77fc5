"""Silver-layer refinement: completeness filter, latest version, derived dates.

These are the cleaning steps between bronze and silver.  All keep whole rows
and are expressed with built-in operators, so Catalyst can push the NULL
filters into the Parquet scan and run the latest-version pick as a top-1 per
key that is cut down on each map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import order_date_from_text, timestamp_from_text
from strata.sources.schemas import INGESTED_AT, SOURCE_FILE

# The order that decides which delivered version of a record is the latest:
# the latest load first, then the latest source modification time (text, so
# NULL ranks lowest), then the greatest file URI.  Each is descending with
# NULLs last.
VERSION_ORDER = (INGESTED_AT, "updated_at", SOURCE_FILE)


def _helper_name(df: DataFrame, base: str) -> str:
    name = base
    while name in df.columns:
        name = "_" + name
    return name


def _descending(order_by) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Drop rows where any listed column is NULL.

    Only NULL counts as missing: NaN, empty and padded strings stay.  An
    empty list keeps every row.
    """
    columns = list(columns or [])
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def reject_reason(columns) -> Column:
    """'missing a, b' naming the listed columns that are NULL; NULL when none is."""
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    names = F.concat_ws(", ", *missing)
    return F.when(names != "", F.concat(F.lit("missing "), names))


def rejected_rows(df: DataFrame, columns, reason_col: str = "reason") -> DataFrame:
    """The rows ``require_not_null`` drops, unchanged, plus the reason.

    Together with the rows the filter keeps they are exactly the input, so
    rejected rows can be inspected and replayed.
    """
    columns = list(columns or [])
    if not columns:
        return df.where(F.lit(False)).withColumn(reason_col, F.lit(None).cast("string"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(any_null).withColumn(reason_col, reject_reason(columns))


def tie_breakers(df: DataFrame, used) -> list[Column]:
    """The remaining orderable columns, descending: a fixed, total order.

    Appended after the caller's order so that rows tied on every ordering
    value are still chosen the same way on every run; a rerun over the same
    data then picks the same row.  Map columns cannot be ordered and are
    skipped.
    """
    used = set(used)
    return [F.col(f.name).desc_nulls_last() for f in df.schema.fields
            if f.name not in used and not isinstance(f.dataType, T.MapType)]


def dedupe_latest(df: DataFrame, key_columns, order_by=VERSION_ORDER,
                  deterministic: bool = True) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by``.

    ``order_by`` lists column names, each taken descending with NULLs
    last, or explicit sort expressions.  Rows with NULL keys form one group.
    Rows tied on every ordering value are interchangeable; with
    ``deterministic`` the remaining columns break such ties, so the same
    input always gives the same rows.

    Spark plans this as a top-1 per key with a partial limit before the
    shuffle, so a key holding a large share of the rows is cut down to one
    row per map task and does not overload the task that owns it.
    """
    keys = [F.col(k) for k in key_columns]
    rank = _helper_name(df, "_version_rank")
    order = _descending(order_by)
    if deterministic:
        named = [c for c in order_by if isinstance(c, str)]
        order += tie_breakers(df, list(key_columns) + named)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def latest_version(df: DataFrame, key_columns) -> DataFrame:
    """The latest delivered version of each record, by ``VERSION_ORDER``."""
    return dedupe_latest(df, key_columns, VERSION_ORDER)


def latest_load_rows(df: DataFrame, key: str, load_col: str = INGESTED_AT) -> DataFrame:
    """Every row of each key's latest load, repeats included.

    For records without a key of their own, such as order lines, where a
    load carries a key's complete set of rows and a later load replaces it.
    The latest load per key is found by an aggregate (partially combined on
    each map task), and rows are kept by an equi-join on the key alone;
    adaptive execution splits the partition of a key that holds many rows.
    The load test is written ``>=`` (equal to ``==`` against the maximum)
    so it stays a join filter rather than a second join key: the result is
    then partitioned by the key, and a following join on the key (the
    sales fact) reuses that partitioning instead of shuffling again.  Rows
    with a NULL key are dropped.
    """
    latest = _helper_name(df, "_latest_load")
    loads = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(load_col).alias(latest))
    return (df.join(loads, on=key, how="inner")
              .where(F.col(load_col) >= F.col(latest))
              .drop(latest)
              .select(*df.columns))


def derive_order_date(df: DataFrame, source: str = "order_timestamp",
                      target: str = "order_date") -> DataFrame:
    """Add the calendar date written at the start of a valid placement timestamp."""
    return df.withColumn(target, order_date_from_text(source))


def conform(df: DataFrame, schema: T.StructType, date_format: str = "yyyy-MM-dd",
            timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss", strict: bool = False) -> DataFrame:
    """Select and cast ``df`` to a declared schema, in the schema's order.

    Declared columns missing from ``df`` become typed NULLs; undeclared
    columns are dropped.  Text is parsed into dates with ``date_format`` and
    into timestamps, read as UTC, with ``timestamp_format``; other types are
    cast.  Values that do not fit become NULL, or raise when ``strict``.
    """
    present = set(df.columns)
    out = []
    for field in schema.fields:
        target = field.dataType
        if field.name not in present:
            out.append(F.lit(None).cast(target).alias(field.name))
            continue
        c = F.col(field.name)
        source = df.schema[field.name].dataType
        if source == target:
            expr = c
        elif isinstance(target, T.DateType) and isinstance(source, T.StringType):
            expr = F.to_date(c, date_format) if strict else F.try_to_date(c, date_format)
        elif isinstance(target, T.TimestampType) and isinstance(source, T.StringType):
            parsed = timestamp_from_text(c, timestamp_format)
            expr = F.when(c.isNotNull() & parsed.isNull(), F.raise_error(
                F.concat(F.lit(f"{field.name}: not a timestamp: "), c))).otherwise(parsed) if strict else parsed
        else:
            expr = c.cast(target) if strict else c.try_cast(target)
        out.append(expr.alias(field.name))
    return df.select(*out)
