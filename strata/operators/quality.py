"""Data-quality checks and gates between layers.

Each check is a lazy report DataFrame; a gate runs its report (one small
result reaches the driver) and raises when it fails.  Keeping the report
separate lets a run record the numbers even when it is about to stop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import timestamp_from_text, utc_timestamp_from_text
from strata.sources.schemas import INGESTED_AT, SOURCE_FILE


class GateError(ValueError):
    """A quality gate failed; downstream work must not run."""


# -- referential integrity ---------------------------------------------------

def _parent_keys(parent: DataFrame, parent_key: str, alias: str = "_parent_key") -> DataFrame:
    # Distinct first: parents repeated over versions shrink to one row per
    # key with a partially combined aggregate before the join's shuffle.
    return parent.select(F.col(parent_key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows (child columns only) whose key equals no parent key.

    A NULL child key is an orphan; NULL parent keys match nothing; repeated
    child rows each appear.  Keys compare exactly (case and padding count).

    The parent keys are hashed, so the child's rows stream past them unsorted and a task's
    memory depends on its parent keys alone, however many child rows share a key.
    """
    keys = _parent_keys(parent, parent_key).hint("shuffle_hash")
    return child.join(keys, child[child_key] == keys["_parent_key"], "left_anti")


def orphan_counts(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """One row: child_rows and orphan_count.

    Child rows are counted per key before the join, so a key that holds a
    large share of them reaches it as one row.
    """
    keys = _parent_keys(parent, parent_key)
    per_key = child.groupBy(F.col(child_key).alias("_child_key")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_key.join(keys, F.col("_child_key") == F.col("_parent_key"), "left")
    orphans = F.when(F.col("_parent_key").isNull(), F.col("_rows"))
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(orphans), F.lit(0)).alias("orphan_count"),
    )


def orphan_report(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                  label: str) -> DataFrame:
    """One row: label, child_key, orphan_count, passed (no orphans)."""
    return orphan_counts(child, parent, child_key, parent_key).select(
        F.lit(label).alias("label"),
        F.lit(child_key).alias("child_key"),
        F.col("orphan_count"),
        (F.col("orphan_count") == 0).alias("passed"),
    )


def integrity_report(checks) -> DataFrame:
    """Several foreign-key checks in one report, without failing.

    ``checks`` is a list of (label, child, child_key, parent, parent_key).
    Columns: label, child_key, child_rows, orphan_count.
    """
    parts = []
    for label, child, child_key, parent, parent_key in checks:
        counted = orphan_counts(child, parent, child_key, parent_key)
        parts.append(counted.select(F.lit(label).alias("label"), F.lit(child_key).alias("child_key"),
                                    "child_rows", "orphan_count"))
    return reduce(DataFrame.unionByName, parts)


def assert_no_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      label: str) -> bool:
    """Return True, or raise ``GateError`` with the label, orphan count and key."""
    raise_on_orphans(orphan_report(child, parent, child_key, parent_key, label).first())
    return True


def raise_on_orphans(row: Row) -> None:
    """Raise ``GateError`` unless a row of :func:`orphan_report` passed."""
    if not row["passed"]:
        raise GateError(f"{row['label']} failed: {row['child_key']} has no match in {row['orphan_count']} rows")


# -- row counts ----------------------------------------------------------------

def row_count(df: DataFrame) -> DataFrame:
    """One row, row_count: every row, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name, row_count."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def non_empty_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, passed (row_count > 0)."""
    return row_counts(tables).withColumn("passed", F.col("row_count") > 0)


def raise_on_failures(report: DataFrame, what: str = "empty table(s)",
                      name_col: str = "table_name") -> list:
    """Run a gate report; raise one ``GateError`` naming every failed row."""
    rows = report.collect()
    failed = [r[name_col] for r in rows if not r["passed"]]
    if failed:
        raise GateError(f"{what}: {', '.join(failed)}")
    return rows


def gate_non_empty(tables: dict[str, DataFrame]) -> list:
    """Count every table; raise once, naming all empty ones."""
    return raise_on_failures(non_empty_report(tables))


# -- loads -------------------------------------------------------------------

def latest_run_start(tables: dict[str, DataFrame]):
    """Start (00:00 UTC) of the day of the newest load in any of the tables.

    One value, from a max that each table combines on its map tasks.
    """
    newest = reduce(DataFrame.unionByName,
                    [df.agg(F.unix_micros(F.max(INGESTED_AT)).alias("m")) for df in tables.values()])
    micros = newest.agg(F.max("m")).first()[0]
    if micros is None:
        return None
    day = 86_400_000_000
    return dt.datetime.fromtimestamp((micros // day) * day / 1e6, tz=dt.timezone.utc)


def latest_load_report(tables: dict[str, DataFrame], run_start: dt.datetime | str | None = None) -> DataFrame:
    """Rows each table received in the latest run (loads at or after ``run_start``).

    Pass ``run_start`` as a time-zone-aware datetime to name an instant; text
    is read in the session time zone.  Left out, the latest run is the day
    of the newest load in any of the tables.  Columns: table_name,
    latest_rows, passed (latest_rows > 0).
    """
    if run_start is None:
        run_start = latest_run_start(tables)
    start = F.lit(run_start).cast(T.TimestampType())
    parts = [df.agg(F.count_if(F.col(INGESTED_AT) >= start).alias("latest_rows"))
               .select(F.lit(name).alias("table_name"), "latest_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("latest_rows") > 0)


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load (``_ingested_at``): rows, files, and whether it reloaded a file.

    ``reloaded`` is true when any file of the load was already loaded at an
    earlier ``_ingested_at``.  Rows are first combined to one per
    (file, load) pair, so the later steps handle pairs, not rows.
    """
    parts = []
    for name, df in tables.items():
        pairs = df.groupBy(SOURCE_FILE, INGESTED_AT).agg(F.count(F.lit(1)).alias("_rows"))
        first_seen = F.min(INGESTED_AT).over(Window.partitionBy(SOURCE_FILE))
        flagged = pairs.withColumn("_again", F.col(SOURCE_FILE).isNotNull() & (first_seen < F.col(INGESTED_AT)))
        per_load = flagged.groupBy(INGESTED_AT).agg(
            F.sum("_rows").alias("row_count"),
            F.count(SOURCE_FILE).alias("file_count"),
            F.bool_or("_again").alias("reloaded"),
        )
        parts.append(per_load.select(F.lit(name).alias("table_name"), INGESTED_AT, "row_count",
                                     "file_count", "reloaded"))
    return reduce(DataFrame.unionByName, parts)


def arrival_delays(tables: dict, late_after_hours: float = 24.0) -> DataFrame:
    """How late records reach bronze, per table.

    ``tables`` maps a table name to (DataFrame, source time column), the
    source time being when the source last changed the record.  Columns:
    table_name, row_count, timed_rows (rows with a readable source time),
    late_rows (loaded more than ``late_after_hours`` after the source time)
    and max_delay_hours.  One global aggregate per table, combined on each
    map task.
    """
    parts = []
    for name, (df, source_time) in tables.items():
        delay = (F.unix_micros(F.col(INGESTED_AT)) - F.unix_micros(source_time)) / F.lit(3.6e9)
        parts.append(df.select(delay.alias("_delay")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("_delay").alias("timed_rows"),
            F.count_if(F.col("_delay") > late_after_hours).alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        ).select(F.lit(name).alias("table_name"), "row_count", "timed_rows", "late_rows", "max_delay_hours"))
    return reduce(DataFrame.unionByName, parts)


def source_time(text_col: str, event: bool = False):
    """Source modification time of a bronze row, read as UTC."""
    if event:
        return utc_timestamp_from_text(text_col)
    return timestamp_from_text(F.col(text_col), "yyyy-MM-dd'T'HH:mm:ss")
