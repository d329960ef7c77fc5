"""Tables of the pipeline in Spark's catalog, each changed in one step.

One ``Warehouse`` resolves layer and table names to catalog names, so no job
hard-codes a catalog or database.

A table's rows lie in parts: folders that are written once and never changed.
A *version* of the table is a catalog table that lists the parts it consists of, and the
table's own name is a view of its current version.  So every change is one catalog call,
made once all files are complete:

* ``append`` adds a part to the current version;
* ``overwrite``, ``replace_parts`` and a new schema make a new version, which shares the
  parts that stay, and switch the view to it.

Whoever reads meanwhile sees the table wholly before or wholly after the change, and a
failed write changes nothing.  There is one writer of a table at a time.  Superseded
files stay until the storage's own retention rules remove them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_workspace
from strata.sources.schemas import INGESTED_AT

LAYERS = ("bronze", "silver", "gold")

# Hidden column that names the part a row lies in.
PART = "_part"

# View properties: the version shown and the one before it.
VERSION, EARLIER = "strata.version", "strata.earlier"

# Parts named in one statement while a version is being made.
PARTS_PER_STATEMENT = 500


def load_month(df: DataFrame) -> Column:
    """The month in which a row was loaded; rows without a load time share one."""
    month = F.date_format(INGESTED_AT, "yyyy-MM") if INGESTED_AT in df.columns else F.lit(None)
    return F.coalesce(month, F.lit("undated"))


@dataclass(frozen=True)
class Staged:
    """Complete contents of a table that no reader sees yet."""

    rows: DataFrame
    parts: list[str]


class Warehouse:
    """Catalog names and sinks for the bronze, silver and gold layers.

    ``root`` is the folder under which each layer's database keeps its data;
    on a cluster it must be a shared file system.  ``prefix`` is put before
    each layer's database name so that several independent warehouses can
    live in one catalog (``prefix='dev_'`` gives ``dev_bronze`` ...).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 catalog: str | None = None, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.catalog = catalog
        self.file_format = file_format
        self._ready: set[str] = set()

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        db = f"{self.prefix}{layer}"
        return f"{self.catalog}.{db}" if self.catalog else db

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database if it does not exist yet."""
        if layer in self._ready:
            return
        location = f"{self.root}/{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{location}'")
        self._ready.add(layer)

    # -- reads -------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def scan(self, layer: str, table: str) -> DataFrame:
        """Read a whole table by name."""
        return self.scan_parts(layer, table).drop(PART)

    def scan_parts(self, layer: str, table: str) -> DataFrame:
        """Read a table with the part of each row, in ``PART``."""
        return self.spark.table(self.name(layer, table))

    def parts(self, layer: str, table: str) -> list[str]:
        """Names of the parts that make up a table now."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, self._properties(layer, table)[VERSION])}").collect()
        return [row[0].split("=", 1)[1] for row in rows]

    def _properties(self, layer: str, table: str) -> dict[str, str]:
        if not self.exists(layer, table):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r["key"]: r["value"] for r in rows if r["key"].startswith("strata.")}

    def table_property(self, layer: str, table: str, key: str) -> str | None:
        """A table property (its name starts with 'strata.'), or None when it is not set."""
        return self._properties(layer, table).get(key)

    def set_table_property(self, layer: str, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER VIEW {self.name(layer, table)} SET TBLPROPERTIES ({_pairs({key: value})})")

    # -- sinks -------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str, once: str | None = None) -> None:
        """Append rows by column name, creating the table on the first write.

        Rows with other columns or types than the table's are refused before anything is
        written.  ``once`` names the append: if the table has one of that name already,
        nothing happens, so a repeated append leaves each row once.
        """
        self.ensure_layer(layer)
        name = once or "rows"
        if not self.exists(layer, table):
            self.show(layer, {table: self.stage(df, layer, table, name=name)})
            return
        if once and any(part.rsplit(".", 1)[0] == once for part in self.parts(layer, table)):
            return
        schema = self.scan(layer, table).schema
        if _types(schema) != _types(df.schema):
            raise ValueError(f"{self.name(layer, table)} has the columns {schema.simpleString()}, "
                             f"not {df.schema.simpleString()}")
        staged = self.stage(df.select(*_quoted(schema.names)), layer, table, name=name)
        self._add_parts(layer, table, self._properties(layer, table)[VERSION], staged.parts)

    def overwrite(self, df: DataFrame, layer: str, table: str, by: Column | None = None) -> None:
        """Replace the table's rows and schema with ``df``, which may read the table.

        With ``by`` the rows lie in a part for each of its values.
        """
        self.ensure_layer(layer)
        self.show(layer, {table: self.stage(df, layer, table, by)})

    def stage(self, df: DataFrame, layer: str, table: str, by: Column | None = None,
              name: str = "rows") -> Staged:
        """Write rows as new parts of a table without showing them.

        With ``by`` there is a part for each of its values, else one called ``name``.
        A column ``PART`` of the rows is not kept, but ``by`` may use it.
        """
        schema = T.StructType([f for f in df.schema if f.name != PART])
        written = uuid.uuid4().hex[:16]
        folder = f"{self._folder(layer, table)}/{written}"
        if by is None:
            parts = [f"{name}.{written}"]
            df.write.format(self.file_format).save(f"{folder}/{PART}={parts[0]}")
        else:
            # Rebalancing gives small parts one file and splits large ones over many tasks.
            placed = df.withColumn(PART, F.concat_ws(".", by, F.lit(written))).hint("rebalance", F.col(PART))
            placed.write.format(self.file_format).partitionBy(PART).save(folder)
            files = self.spark.read.format(self.file_format).schema(placed.schema).load(folder).inputFiles()
            parts = sorted({file.rsplit("/", 2)[1].split("=", 1)[1] for file in files})
        rows = self.spark.read.format(self.file_format).schema(schema).load(folder).select(*_quoted(schema.names))
        return Staged(rows, parts)

    def show(self, layer: str, tables: dict[str, Staged], keep: list[str] | None = None) -> None:
        """Let tables consist of their staged rows from now on, and of the parts named in ``keep``.

        All versions are complete before the first table is switched.
        """
        made = {table: self._make_version(layer, table, staged.rows.schema, [*(keep or []), *staged.parts])
                for table, staged in tables.items()}
        for table, version in made.items():
            self._switch(layer, table, version)

    def replace_parts(self, df: DataFrame, layer: str, table: str, parts: list[str], by: Column) -> None:
        """Replace the named parts of a table by the rows of ``df``, which may read the table."""
        schema = self.scan(layer, table).schema
        rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema])
        self.show(layer, {table: self.stage(rows, layer, table, by)},
                  keep=[part for part in self.parts(layer, table) if part not in set(parts)])

    def add_columns(self, layer: str, table: str, schema: T.StructType) -> None:
        """Give a table a schema with further columns, which are NULL in the rows it has."""
        self._switch(layer, table, self._make_version(layer, table, schema, self.parts(layer, table)))

    # -- versions ------------------------------------------------------------
    def _folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _make_version(self, layer: str, table: str, schema: T.StructType, parts: list[str]) -> str:
        version = f"{table}_version_{uuid.uuid4().hex[:16]}"
        self.spark.sql(f"CREATE TABLE {self.name(layer, version)} ({_ddl(schema)}, {PART} string) "
                       f"USING {self.file_format} PARTITIONED BY ({PART}) LOCATION '{self._folder(layer, table)}'")
        for start in range(0, len(parts), PARTS_PER_STATEMENT):
            self._add_parts(layer, table, version, parts[start:start + PARTS_PER_STATEMENT])
        return version

    def _add_parts(self, layer: str, table: str, version: str, parts: list[str]) -> None:
        # A part's name ends with the folder it was written to.
        places = [f"PARTITION ({PART} = '{part}') "
                  f"LOCATION '{self._folder(layer, table)}/{part.rsplit('.', 1)[1]}/{PART}={part}'" for part in parts]
        self.spark.sql(f"ALTER TABLE {self.name(layer, version)} ADD {' '.join(places)}")

    def _switch(self, layer: str, table: str, version: str) -> None:
        kept = self._properties(layer, table)
        shown, outdated = kept.get(VERSION), kept.pop(EARLIER, None)
        kept |= {VERSION: version} | ({EARLIER: shown} if shown else {})
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, table)} TBLPROPERTIES ({_pairs(kept)}) "
                       f"AS SELECT * FROM {self.name(layer, version)}")
        if outdated:
            # Queries that began with the version before the last can still end; this keeps all files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, outdated)}")


def part_name(part: str | Column) -> Column:
    """A part's name without the mark of the write that made it."""
    return F.regexp_replace(part, r"\.[^.]*$", "")


def _quoted(names: list[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def _pairs(properties: dict[str, str]) -> str:
    return ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())


def _types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema}


def _ddl(kind: T.DataType) -> str:
    """A type in SQL, with quoted names of fields; a table's schema becomes its columns."""
    def of(inner: T.DataType) -> str:
        if isinstance(inner, T.StructType):
            return f"struct<{', '.join(f'`{f.name}`: {of(f.dataType)}' for f in inner)}>"
        if isinstance(inner, T.ArrayType):
            return f"array<{of(inner.elementType)}>"
        if isinstance(inner, T.MapType):
            return f"map<{of(inner.keyType)}, {of(inner.valueType)}>"
        return inner.simpleString()

    return ", ".join(f"`{f.name}` {of(f.dataType)}" for f in kind)


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse of its own below the shared scratch folder.

    Its databases carry a unique prefix, so runs in one session never see
    each other's tables.
    """
    root = new_workspace(spark, label)
    return Warehouse(spark, root, prefix=f"{label}_{uuid.uuid4().hex[:8]}_")
