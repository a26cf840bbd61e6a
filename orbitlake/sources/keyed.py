"""Keyed serving tables with upsert, on plain Parquet.

Parquet files cannot be updated in place, so a keyed table is a folder of
write versions: every upsert writes its rows under ``write_version=<n>`` and a
read keeps, per key, the row of the greatest version. A version is written
to a staging folder and moved in by one rename. A micro-batch leaves a marker
under ``_writes`` when its version is complete; its replay then writes nothing.
The declared schema lives in numbered files under ``_schema``, the newest
one current; adding a column adds a file, and older versions read NULL in
it.

After every ``MOST_VERSIONS`` versions the write that made the last of them merges
them all into a new data folder, and a numbered pointer under ``_data`` makes that
current. So a read never merges more than these, however long a stream has run.
A table has one writer at a time. Nothing in it is ever overwritten or deleted:
readers that began before a merge finish on the folder they began with.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.sources import fs

VERSION = "write_version"
#: A merge rewrites the table; a read merges so many versions at most.
MOST_VERSIONS = 32


def one_per_key(rows: DataFrame, schema: T.StructType, key: Sequence[str], prefer: Sequence[str] | None = None,
                null_keys: bool = False) -> DataFrame:
    """Rows in a table's columns, one whole row per key: that with the greatest ``prefer``, then the rest.

    Rows with a NULL key are left out, as a keyed store would reject them, unless
    ``null_keys`` allows NULL as a key value.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    if not null_keys:
        for k in key:
            rows = rows.where(F.col(k).isNotNull())
    values = [c for c in schema.fieldNames() if c not in key]
    order = list(prefer or []) + [c for c in values if c not in (prefer or [])]
    pick = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)]))
    one = rows.select(*cols).groupBy(*key).agg(pick.alias("_p"))
    return one.select(*key, *[F.col(f"_p._{i}").alias(c) for i, c in enumerate(order)]).select(*schema.fieldNames())


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- definition -------------------------------------------------------
    @property
    def _meta_dir(self) -> str:
        return f"{self.path}/_schema"

    def _meta_files(self) -> list[str]:
        return sorted(n for n in fs.list_names(self.spark, self._meta_dir) if n.endswith(".json"))

    def exists(self) -> bool:
        return bool(self._meta_files())

    def definition(self) -> tuple[T.StructType, list[str]]:
        files = self._meta_files()
        if not files:
            raise FileNotFoundError(self._meta_dir)
        meta = json.loads(fs.read_text(self.spark, f"{self._meta_dir}/{files[-1]}"))
        return T.StructType.fromJson(meta["schema"]), list(meta["key"])

    def _save_definition(self, schema: T.StructType, key: Sequence[str], view: str | None = None) -> None:
        number = len(self._meta_files())
        fs.write_text(self.spark, f"{self._meta_dir}/{number:06d}.json",
                      json.dumps({"schema": schema.jsonValue(), "key": list(key), "view": view}))

    def _view(self) -> str | None:
        """Catalog name under which the table is listed."""
        return json.loads(fs.read_text(self.spark, f"{self._meta_dir}/{self._meta_files()[-1]}")).get("view")

    def create_if_absent(self, schema: T.StructType, key: Sequence[str]) -> bool:
        """Create the table with this schema and key unless it exists; True if created."""
        if self.exists():
            return False
        self._save_definition(schema, key)
        return True

    def add_missing_columns(self, columns: T.StructType) -> list[str]:
        """Add every listed column whose name is missing; never retype or drop."""
        schema, key = self.definition()
        present = set(schema.fieldNames())
        added = [f for f in columns.fields if f.name not in present]
        if added:
            view = self._view()
            self._save_definition(T.StructType(schema.fields + added), key, view)
            if view:
                self.list_as(view)
        return [f.name for f in added]

    def list_as(self, view: str) -> None:
        """List the table in the catalog as ``view`` (``namespace.name``), showing its current rows.

        The view lists the files anew each time and takes their columns from the
        first. That is an empty version written here, with every declared column.
        """
        schema, key = self.definition()
        if self._view() != view:
            self._save_definition(schema, key, view)
        # As text, each such number comes before those of earlier definitions and of all writes.
        first = f"{self.data}/{VERSION}={len(self._meta_files()) - 10 ** 9}"
        if not fs.exists(self.spark, first):
            self.spark.createDataFrame([], schema).write.parquet(first)
        values = [c for c in schema.fieldNames() if c not in key]
        quoted = lambda names: ", ".join(f"`{c}`" for c in names)
        newest = f"max_by(struct({quoted(values)}), {VERSION}) AS _row"
        shown = ", ".join(f"`{c}`" if c in key else f"_row.`{c}`" for c in schema.fieldNames())
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {shown} FROM "
                       f"(SELECT {quoted(key)}, {newest} FROM parquet.`{self.data}` GROUP BY {quoted(key)})")

    # -- data ---------------------------------------------------------------
    @property
    def data(self) -> str:
        """The current data folder."""
        merges = fs.list_names(self.spark, f"{self.path}/_data")
        return f"{self.path}/data" + (f"-{max(merges)}" if merges else "")

    def _version_numbers(self) -> list[int]:
        """Versions with rows, in order."""
        names = fs.list_names(self.spark, self.data)
        numbers = sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{VERSION}="))
        return [n for n in numbers if n >= 0]

    def versions(self) -> DataFrame:
        schema, _ = self.definition()
        full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
        if not fs.exists(self.spark, self.data):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.data)

    def read(self) -> DataFrame:
        """Current table: the newest version of every key."""
        schema, key = self.definition()
        values = [c for c in schema.fieldNames() if c not in key]
        newest = F.max_by(F.struct(*values), F.col(VERSION)).alias("_row")
        latest = self.versions().groupBy(*key).agg(newest)
        return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]) \
            .select(*schema.fieldNames())

    def next_version(self) -> int:
        """Now in nanoseconds, or one more than the newest version if clocks differ."""
        return max(time.time_ns(), max(self._version_numbers(), default=0) + 1)

    def merge_versions(self) -> None:
        """Write the current rows as the only version of a new data folder and make that current."""
        numbers = self._version_numbers()
        if not numbers:
            return
        newest = numbers[-1]
        merge = f"{len(fs.list_names(self.spark, f'{self.path}/_data')) + 1:09d}"
        final = f"{self.path}/data-{merge}/{VERSION}={newest}"
        staging = f"{self.path}/data-{merge}/_staging-{uuid.uuid4().hex}"
        self.read().write.parquet(staging)
        # An earlier attempt may have stopped before its pointer; later writes are not in it.
        if fs.exists(self.spark, final):
            fs.rename(self.spark, final, f"{staging}-unused")
        fs.rename(self.spark, staging, final)
        fs.write_text(self.spark, f"{self.path}/_data/{merge}", "")
        if view := self._view():
            self.list_as(view)

    def upsert(self, rows: DataFrame, version: int | None = None, prefer: Sequence[str] | None = None,
               null_keys: bool = False, write_id: str | None = None) -> int | None:
        """Write rows as one version; within the write, the greatest ``prefer`` row wins per key.

        The last write wins, whether a stream or a batch job made it. A write
        named by ``write_id`` happens once: when a marker says that it was
        completed, a replay writes nothing and returns None. See ``one_per_key``
        for ``prefer`` and ``null_keys``.
        """
        schema, key = self.definition()
        marker = f"{self.path}/_writes/{write_id}"
        if write_id and fs.exists(self.spark, marker):
            return None
        version = version if version is not None else self.next_version()
        data = self.data
        final = f"{data}/{VERSION}={version}"
        if fs.exists(self.spark, final):
            return version
        staging = f"{data}/_staging/{VERSION}={version}-{uuid.uuid4().hex}"
        one_per_key(rows, schema, key, prefer, null_keys).write.mode("errorifexists").parquet(staging)
        fs.publish(self.spark, staging, final)
        if write_id:
            fs.write_text(self.spark, marker, str(version))
        if len(self._version_numbers()) >= MOST_VERSIONS:
            self.merge_versions()
        return version

    def compact_into(self, target: str) -> "KeyedTable":
        """Write the current rows as the single base version of a new table at ``target``.

        Reads of a keyed table merge every version written so far; a
        compacted copy holds one row per key. It is built beside the target
        and published with one rename, so readers switch to it atomically.
        """
        if fs.exists(self.spark, target):
            raise FileExistsError(target)
        schema, key = self.definition()
        staging = KeyedTable(self.spark, f"{target.rstrip('/')}.__staging")
        staging.create_if_absent(schema, key)
        self.read().write.parquet(f"{staging.path}/data/{VERSION}=0")
        fs.rename(self.spark, staging.path, target)
        return KeyedTable(self.spark, target)

    def adopt(self, rows: DataFrame, version: int = 0) -> None:
        """Load an existing table's rows as the base version, values unchanged."""
        self.upsert(rows, version=version)


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the catalog namespace of the serving tables if absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
