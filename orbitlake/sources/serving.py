"""The store of the serving tables: local keyed tables, or Cassandra.

Jobs write through one interface and a session setting chooses the target:

* ``spark.orbitlake.serving=keyed:/shared/serving`` - a folder of keyed tables
* ``spark.orbitlake.serving=cassandra:satellite`` - the tables of a keyspace

Cassandra needs its Spark connector on the class path, and the tables to exist.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orbitlake.sources.keyed import KeyedTable, one_per_key

SETTING = "spark.orbitlake.serving"


class ServingStore(Protocol):
    """Tables that keep one row per key; writing a key again replaces its row."""

    def write(self, table: str, rows: DataFrame, schema: StructType, key: Sequence[str]) -> None: ...

    def read(self, table: str) -> DataFrame: ...


class KeyedStore:
    """Keyed tables on Parquet, one folder each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}")

    def write(self, table: str, rows: DataFrame, schema: StructType, key: Sequence[str]) -> None:
        target = self._table(table)
        target.create_if_absent(schema, key)
        target.upsert(rows)

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()


class CassandraStore:
    """Tables of a Cassandra keyspace, where an appended row replaces that with the same key."""

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(self, spark: SparkSession, keyspace: str):
        self.spark, self.keyspace = spark, keyspace

    def options(self, table: str) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": table}

    def write(self, table: str, rows: DataFrame, schema: StructType, key: Sequence[str]) -> None:
        """Append one row per key: of several, Cassandra might keep the columns of different ones."""
        one_per_key(rows, schema, key).write.format(self.FORMAT).options(**self.options(table)).mode("append").save()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format(self.FORMAT).options(**self.options(table)).load()


def store_from_settings(spark: SparkSession, default_root: str | None = None) -> ServingStore:
    """The store that ``spark.orbitlake.serving`` names, or keyed tables under ``default_root``."""
    kind, _, where = spark.conf.get(SETTING, f"keyed:{default_root or ''}").partition(":")
    stores = {"keyed": KeyedStore, "cassandra": CassandraStore}
    if kind not in stores or not where:
        raise ValueError(f"set {SETTING} to keyed:<folder> or cassandra:<keyspace>")
    return stores[kind](spark, where)
