"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from orbitlake.session import new_work_dir

#: Characters between white space, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Lets Spark delete the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch: list[list[DataFrame]] = []


def written(frame: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    This ends the lineage, so a lost executor repeats no earlier step, and tells
    the planner how large the table is: it sends only small ones to all tasks.
    ``keep`` excepts the table from the end of ``scratch_tables``.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    if _scratch and not keep:
        _scratch[-1].append(table)
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``written`` made in this run, once nothing reads it any more."""
    folder = _folders.pop(table, None)
    if folder:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Discard the tables that are ``written`` inside the block when it ends, but for kept ones."""
    _scratch.append([])
    try:
        yield
    finally:
        for table in _scratch.pop():
            discard(table)
