"""The hourly archive: Parquet partitioned by UTC year, month, day and hour.

Fixes with a NULL time land in the default partition and stay readable.
Writers that may replay a micro-batch put each batch under its own
``ingest_batch=<tag>`` folder, above the hour folders; the folder is
written to a staging place, moved in with one rename and marked as complete, and
a replay that finds the mark writes nothing, so a batch is archived exactly once.
Readers drop that level; pruning on the hour columns works under it.

Full rebuilds never delete the archive they replace: each build is a new
folder, published by adding a pointer file under ``_builds``, and readers
follow the newest pointer.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.sources import fs

PARTITIONS = list(schemas.ARCHIVE_PARTITIONS)


def _typed(df: DataFrame) -> DataFrame:
    """Archive column types; ``timestamp`` keeps its stored width (INT, or BIGINT when
    the archive was written from parsed topic fixes that may lie past 2038)."""
    return df.select(*[F.col(f.name) if f.name == "timestamp"
                       else F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.ARCHIVE.fields])


BUILDS = "_builds"
STAGING = "_staging"
WRITTEN = "_written"
ROWS_PER_FILE = 5_000_000


def current(spark: SparkSession, root: str) -> str:
    """The folder readers use: the newest published build, or the root itself."""
    base = root.rstrip("/")
    pointers = sorted(fs.list_names(spark, f"{base}/{BUILDS}"))
    if not pointers:
        return root
    build = fs.read_text(spark, f"{base}/{BUILDS}/{pointers[-1]}").strip()
    return f"{base}/{build}"


def has_hour_folders(spark: SparkSession, path: str) -> bool:
    """Whether an archive lies in hour folders; otherwise it is one flat table."""
    return any(n.startswith((f"{PARTITIONS[0]}=", "ingest_batch=")) for n in fs.list_names(spark, path))


def stored(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    """All rows of an archive with all their columns, and whether they lie in hour folders."""
    base = current(spark, root)
    if has_hour_folders(spark, base):
        return spark.read.option("basePath", base).parquet(base), True
    return spark.read.parquet(base), False


def scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole archive, recovering partition columns from the folder names.

    A missing archive raises: an empty history is a result, a missing one is
    a configuration error.
    """
    return _typed(stored(spark, root)[0])


def _tuple_at_least(cols, values):
    """Lexicographic (cols) >= (values) as plain comparisons the planner can prune with."""
    c, v = cols[0], values[0]
    if len(cols) == 1:
        return F.col(c) >= F.lit(v)
    return (F.col(c) > F.lit(v)) | ((F.col(c) == F.lit(v)) & _tuple_at_least(cols[1:], values[1:]))


def _tuple_below(cols, values):
    c, v = cols[0], values[0]
    if len(cols) == 1:
        return F.col(c) < F.lit(v)
    return (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & _tuple_below(cols[1:], values[1:]))


def instant_literal(moment: datetime):
    """A TIMESTAMP literal for an aware datetime, independent of the session zone."""
    utc = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(utc).cast("timestamp_ntz").cast("timestamp")


def day_bounds(first_day: date, last_day: date) -> tuple[int, int]:
    """Epoch seconds [start of first_day, start of the day after last_day) in UTC."""
    after = last_day + timedelta(days=1)
    lo = int(datetime(first_day.year, first_day.month, first_day.day, tzinfo=timezone.utc).timestamp())
    hi = int(datetime(after.year, after.month, after.day, tzinfo=timezone.utc).timestamp())
    return lo, hi


def _no_folder(parts) -> Column:
    """The default folders: rows there lack a calendar column but may have a time in range."""
    return reduce(or_, [F.col(p).isNull() for p in parts])


def range_scan(spark: SparkSession, root: str, start: datetime, end: datetime) -> DataFrame:
    """Rows whose instant lies in [start, end), both whole hours, reading little else.

    In an archive with hour folders, the predicate on the partition columns lets
    the planner skip folders before any file is opened. In a flat one, the range
    is pushed to the Parquet reader, which skips row groups outside of it.
    """
    rows, foldered = stored(spark, root)
    if foldered:
        s, e = start.astimezone(timezone.utc), end.astimezone(timezone.utc)
        rows = rows.where((_tuple_at_least(PARTITIONS, [s.year, s.month, s.day, s.hour])
                           & _tuple_below(PARTITIONS, [e.year, e.month, e.day, e.hour])) | _no_folder(PARTITIONS))
    lo, hi = instant_literal(start), instant_literal(end)
    return _typed(rows.where((F.col("datetime") >= lo) & (F.col("datetime") < hi)))


def day_scan(spark: SparkSession, root: str, first_day: date, last_day: date) -> DataFrame:
    """Rows of the UTC days [first_day, last_day], reading as little else as ``range_scan``."""
    rows, foldered = stored(spark, root)
    if foldered:
        after = last_day + timedelta(days=1)
        parts = PARTITIONS[:3]
        rows = rows.where((_tuple_at_least(parts, [first_day.year, first_day.month, first_day.day])
                           & _tuple_below(parts, [after.year, after.month, after.day])) | _no_folder(parts))
    lo, hi = day_bounds(first_day, last_day)
    return _typed(rows.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)))


def _writers(rows: DataFrame) -> int:
    """Number of writing tasks: the session's shuffle width.

    Given explicitly, since creating hour folders takes longer than filling
    them with a small batch.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _one_file_an_hour(spark: SparkSession) -> Iterator[None]:
    """While writing, keep adaptive execution from merging hours into fewer tasks.

    It still splits the hours that are too large for one.
    """
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_hours(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, mode: str = "errorifexists") -> None:
    """Write rows into hour folders, computing them once.

    The rows are shuffled by hour. What arrives is then measured: an ordinary hour
    goes to one task and one file, a large one is split over several tasks, copies
    of one row included. No file has more than ``rows_per_file`` rows.
    """
    spread = rows.hint("rebalance", _writers(rows), *[F.col(c) for c in PARTITIONS])
    with _one_file_an_hour(rows.sparkSession):
        spread.write.mode(mode).option("maxRecordsPerFile", rows_per_file).partitionBy(*PARTITIONS).parquet(path)


def append(rows: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append rows; each hour folder receives the rows of its UTC hour."""
    write_hours(rows.select(*schemas.ARCHIVE_COLUMNS), root, rows_per_file, "append")


def write_once(spark: SparkSession, root: str, batch_tag: str, write: Callable[[str], None]) -> None:
    """Publish one micro-batch, which ``write`` writes to the folder it is given.

    The batch is written to a staging folder (ignored by readers) and moved
    to its own ``ingest_batch`` folder with one rename; a marker then says that
    it is complete, and a replay writes nothing. A folder without its marker
    may be half a copy (stores without a rename copy files one by one), so a
    replay moves it out of the readers' sight and writes the batch again.
    """
    final = f"{root.rstrip('/')}/ingest_batch={batch_tag}"
    marker = f"{root.rstrip('/')}/{WRITTEN}/{batch_tag}"
    if fs.exists(spark, marker):
        return
    staging = f"{root.rstrip('/')}/{STAGING}/ingest_batch={batch_tag}-{uuid.uuid4().hex}"
    if fs.exists(spark, final):
        fs.rename(spark, final, f"{staging}-incomplete")
    write(staging)
    fs.rename(spark, staging, final)
    fs.write_text(spark, marker, "")


def write_batch(rows: DataFrame, root: str, batch_tag: str) -> None:
    """Write one micro-batch to the archive, once however often it is replayed."""
    write_once(rows.sparkSession, root, batch_tag, lambda path: write_hours(rows.select(*schemas.ARCHIVE_COLUMNS), path))


def rewrite(spark: SparkSession, rows: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows as a new archive at ``target``, published by one rename.

    The data is written into a staging folder beside the target and moved
    into place only after every task succeeded, so a reader sees either no
    archive or the complete one.
    """
    if fs.exists(spark, target):
        raise FileExistsError(target)
    staging = f"{target.rstrip('/')}.__staging"
    write_hours(rows.select(*schemas.ARCHIVE_COLUMNS), staging, rows_per_file)
    fs.rename(spark, staging, target)


def replace(rows: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Publish ``rows`` as the archive at ``root``, replacing what readers saw before.

    The rows become a new build folder, moved in by one rename once complete,
    and a new pointer under ``_builds`` makes it current. Earlier builds
    stay on disk untouched; nothing is deleted. Columns besides those of the
    archive are kept.
    """
    spark = rows.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    build = f"build-{stamp}"
    staging = f"{root.rstrip('/')}/{STAGING}/{build}"
    write_hours(rows, staging, rows_per_file)
    fs.rename(spark, staging, f"{root.rstrip('/')}/{build}")
    fs.write_text(spark, f"{root.rstrip('/')}/{BUILDS}/{stamp}", build)
    return build
