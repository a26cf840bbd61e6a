"""Batch jobs: I/O at the edges, operators in the middle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.timecols import to_instant
from orbitlake.operators import envelopes, rollups, tracks
from orbitlake.session import new_work_dir, use_utc
from orbitlake.sources import archive, keyed, serving
from orbitlake.sources.keyed import KeyedTable


def ensure_serving_tables(spark: SparkSession, positions_path: str, daily_path: str,
                          namespace: str = "satellite") -> dict[str, list[str]]:
    """Create the serving namespace and both keyed tables if absent, then add missing columns.

    Columns are checked by name only: an existing column is never retyped,
    dropped or backfilled. The daily statistics table keeps its columns when
    present. Both tables are listed in the namespace.
    """
    keyed.ensure_namespace(spark, namespace)
    positions, daily = KeyedTable(spark, positions_path), KeyedTable(spark, daily_path)
    positions.create_if_absent(schemas.POSITIONS, schemas.POSITIONS_KEY)
    daily.create_if_absent(schemas.DAILY_STATS, schemas.DAILY_KEY)
    added = positions.add_missing_columns(schemas.POSITIONS)
    positions.list_as(f"`{namespace}`.positions")
    daily.list_as(f"`{namespace}`.daily_stats")
    return {"positions": added, "daily_stats": []}


def adopt_legacy_positions(spark: SparkSession, legacy: DataFrame, positions_path: str) -> KeyedTable:
    """Turn an existing positions table into a keyed table without changing its rows."""
    table = KeyedTable(spark, positions_path)
    legacy_schema = legacy.schema
    if table.create_if_absent(legacy_schema, schemas.POSITIONS_KEY):
        table.adopt(legacy)
    return table


def daily_rollup(archive_rows: DataFrame) -> DataFrame:
    """The daily statistics of an archive, the grouping the batch job writes."""
    return rollups.daily_stats(archive_rows)


def daily_rollup_job(spark: SparkSession, archive_rows: DataFrame, daily_path: str,
                     version: int | None = None) -> DataFrame:
    """Roll the archive up and upsert the result keyed (satid, day).

    The small result is written once to the work folder, so that counting,
    previewing and writing do not scan the archive again. Groups with a NULL
    satid or day cannot be stored and are left out of the upsert. No rows means no write.
    """
    use_utc(spark)
    path = new_work_dir(spark, "daily-stats")
    daily_rollup(archive_rows).write.parquet(path)
    stats = spark.read.schema(schemas.DAILY_STATS).parquet(path).select(*schemas.DAILY_ROLLUP_COLUMNS)
    if not stats.isEmpty():
        table = KeyedTable(spark, daily_path)
        table.create_if_absent(schemas.DAILY_STATS, schemas.DAILY_KEY)
        table.upsert(rollups.keyed_daily_rows(stats), version=version)
    return stats


def daily_rollup_from_archive(spark: SparkSession, archive_root: str, daily_path: str) -> DataFrame:
    """The batch job over a partitioned archive folder; a missing archive fails."""
    return daily_rollup_job(spark, archive.scan(spark, archive_root), daily_path)


def topic_backfill(spark: SparkSession, records: DataFrame, archive_root: str) -> None:
    """Rebuild an archive from the whole topic with whole-track speeds, replacing it."""
    use_utc(spark)
    fixes = envelopes.flatten_positions(records)
    sped = tracks.with_orbital_speed(fixes)
    archive.replace(tracks.archive_rows(sped), archive_root)


def archive_dedup(spark: SparkSession, archive_rows: DataFrame, target_root: str) -> None:
    """Write the archive's distinct rows (NaN equal to NaN) as a new hourly archive.

    The distinct is a hash aggregation on every column: copies are combined
    inside each input task before the shuffle.
    """
    archive.rewrite(spark, archive_rows.dropDuplicates(), target_root)


def archive_compaction(spark: SparkSession, archive_rows: DataFrame, target_root: str,
                       rows_per_file: int = archive.ROWS_PER_FILE) -> None:
    """Rewrite an archive into few files per hour folder, published by one rename."""
    archive.rewrite(spark, archive_rows, target_root, rows_per_file)


def whole_track_daily_stats(fixes: DataFrame, tiebreak=("offset", "pos")) -> DataFrame:
    """Daily statistics from speeds over each satellite's whole track."""
    return rollups.daily_stats(tracks.with_orbital_speed(fixes, tiebreak=tiebreak))


def rebuild_serving(archive_rows: DataFrame, store: serving.ServingStore) -> None:
    """Fill the serving tables of a store from the archive alone.

    Positions are the archived fixes with a satellite, a time and a speed, one whole
    row per (satid, timestamp). Daily statistics come from the same rows. Running the
    job again writes the same keys, so it adds and loses nothing.
    """
    use_utc(archive_rows.sparkSession)
    sped = archive_rows.where(F.col("speed_km_s").isNotNull())
    store.write("positions", sped.withColumn("datetime", to_instant("timestamp")), schemas.POSITIONS, schemas.POSITIONS_KEY)
    store.write("daily_stats", rollups.keyed_daily_rows(daily_rollup(archive_rows)), schemas.DAILY_STATS, schemas.DAILY_KEY)
