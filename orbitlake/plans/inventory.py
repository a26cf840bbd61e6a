"""Single operators of the pipeline as queries over a table folder.

The batch and streaming jobs compose these steps; each function here runs
one of them on its own over the whole tables, so it can be inspected and
tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions import envelope as env
from orbitlake.functions import geo
from orbitlake.operators import envelopes, rollups, tracks
from orbitlake.plans import jobs
from orbitlake.plans.queries import _archive, _fixes, _topic
from orbitlake.session import new_work_dir, use_utc
from orbitlake.sources import archive, tables
from orbitlake.sources.keyed import KeyedTable
from orbitlake.sources.topic import stream_table
from orbitlake.streaming import ingest
from orbitlake.streaming.jobs import to_files


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topic through the streaming source and return the records it delivered."""
    use_utc(spark)
    root = new_work_dir(spark, "source")
    records = stream_table(spark, folder, "feed_messages", schemas.TOPIC_RECORD)
    to_files(records, f"{root}/out", f"{root}/ck", {"availableNow": True})
    return spark.read.parquet(f"{root}/out").select(*schemas.TOPIC_RECORD.fieldNames())


def enriched_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Topic fixes with whole-track speed, UTC instant and calendar partition columns."""
    return tracks.archive_rows(tracks.with_orbital_speed(_fixes(spark, folder)))


def archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append every enriched fix, sped or not, to an hourly archive and read it back."""
    root = new_work_dir(spark, "archive")
    archive.append(enriched_projection(spark, folder), root)
    return archive.scan(spark, root)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the archive table out in hour folders, then read it back through partition discovery."""
    root = new_work_dir(spark, "archive")
    archive.append(_archive(spark, folder), root)
    return archive.scan(spark, root)


def speed_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched fixes that have a speed: the rows served and rolled up."""
    return enriched_projection(spark, folder).where(F.col("speed_km_s").isNotNull())


def serving_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The nine serving columns of the rows the keyed positions table accepts."""
    return ingest.serving_rows(enriched_projection(spark, folder))


def positions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sped fixes into the positions table over the live rows; last write wins."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'serving')}/positions"
    table = jobs.adopt_legacy_positions(spark, tables.read_table(spark, folder, "served_positions"),
                                        path)
    table.add_missing_columns(schemas.POSITIONS)
    KeyedTable(spark, path).upsert(serving_projection(spark, folder))
    return table.read()


def daily_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_rollup(_archive(spark, folder)).select("satid", "satname", "day", "avg_speed")


def daily_altitude_range(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_rollup(_archive(spark, folder)).select(
        "satid", "satname", "day", "max_altitude", "min_altitude")


def daily_record_count(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_rollup(_archive(spark, folder)).select("satid", "satname", "day", "total_records")


def stats_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of daily statistics groups, the count that decides whether the job writes."""
    return jobs.daily_rollup(_archive(spark, folder)).agg(F.count(F.lit(1)).alias("groups"))


def decode_value(spark: SparkSession, folder: str) -> DataFrame:
    return _topic(spark, folder).select("offset", env.decode_value("value").alias("text"))


def orbit_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from the Earth's centre of every archived fix."""
    return _archive(spark, folder).select(
        "satid", "timestamp", "sataltitude", geo.orbit_radius_km("sataltitude").alias("orbit_radius_km"))


def arc_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from the previous fix at the current fix's orbit radius."""
    prev = tracks.with_previous_fix(_fixes(spark, folder))
    arc = geo.arc_distance_km("prev_lat", "prev_lon", "satlatitude", "satlongitude",
                              geo.orbit_radius_km("sataltitude"))
    return prev.select("offset", "pos", "satid", arc.alias("arc_km"))


def time_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the previous fix of the track."""
    prev = tracks.with_previous_fix(_fixes(spark, folder))
    return prev.select("offset", "pos", "satid",
                       (F.col("timestamp") - F.col("prev_timestamp")).alias("delta_t"))


def remaining_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Daily API calls left after each envelope, from its transaction count."""
    parsed = envelopes.parse_envelopes(_topic(spark, folder)).where(F.col("parsed"))
    return parsed.select("offset", "satid",
                         env.remaining_credits("transactionscount").alias("remaining_credits"))


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The daily statistics rows the batch job computes (no write)."""
    return rollups.daily_stats(_archive(spark, folder))
