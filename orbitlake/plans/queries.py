"""Named queries over a folder of telemetry tables.

Each function takes a session and the folder holding the tables
(``fix_archive``, ``feed_messages``, ``api_responses``, ``served_positions``,
``served_daily``) and returns a DataFrame. Jobs that write (upserts,
rewrites) put their output in a fresh folder under the session's checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.timecols import calendar_parts, to_instant, utc_date
from orbitlake.operators import envelopes, histories, profiles, rollups, sketches, tracks
from orbitlake.plans import jobs
from orbitlake.session import new_work_dir, use_utc
from orbitlake.sources import archive, serving, tables
from orbitlake.sources.keyed import KeyedTable

# Default parameters of the parameterised queries.
RANGE_START = datetime(2026, 2, 1, tzinfo=timezone.utc)
RANGE_END = datetime(2026, 2, 8, tzinfo=timezone.utc)
ROLLUP_FIRST_DAY = date(2026, 2, 1)
ROLLUP_LAST_DAY = date(2026, 2, 7)
GAP_SECONDS = 600
SAMPLE_SEED = 17


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.read_topic_table(spark, folder)


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.read_archive_table(spark, folder)


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, folder, "api_responses")


def _fixes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.flatten_positions(_topic(spark, folder))


# -- topic records ------------------------------------------------------------
def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.parse_envelopes(_topic(spark, folder))


def flatten_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _fixes(spark, folder)


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine defective records into their own table and return that table."""
    target = new_work_dir(spark, "quarantine")
    envelopes.malformed_messages(_topic(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.encode_envelopes(_topic(spark, folder))


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.message_dedup(_topic(spark, folder))


def fix_validation(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.fix_validation(_fixes(spark, folder))


def envelope_report(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.envelope_report(_topic(spark, folder))


def credits_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.credits_by_day(envelopes.parse_envelopes(_topic(spark, folder)))


def ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.ingest_latency(envelopes.flatten_with_broker_time(_topic(spark, folder)))


def previous_fix(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.previous_fix(_fixes(spark, folder))


def orbital_speed_track(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.orbital_speed_track(_fixes(spark, folder))


def orbital_speed_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.orbital_speed_per_batch(envelopes.flatten_with_broker_time(_topic(spark, folder)))


def ground_distance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.ground_distance_pairs(_fixes(spark, folder))


def ground_speed_track(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.ground_speed_track(_fixes(spark, folder))


def latest_position(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.latest_position(_fixes(spark, folder))


def unified_track_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history per satellite from the archive, the serving table and the topic."""
    return histories.unified_track_history(_archive(spark, folder), tables.read_table(spark, folder, "served_positions"),
                                           _fixes(spark, folder))


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.out_of_order_arrivals(_fixes(spark, folder))


def daily_stats_whole_track(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_stats(tracks.with_orbital_speed(_fixes(spark, folder)))


def topic_backfill_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild an archive from the topic (twice, to show a rerun replaces it) and read it."""
    root = new_work_dir(spark, "backfill")
    records = _topic(spark, folder)
    jobs.topic_backfill(spark, records, root)
    jobs.topic_backfill(spark, records, root)
    return archive.scan(spark, root).withColumn("timestamp", F.col("timestamp").cast("long"))


# -- API responses ---------------------------------------------------------------
def usable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.usable_payloads(_responses(spark, folder))


def response_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.response_fixes(_responses(spark, folder))


def poll_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish usable responses to a file-backed topic and read the topic back."""
    from orbitlake.sources import topic
    target = new_work_dir(spark, "topic")
    messages = envelopes.publishable_messages(_responses(spark, folder))
    topic.publish_files(messages.select("request_id", "requested_at", "key", "value"), target,
                        ["requested_at", "request_id"])
    return spark.read.parquet(target).select("request_id", "key", "value")


def api_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.api_status_hourly(_responses(spark, folder))


# -- archive ----------------------------------------------------------------------
def _stored_archive(folder: str) -> str:
    return f"{folder.rstrip('/')}/fix_archive.parquet"


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The batch rollup: statistics of the archive, upserted into the served daily table."""
    return jobs.daily_rollup_from_archive(spark, _stored_archive(folder), _seeded_daily_table(spark, folder).path)


def stats_preview(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.stats_preview(jobs.daily_rollup(_archive(spark, folder)))


def daily_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_name_collisions(jobs.daily_rollup(_archive(spark, folder)))


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.weekly_rollup(jobs.daily_rollup(_archive(spark, folder)))


def daily_stats_drift(spark: SparkSession, folder: str) -> DataFrame:
    fresh = rollups.keyed_daily_rows(jobs.daily_rollup(_archive(spark, folder)))
    served = tables.read_table(spark, folder, "served_daily")
    return rollups.daily_stats_drift(served, fresh)


def _seeded_daily_table(spark: SparkSession, folder: str) -> KeyedTable:
    table = KeyedTable(spark, new_work_dir(spark, "daily"))
    table.create_if_absent(schemas.DAILY_STATS, schemas.DAILY_KEY)
    table.adopt(tables.read_table(spark, folder, "served_daily"))
    return table


def daily_stats_table_after_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Served daily rows with a fresh rollup upserted over them, the job run twice."""
    table = _seeded_daily_table(spark, folder)
    rows = _archive(spark, folder)
    jobs.daily_rollup_job(spark, rows, table.path)
    jobs.daily_rollup_job(spark, rows, table.path)
    return table.read()


def archive_rollup_range(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and upsert the daily rows of a range of days only."""
    table = _seeded_daily_table(spark, folder)
    rows = archive.day_scan(spark, _stored_archive(folder), ROLLUP_FIRST_DAY, ROLLUP_LAST_DAY)
    return jobs.daily_rollup_job(spark, rows, table.path)


def archive_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows of a span of whole hours, reading only the part that holds them."""
    use_utc(spark)
    return archive.range_scan(spark, _stored_archive(folder), RANGE_START, RANGE_END)


def archive_dedup(spark: SparkSession, folder: str) -> DataFrame:
    target = new_work_dir(spark, "dedup")
    jobs.archive_dedup(spark, _archive(spark, folder), target)
    return archive.scan(spark, target)


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    target = new_work_dir(spark, "compacted")
    jobs.archive_compaction(spark, _archive(spark, folder), target)
    return archive.scan(spark, target)


def archive_track_speed(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.archive_track_speed(_archive(spark, folder))


def archive_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.archive_partition_stats(_archive(spark, folder))


def archive_sample(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    sample = sketches.archive_sample(tables.read_table(spark, folder, "fix_archive"), 0.01, SAMPLE_SEED)
    return tables.with_archive_types(sample)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_profile(_archive(spark, folder))


def duplicate_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_fixes(_archive(spark, folder))


def satname_history(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.satname_history(_archive(spark, folder))


def fix_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.fix_rate_hourly(_archive(spark, folder))


def hourly_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_speed_profile(_archive(spark, folder))


def satellite_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.satellite_summary(_archive(spark, folder))


def altitude_decay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.altitude_decay_trend(_archive(spark, folder))


def altitude_histogram_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.altitude_histogram_daily(_archive(spark, folder))


def speed_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.speed_percentiles_daily(_archive(spark, folder))


def inclination_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.inclination_estimate(_archive(spark, folder))


def eclipse_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.eclipse_share_daily(_archive(spark, folder))


def speed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.speed_anomalies(_archive(spark, folder))


def approx_distinct_satellites_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_satellites_daily(_archive(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_speed_quantiles(_archive(spark, folder))


def approx_heavy_satellites(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_satellites(_archive(spark, folder))


def epoch_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """UTC instant, date and calendar parts of every distinct archived epoch second."""
    ts = _archive(spark, folder).where(F.col("timestamp").isNotNull()) \
        .select(F.col("timestamp").cast("long").alias("timestamp")).distinct()
    with_instant = ts.withColumn("datetime", to_instant(F.col("timestamp")))
    return with_instant.select("timestamp", "datetime", utc_date(F.col("timestamp")).alias("date"),
                               *[c.alias(n) for n, c in calendar_parts(F.col("datetime")).items()])


def track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_gaps(_archive(spark, folder), GAP_SECONDS)


def eclipse_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.eclipse_intervals(_archive(spark, folder))


def ground_track_length_daily(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.ground_track_length_daily(_archive(spark, folder))


# -- serving tables ----------------------------------------------------------------
def serving_archive_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Served keys that never reached the archive (an anti join on the distinct archive keys)."""
    served = tables.read_table(spark, folder, "served_positions")
    keys = _archive(spark, folder).where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("satid", "timestamp").distinct()
    return served.join(keys, ["satid", "timestamp"], "left_anti") \
        .select("satid", "timestamp", "satname", "datetime")


def serving_schema_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Adopt the tables in service, ensure both serving tables, run it twice, read positions."""
    use_utc(spark)
    root = new_work_dir(spark, "serving")
    daily = _seeded_daily_table(spark, folder)
    jobs.adopt_legacy_positions(spark, tables.read_table(spark, folder, "served_positions"),
                                f"{root}/positions")
    jobs.ensure_serving_tables(spark, f"{root}/positions", daily.path)
    jobs.ensure_serving_tables(spark, f"{root}/positions", daily.path)
    return KeyedTable(spark, f"{root}/positions").read()


def serving_store_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the serving tables where the session's setting says, twice, and read the positions.

    Without the setting they go to local keyed tables in a new work folder.
    """
    store = serving.store_from_settings(use_utc(spark), new_work_dir(spark, "serving"))
    for _ in range(2):
        jobs.rebuild_serving(_archive(spark, folder), store)
    return store.read("positions")


def served_track_window(spark: SparkSession, folder: str, satid: int | None = None,
                        start: int | None = None, end: int | None = None) -> DataFrame:
    """One satellite's served positions in [start, end], in time order.

    Without parameters it shows the satellite with the most served rows over
    its whole served span, which is the dashboard's default view.
    """
    use_utc(spark)
    served = tables.read_table(spark, folder, "served_positions")
    if satid is None:
        busiest = (served.groupBy("satid").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("timestamp").alias("lo"),
                                               F.max("timestamp").alias("hi"))
                   .orderBy(F.desc("n"), F.asc("satid")).first())
        if busiest is None:
            return served.limit(0)
        satid, start, end = busiest["satid"], busiest["lo"], busiest["hi"]
    window = served.where((F.col("satid") == satid) & F.col("timestamp").between(start, end))
    return window.orderBy("timestamp")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like the tables."""
    from pathlib import Path
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def archive_speed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.archive_speed_gaps(_archive(spark, folder))


def served_staleness(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    served = tables.read_table(spark, folder, "served_positions")
    return profiles.served_staleness(served, _archive(spark, folder))


def look_angle_audit(spark: SparkSession, folder: str) -> DataFrame:
    from orbitlake.operators import lookangles
    return lookangles.look_angle_audit(_responses(spark, folder))


def observer_passes(spark: SparkSession, folder: str) -> DataFrame:
    from orbitlake.operators import lookangles
    return lookangles.observer_passes(_responses(spark, folder))
