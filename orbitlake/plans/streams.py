"""Named streaming queries over a folder of telemetry tables.

Each reads ``feed_messages`` (or ``api_responses``) from the folder as a
stream, drains it with an available-now trigger into sinks under a fresh
folder of the checkpoint root, and returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlake import schemas
from orbitlake.plans import jobs
from orbitlake.session import new_work_dir, use_utc
from orbitlake.sources import tables
from orbitlake.sources.keyed import KeyedTable
from orbitlake.sources.topic import stream_table
from orbitlake.streaming import alerts, ingest, stateful
from orbitlake.streaming import jobs as sjobs

DRAIN = {"availableNow": True}


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "feed_messages", schemas.TOPIC_RECORD)


def prepare_serving(spark: SparkSession, folder: str, root: str) -> str:
    """Adopt the live positions table and add the serving columns before any write."""
    positions = f"{root}/positions"
    jobs.adopt_legacy_positions(spark, tables.read_table(spark, folder, "served_positions"), positions)
    jobs.ensure_serving_tables(spark, positions, f"{root}/daily_stats")
    return positions


def run_ingest(spark: SparkSession, folder: str) -> ingest.IngestTargets:
    root = new_work_dir(spark, "ingest")
    targets = ingest.IngestTargets(f"{root}/archive", prepare_serving(spark, folder, root),
                                   f"{root}/checkpoint")
    ingest.start_ingest(spark, topic_stream(spark, folder), targets, trigger=DRAIN)
    return targets


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    targets = run_ingest(spark, folder)
    return ingest.read_archive(spark, targets.archive_root)


def stream_ingest_serving(spark: SparkSession, folder: str) -> DataFrame:
    targets = run_ingest(spark, folder)
    return KeyedTable(spark, targets.positions_path).read()


def stream_flatten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the topic into files; a second start from the checkpoint adds nothing."""
    root = new_work_dir(spark, "flat")
    for _ in range(2):
        sjobs.flatten_to_files(topic_stream(spark, folder), f"{root}/out", f"{root}/ck", DRAIN)
    return spark.read.parquet(f"{root}/out").select(*schemas.FLAT_FIX_COLUMNS)


def stream_track_speed_stateful(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stateful")
    stateful.track_speeds(topic_stream(spark, folder), f"{root}/out", f"{root}/ck", DRAIN)
    return spark.read.parquet(f"{root}/out").select("offset", "pos", "satid", "timestamp", "speed_km_s")


def stream_latest_position(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "latest")
    sjobs.latest_position_stream(spark, topic_stream(spark, folder), f"{root}/table",
                                 f"{root}/ck", DRAIN)
    return sjobs.read_latest_positions(spark, f"{root}/table")


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "dedup")
    sjobs.dedup_stream(spark, topic_stream(spark, folder), f"{root}/table", f"{root}/ck", DRAIN)
    return sjobs.read_dedup(spark, f"{root}/table")


def stream_hourly_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "hourly")
    sjobs.hourly_counts_watermark(topic_stream(spark, folder), f"{root}/out", f"{root}/ck", DRAIN)
    return spark.read.parquet(f"{root}/out")


def stream_daily_stats_running(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "running")
    sjobs.running_daily_stats(spark, topic_stream(spark, folder), f"{root}/table", f"{root}/ck",
                              DRAIN)
    return sjobs.read_running_daily(spark, f"{root}/table")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "quarantine")
    for _ in range(2):
        sjobs.quarantine(topic_stream(spark, folder), f"{root}/flat", f"{root}/bad", f"{root}/ck",
                         DRAIN)
    return spark.read.parquet(f"{root}/bad").select("offset", "reason", "value")


def stream_publish_responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    root = new_work_dir(spark, "publish")
    responses = stream_table(spark, folder, "api_responses",
                             tables.read_table(spark, folder, "api_responses").schema)
    for _ in range(2):
        sjobs.publish_responses(responses, f"{root}/topic", f"{root}/ck", DRAIN)
    return spark.read.parquet(f"{root}/topic")


def stream_orbit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the whole topic; a second start from the checkpoint adds none."""
    root = new_work_dir(spark, "alerts")
    for _ in range(2):
        alerts.raise_alerts(topic_stream(spark, folder), tables.read_archive_table(spark, folder), f"{root}/alerts",
                            f"{root}/ck", DRAIN)
    return spark.read.schema(alerts.ALERTS).parquet(f"{root}/alerts")
