"""Streaming jobs besides the ingest: file sinks, quarantine, dedup, live tables.

Every job takes a streaming DataFrame of topic records (or API responses),
writes to a sink with its own checkpoint, and honours the given trigger
(``{"availableNow": True}`` drains what is there and stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions.timecols import to_instant
from orbitlake.operators import envelopes
from orbitlake.session import use_utc
from orbitlake.sources import fs
from orbitlake.sources.keyed import KeyedTable
from orbitlake.streaming import stateful
from orbitlake.streaming.runs import run_name, start_and_wait


def to_files(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
             partition_by: list[str] | None = None):
    """Append a stream to a Parquet folder; the sink's commit log makes it exactly-once."""
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_and_wait(writer, trigger)


def flatten_to_files(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Continuously flatten topic records into a Parquet folder."""
    return to_files(envelopes.flatten_positions(records), target, checkpoint, trigger)


def quarantine(records: DataFrame, good_target: str, bad_target: str, checkpoint: str,
               trigger: dict | None = None):
    """Route defective records to a quarantine folder and flatten the rest, as two sinks.

    Each sink is its own query with its own checkpoint, so each is
    exactly-once; a record lands in exactly one of them.
    """
    q_bad = to_files(envelopes.malformed_messages(records), bad_target, f"{checkpoint}/quarantine", trigger)
    q_good = to_files(envelopes.flatten_sound(records), good_target, f"{checkpoint}/flattened", trigger)
    return q_bad, q_good


RUNNING_DAILY = T.StructType([
    T.StructField("satid", T.IntegerType()), T.StructField("satname", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("speed_sum", T.DoubleType()),
    T.StructField("total_records", T.LongType()), T.StructField("max_altitude", T.DoubleType()),
    T.StructField("min_altitude", T.DoubleType()),
])


def running_daily_stats(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Running daily statistics of speeds across micro-batches, upserted into a keyed table.

    Two streams follow each other: one writes the fixes with their speeds, the
    other reads those files and keeps sums, counts and extremes in its state
    store. Each of its batches emits the groups that changed.
    """
    use_utc(spark)
    table = KeyedTable(spark, table_path)
    table.create_if_absent(RUNNING_DAILY, ["satid", "satname", "day"])
    speeds = f"{checkpoint.rstrip('/')}-speeds"
    fs.make_folder(spark, speeds)
    stateful.track_speeds(records, speeds, f"{checkpoint.rstrip('/')}-tracks", trigger)
    run = run_name(spark, checkpoint)
    sped = spark.readStream.schema(stateful.SPED).option("recursiveFileLookup", "true").parquet(speeds)
    partials = stateful.daily_partials(sped)

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_path).upsert(
            batch, write_id=f"{run}-{batch_id}", null_keys=True)

    writer = (partials.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_and_wait(writer, trigger)


def read_running_daily(spark: SparkSession, table_path: str) -> DataFrame:
    rows = KeyedTable(spark, table_path).read()
    return rows.select("satid", "satname", "day",
                       (F.col("speed_sum") / F.col("total_records")).alias("avg_speed"),
                       "max_altitude", "min_altitude", "total_records")


LATEST = T.StructType([
    T.StructField("satid", T.IntegerType()), T.StructField("satname", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("satlatitude", T.DoubleType()),
    T.StructField("satlongitude", T.DoubleType()), T.StructField("sataltitude", T.DoubleType()),
    T.StructField("eclipsed", T.BooleanType()), T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])
_LATEST_VALUES = ["satname", "satlatitude", "satlongitude", "sataltitude", "eclipsed"]


def newest_per_satellite(fixes: DataFrame) -> DataFrame:
    """The newest fix of every satellite by (timestamp, offset, pos); a partial aggregation."""
    known = envelopes.with_satellite_and_time(fixes)
    pick = F.max(F.struct("timestamp", "offset", "pos", *_LATEST_VALUES)).alias("_n")
    return known.groupBy("satid").agg(pick).select(
        "satid", *[F.col(f"_n.{c}").alias(c) for c in ["timestamp", "offset", "pos", *_LATEST_VALUES]])


def latest_position_stream(spark: SparkSession, records: DataFrame, table_path: str,
                           checkpoint: str, trigger: dict | None = None):
    """Keep a keyed table of each satellite's newest position, updated every micro-batch.

    A streaming aggregation keeps the greatest (timestamp, offset, pos) fix
    per satellite in the checkpointed state store; in update mode each batch
    emits only the satellites whose newest fix changed, and those rows are
    upserted. A late fix never wins against the stored maximum, and a
    replayed batch rewrites its own version.
    """
    use_utc(spark)
    table = KeyedTable(spark, table_path)
    table.create_if_absent(LATEST, ["satid"])
    run = run_name(spark, checkpoint)
    newest = newest_per_satellite(envelopes.flatten_positions(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_path).upsert(batch, write_id=f"{run}-{batch_id}")

    writer = (newest.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_and_wait(writer, trigger)


def read_latest_positions(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path).read().select(
        "satid", "satname", "timestamp", "satlatitude", "satlongitude", "sataltitude", "eclipsed")


DEDUP = T.StructType([
    T.StructField("value", T.BinaryType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def dedup_stream(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Keep the earliest record of every distinct message value, with state for each value seen.

    A streaming aggregation holds the smallest (offset, timestamp) per value
    in the state store; each batch upserts the values it touched.
    """
    table = KeyedTable(spark, table_path)
    table.create_if_absent(DEDUP, ["value"])
    run = run_name(spark, checkpoint)
    first = (records.groupBy("value")
             .agg(F.min(F.struct("offset", "timestamp")).alias("_f"))
             .select("value", F.col("_f.offset").alias("offset"),
                     F.col("_f.timestamp").alias("timestamp")))

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_path).upsert(
            batch, write_id=f"{run}-{batch_id}", null_keys=True)

    writer = (first.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_and_wait(writer, trigger)


def read_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path).read().select("offset", "timestamp", "value")


def with_event_time(records: DataFrame) -> DataFrame:
    """Fixes with the hour they name and the time by which they move the watermark."""
    fixes = envelopes.with_satellite_and_time(envelopes.flatten_with_broker_time(records))
    event = to_instant(F.col("timestamp"))
    latest = F.coalesce(F.col("broker_time") + F.expr("INTERVAL 1 HOUR"), event)
    return fixes.withColumns({"event_time": F.least(event, latest), "hour": F.date_trunc("hour", event)})


def hourly_counts_watermark(records: DataFrame, target: str, checkpoint: str,
                            trigger: dict | None = None, delay: str = "1 hour"):
    """Fixes per satellite and event-time hour, each hour emitted once the watermark passes it.

    A fix dated more than an hour after its record arrived counts in the hour
    it names, but moves the watermark no further than that: a wrong date must
    not close the hours whose fixes are still to come.
    """
    counts = (with_event_time(records).withWatermark("event_time", delay)
              .groupBy("satid", "hour", F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("fixes"))
              .select("satid", "hour", "fixes"))
    return to_files(counts, target, checkpoint, trigger)


def publish_responses(responses: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None, kafka: dict | None = None):
    """Publish every usable API response once, to Kafka (acks=1) or to a file-backed topic."""
    messages = envelopes.publishable_messages(responses).select("request_id", "key", "value")
    if kafka:
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka["servers"])
                  .option("topic", kafka["topic"]).option("kafka.acks", "1")
                  .option("checkpointLocation", checkpoint))
        return start_and_wait(writer, trigger)
    return to_files(messages, target, checkpoint, trigger)
