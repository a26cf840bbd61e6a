"""Speeds across micro-batches, so that a batch boundary never drops one.

The state is a keyed table with the newest fix of every satellite. Each
micro-batch reads it, takes the speeds of its own fixes in arrival order and
writes back the fixes that became the newest. Both writes are named by the
batch: a batch that is replayed after a crash changes nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions.geo import orbital_speed
from orbitlake.functions.timecols import utc_date
from orbitlake.operators import envelopes
from orbitlake.operators.ordered import running_max_before
from orbitlake.session import use_utc
from orbitlake.sources import archive
from orbitlake.sources.keyed import KeyedTable
from orbitlake.streaming.runs import run_name, start_and_wait

SPED = ("offset long, pos int, satid int, satname string, timestamp long, sataltitude double, "
        "speed_km_s double")
NEWEST = T.StructType([
    T.StructField("satid", T.IntegerType()), T.StructField("timestamp", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("satlatitude", T.DoubleType()), T.StructField("satlongitude", T.DoubleType()),
])


def with_held(fixes: DataFrame, newest: DataFrame) -> DataFrame:
    """The fixes of a batch that have a satellite, after the newest fixes held from before.

    ``_new`` tells them apart; ``_fix`` is what a later fix compares itself with,
    NULL for a fix without a time.
    """
    rows = (newest.withColumn("_new", F.lit(0))
            .unionByName(fixes.where(F.col("satid").isNotNull()).withColumn("_new", F.lit(1)), allowMissingColumns=True))
    return rows.withColumn("_fix", F.when(F.col("timestamp").isNotNull(), F.struct(*NEWEST.fieldNames()[1:])))


def arrival_speeds(rows: DataFrame) -> DataFrame:
    """Speed of each new fix against its satellite's newest fix among those that arrived before."""
    seen = running_max_before(rows, ["satid"], ["_new", "offset", "pos"], "_fix", "_prev")
    p = F.col("_prev")
    speed = orbital_speed(p["satlatitude"], p["satlongitude"], p["timestamp"],
                          "satlatitude", "satlongitude", "timestamp", "sataltitude")
    return seen.where("_new = 1").select("offset", "pos", "satid", "satname", "timestamp", "sataltitude",
                                         speed.alias("speed_km_s"))


def newest_fixes(rows: DataFrame) -> DataFrame:
    """The newest fix of every satellite that this batch brought one for."""
    return (rows.groupBy("satid").agg(F.max("_fix").alias("f"), F.max("_new").alias("new"))
            .where("new = 1 and f is not null").select("satid", "f.*"))


def track_speeds(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Write every fix of a topic stream with its speed to the Parquet folder ``target``."""
    spark = use_utc(records.sparkSession)
    held = f"{checkpoint.rstrip('/')}/newest"
    KeyedTable(spark, held).create_if_absent(NEWEST, ["satid"])
    run = run_name(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(use_utc(batch.sparkSession), held)
        rows = with_held(batch, table.read()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Speeds first: a replay that finds them written may find the state newer than they need.
            archive.write_once(batch.sparkSession, target, f"{run}-{batch_id}", arrival_speeds(rows).write.parquet)
            table.upsert(newest_fixes(rows), write_id=f"{run}-{batch_id}")
        finally:
            rows.unpersist()

    writer = (envelopes.flatten_positions(records).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start_and_wait(writer, trigger)


def daily_partials(sped: DataFrame) -> DataFrame:
    """Per-(satid, satname, day) sums, counts and extremes of sped fixes."""
    kept = sped.where(F.col("speed_km_s").isNotNull())
    return (kept.groupBy("satid", "satname", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.sum("speed_km_s").alias("speed_sum"), F.count(F.lit(1)).alias("total_records"),
                 F.max("sataltitude").alias("max_altitude"),
                 F.min("sataltitude").alias("min_altitude")))
