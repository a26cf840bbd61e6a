"""Live alerts for fixes that depart from what the archive knows of their satellite.

A record is judged by itself: its fixes are compared with each other and with one
row of norms. The stream therefore keeps no state and shuffles nothing, and the
file sink's log makes every alert appear once, however often the job restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.geo import orbital_speed
from orbitlake.functions.timecols import checked_epoch
from orbitlake.operators import envelopes
from orbitlake.session import use_utc
from orbitlake.sources import fs
from orbitlake.streaming.jobs import to_files

NORMS = "norm_satid int, mean_speed double, std_speed double, mean_altitude double, std_altitude double"
ALERTS = "offset long, kind string, satid int, fixes long, first_ts long, worst double"
SIGMAS = 3.0


def orbit_norms(archive: DataFrame) -> DataFrame:
    """Mean and population deviation of archived speed and altitude per satellite.

    Equal values deviate by 0 exactly, whatever rounding makes of their sums.
    """
    known = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    sums = []
    for name, source in (("speed", "speed_km_s"), ("altitude", "sataltitude")):
        v = F.when(~F.isnan(source), F.col(source))
        sums += [F.avg(v).alias(f"mean_{name}"),
                 F.when(F.min(v) < F.max(v), F.stddev_pop(v)).otherwise(F.lit(0.0)).alias(f"std_{name}")]
    return known.groupBy(F.col("satid").alias("norm_satid")).agg(*sums)


def _measured_fixes(positions: Column) -> Column:
    """Time, altitude and speed of every fix; the speed is that since the fix before it in the record."""
    def measured(fix: Column, i: Column) -> Column:
        before = F.get(positions, i - 1)
        speed = orbital_speed(before["satlatitude"], before["satlongitude"], checked_epoch(before["timestamp"]),
                              fix["satlatitude"], fix["satlongitude"], checked_epoch(fix["timestamp"]), fix["sataltitude"])
        return F.struct(checked_epoch(fix["timestamp"]).alias("ts"), fix["sataltitude"].alias("altitude"), speed.alias("speed"))
    return F.transform(positions, measured)


def orbit_alerts(records: DataFrame, norms: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """One row per record and kind of departure: ``speed`` off the norm, or ``low_altitude``.

    ``worst`` is the speed farthest from the mean (the greater of two as far) or
    the lowest altitude. NULL and NaN raise no alert, nor do satellites without norms.
    """
    e = F.col("_env")
    # As a row of its own, what is parsed stays below all filters; they would parse each record once more.
    parsed = envelopes.with_parsed(records).select("offset", F.inline_outer(F.array(F.struct(
        e["info"]["satid"].alias("satid"), _measured_fixes(e["positions"]).alias("all"))))).where(F.size("all") > 0)
    # The norms are one row per satellite; Spark sends them to all tasks when they are small.
    judged = parsed.join(norms, F.col("satid") == F.col("norm_satid"))
    off = lambda f: F.abs(f["speed"] - F.col("mean_speed"))
    fast = F.filter("all", lambda f: (F.col("std_speed") > 0) & ~F.isnan(f["speed"]) & (off(f) > sigmas * F.col("std_speed")))
    low = F.filter("all", lambda f: (F.col("std_altitude") > 0) & ~F.isnan(f["altitude"])
                   & (f["altitude"] < F.col("mean_altitude") - sigmas * F.col("std_altitude")))
    farthest = lambda fixes: F.array_max(F.transform(fixes, lambda f: F.struct(off(f).alias("off"), f["speed"].alias("v"))))["v"]
    lowest = lambda fixes: F.array_min(F.transform(fixes, lambda f: f["altitude"]))
    alert = lambda kind, fixes, worst: F.struct(
        F.lit(kind).alias("kind"), F.size(fixes).cast("long").alias("fixes"),
        F.array_min(F.transform(fixes, lambda f: f["ts"])).alias("first_ts"), worst(fixes).alias("worst"))
    both = judged.select("offset", "satid", "mean_speed", fast.alias("fast"), low.alias("low")).where("size(fast) + size(low) > 0")
    return (both.select("offset", "satid", F.explode(F.array(
        alert("speed", F.col("fast"), farthest), alert("low_altitude", F.col("low"), lowest))).alias("a"))
        .where("a.fixes > 0").select("offset", "a.kind", "satid", "a.fixes", "a.first_ts", "a.worst"))


def raise_alerts(records: DataFrame, archive: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Write the alerts of a topic stream to their own table, the Parquet folder ``target``.

    The norms are taken from the archive at the first start and kept with the
    checkpoint, so a restart judges a record as the first attempt did.
    """
    spark = use_utc(records.sparkSession)
    kept = f"{checkpoint.rstrip('/')}/norms"
    if not fs.exists(spark, kept):
        made = f"{checkpoint.rstrip('/')}/norms-{uuid.uuid4().hex}"
        orbit_norms(archive).write.parquet(made)
        fs.publish(spark, made, kept)
    return to_files(orbit_alerts(records, spark.read.schema(NORMS).parquet(kept)), target, checkpoint, trigger)
