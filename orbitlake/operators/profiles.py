"""Archive profiles: data quality, activity and distribution summaries.

All of these are single-pass hash aggregations (partial aggregation before
the shuffle); distinct counts are pre-aggregated on (group, value) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions.timecols import hour_start, utc_date
from orbitlake.operators.envelopes import nearest_rank
from orbitlake.operators.rollups import names_per_satellite




def null_profile(table: DataFrame) -> DataFrame:
    """NULL and NaN counts for every column of a table, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(table.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_x{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_x{i}"))
    one_row = table.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_x{i}").alias("nans"))
               for i, f in enumerate(table.schema.fields)]
    return (one_row.select("_rows", F.explode(F.array(*entries)).alias("_e"))
            .select(F.col("_e.column_name").alias("column_name"), F.col("_rows").alias("rows"),
                    F.col("_e.nulls").alias("nulls"), F.col("_e.nans").alias("nans")))


def duplicate_fixes(archive: DataFrame) -> DataFrame:
    """(satid, timestamp) keys archived more than once, with the number of distinct rows."""
    keyed = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    per_row = keyed.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("satid", "timestamp")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") > 1))


def archive_partition_stats(archive: DataFrame) -> DataFrame:
    """Rows, satellites and time range per hourly archive partition."""
    return (archive.groupBy("year", "month", "day", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("satid").alias("satellites"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def satname_history(archive: DataFrame) -> DataFrame:
    """Every exact name seen per satellite with first and last time seen."""
    named = archive.where(F.col("satid").isNotNull() & F.col("satname").isNotNull()
                          & F.col("timestamp").isNotNull())
    per_name = (named.groupBy("satid", "satname")
                .agg(F.min("timestamp").cast("long").alias("first_seen"),
                     F.max("timestamp").cast("long").alias("last_seen"),
                     F.count(F.lit(1)).alias("fixes")))
    return names_per_satellite(per_name)


def fix_rate_hourly(archive: DataFrame) -> DataFrame:
    """Rows and distinct fix times per satellite and UTC hour."""
    keyed = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    return (keyed.groupBy("satid", hour_start(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("timestamp").alias("distinct_timestamps")))


def hourly_speed_profile(archive: DataFrame) -> DataFrame:
    """Speed count, mean and range per satellite and UTC hour."""
    keyed = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("speed_km_s").isNotNull())
    return (keyed.groupBy("satid", hour_start(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("fixes"), F.avg("speed_km_s").alias("avg_speed"),
                 F.min("speed_km_s").alias("min_speed"), F.max("speed_km_s").alias("max_speed")))


def satellite_summary(archive: DataFrame) -> DataFrame:
    """One row per satellite over its whole archived history."""
    keyed = archive.where(F.col("satid").isNotNull())
    ts = F.col("timestamp")
    latest = F.max(F.when(F.col("satname").isNotNull(), F.struct(ts.alias("t"), F.col("satname").alias("n"))))
    return (keyed.groupBy("satid")
            .agg(F.count(F.lit(1)).alias("fixes"),
                 F.min(ts).cast("long").alias("first_seen"),
                 F.max(ts).cast("long").alias("last_seen"),
                 F.count_distinct(utc_date(ts)).alias("active_days"),
                 F.count("speed_km_s").alias("sped_fixes"),
                 F.avg("speed_km_s").alias("avg_speed"),
                 F.max("sataltitude").alias("max_altitude"),
                 F.min("sataltitude").alias("min_altitude"),
                 latest.getField("n").alias("latest_name")))


def altitude_decay_trend(archive: DataFrame) -> DataFrame:
    """Least-squares altitude trend per satellite, in km per day."""
    used = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("sataltitude").isNotNull())
    days = F.col("timestamp").cast("double") / 86400.0
    return (used.groupBy("satid")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("sataltitude").alias("mean_altitude"),
                 F.regr_slope(F.col("sataltitude"), days).alias("slope_km_per_day"),
                 F.var_pop(days).alias("_spread"))
            .select("satid", "n", "mean_altitude",
                    F.when(F.col("_spread") > 0, F.col("slope_km_per_day"))
                    .alias("slope_km_per_day")))


def altitude_histogram_daily(archive: DataFrame, band_km: int = 50) -> DataFrame:
    """Fixes and satellites per UTC day and altitude band."""
    used = archive.where(F.col("timestamp").isNotNull() & F.col("sataltitude").isNotNull())
    band = (F.floor(F.col("sataltitude") / band_km) * band_km).cast("long")
    return (used.groupBy(utc_date(F.col("timestamp")).alias("day"), band.alias("band_km"))
            .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("satid").alias("satellites")))


def speed_percentiles_daily(archive: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of speed per satellite and day."""
    s = F.col("speed_km_s")
    used = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                         & s.isNotNull() & ~F.isnan(s))
    return (used.groupBy("satid", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), nearest_rank("speed_km_s", 0.5).alias("p50"),
                 nearest_rank("speed_km_s", 0.95).alias("p95")))


def inclination_estimate(archive: DataFrame) -> DataFrame:
    """Highest absolute latitude reached per satellite: a lower bound of inclination."""
    lat = F.col("satlatitude")
    used = archive.where(F.col("satid").isNotNull() & lat.isNotNull() & ~F.isnan(lat))
    return used.groupBy("satid").agg(F.count(F.lit(1)).alias("fixes"),
                                     F.max(F.abs(lat)).alias("max_abs_lat"))


def eclipse_share_daily(archive: DataFrame) -> DataFrame:
    """Share of each satellite's fixes per UTC day taken in the Earth's shadow."""
    used = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("eclipsed").isNotNull())
    return (used.groupBy("satid", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("fixes"), F.count_if("eclipsed").alias("eclipsed_fixes"))
            .withColumn("eclipsed_share", F.col("eclipsed_fixes") / F.col("fixes")))


def speed_anomalies(archive: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Speeds more than ``sigmas`` population standard deviations from the satellite mean.

    The per-satellite statistics are one small row per satellite; the join
    back is left to adaptive execution, which broadcasts it when it is small
    and splits a hot satellite's partition when it is not.
    """
    s = F.col("speed_km_s")
    used = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                         & s.isNotNull() & ~F.isnan(s))
    stats = used.groupBy("satid").agg(F.avg(s).alias("mean_speed"),
                                      F.stddev_pop(s).alias("std_speed"))
    joined = used.join(stats, "satid")
    z = (s - F.col("mean_speed")) / F.col("std_speed")
    return (joined.where((F.col("std_speed") > 0)
                         & (F.abs(s - F.col("mean_speed")) > sigmas * F.col("std_speed")))
            .select("satid", "timestamp", "speed_km_s", "mean_speed", "std_speed", z.alias("z")))


def api_status_hourly(responses: DataFrame) -> DataFrame:
    """API calls and mean response time per UTC hour and status."""
    return (responses.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("elapsed_ms").alias("avg_elapsed_ms")))


def served_staleness(served: DataFrame, archive: DataFrame) -> DataFrame:
    """How far each satellite's newest served position lags its newest archived fix.

    Both sides reduce to one row per satellite before the join. A satellite
    missing on one side has NULL there; lag_s is archive minus served.
    """
    newest_served = (served.where(F.col("satid").isNotNull())
                     .groupBy("satid").agg(F.max("timestamp").cast("long").alias("served_ts"),
                                           F.count(F.lit(1)).alias("served_rows")))
    newest_archived = (archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
                       .groupBy("satid").agg(F.max("timestamp").cast("long").alias("archived_ts")))
    both = newest_served.join(newest_archived, "satid", "full_outer")
    return both.select("satid", "served_ts", "archived_ts", "served_rows",
                       (F.col("archived_ts") - F.col("served_ts")).alias("lag_s"))
