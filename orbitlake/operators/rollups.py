"""Daily and weekly statistics per satellite.

Every rollup is a hash aggregation with map-side partial aggregation, so a
satellite that dominates the archive is combined inside each input task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.timecols import utc_date


def daily_stats(fixes: DataFrame) -> DataFrame:
    """Daily speed and altitude statistics per (satid, satname, UTC day).

    Only fixes with a speed count (NaN is a value and makes the mean NaN), so
    the altitude extremes and the record count also leave out first fixes.
    The archive's integer ``day`` column is never used: the day is derived
    from the epoch time. NULL satid, satname or day form groups of their own.
    """
    sped = fixes.where(F.col("speed_km_s").isNotNull())
    return (sped.groupBy("satid", "satname", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.avg("speed_km_s").alias("avg_speed"),
                 F.max("sataltitude").alias("max_altitude"),
                 F.min("sataltitude").alias("min_altitude"),
                 F.count(F.lit(1)).alias("total_records"))
            .select(*schemas.DAILY_ROLLUP_COLUMNS))


def keyed_daily_rows(stats: DataFrame) -> DataFrame:
    """One row per (satid, day), as a table keyed that way keeps them.

    Groups with a NULL key cannot be stored. When several names share a key,
    the greatest name in byte order is the row that remains.
    """
    keyed = stats.where(F.col("satid").isNotNull() & F.col("day").isNotNull())
    rest = [c for c in schemas.DAILY_ROLLUP_COLUMNS if c not in ("satid", "day", "satname")]
    pick = F.max(F.struct("satname", *rest)).alias("_k")
    return (keyed.groupBy("satid", "day").agg(pick)
            .select("satid", "day", *[F.col(f"_k.{c}").alias(c) for c in ["satname", *rest]]))


def stats_preview(stats: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of the daily statistics in a repeatable order."""
    order = [F.col(c).asc_nulls_first() for c in ("satid", "satname", "day")]
    return stats.orderBy(*order).limit(rows)


def daily_name_collisions(stats: DataFrame) -> DataFrame:
    """Satellite-days whose several name groups overwrite each other when keyed."""
    keyed = stats.where(F.col("satid").isNotNull() & F.col("day").isNotNull())
    return (keyed.groupBy("satid", "day")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count_distinct("satname").alias("names"),
                 F.max("satname").alias("kept_name"),
                 F.sum("total_records").alias("total_records_all"),
                 F.max_by("total_records", "satname").alias("total_records_kept"))
            .where(F.col("_rows") >= 2)
            .select("satid", "day", "names", "kept_name", "total_records_all",
                    "total_records_kept"))


def weekly_rollup(stats: DataFrame) -> DataFrame:
    """Daily rows rolled up to ISO weeks (starting Monday), names merged.

    The weekly mean weights each day's mean by its record count.
    """
    keyed = stats.where(F.col("satid").isNotNull() & F.col("day").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("day")))
    return (keyed.groupBy("satid", week.alias("week_start"))
            .agg(F.count_distinct("day").alias("days"),
                 F.sum("total_records").alias("total_records"),
                 (F.sum(F.col("avg_speed") * F.col("total_records"))
                  / F.sum("total_records")).alias("avg_speed"),
                 F.max("max_altitude").alias("max_altitude"),
                 F.min("min_altitude").alias("min_altitude")))


def _same_double(a, b, rel: float):
    both_nan = F.isnan(a) & F.isnan(b)
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(both_nan | (~F.isnan(a) & ~F.isnan(b) & close), a.isNull() & b.isNull())


def daily_stats_drift(served: DataFrame, fresh_keyed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Keys that are new, orphaned or changed between served and fresh daily rows."""
    o = served.select(*[F.col(c).alias(f"o_{c}") for c in schemas.DAILY_STATS.fieldNames()])
    n = fresh_keyed.select(*[F.col(c).alias(f"n_{c}") for c in schemas.DAILY_STATS.fieldNames()])
    j = o.join(n, (F.col("o_satid") == F.col("n_satid")) & (F.col("o_day") == F.col("n_day")),
               "full_outer")
    differs = (~F.col("o_satname").eqNullSafe(F.col("n_satname"))
               | ~F.col("o_total_records").eqNullSafe(F.col("n_total_records"))
               | ~F.col("o_max_altitude").eqNullSafe(F.col("n_max_altitude"))
               | ~F.col("o_min_altitude").eqNullSafe(F.col("n_min_altitude"))
               | ~_same_double(F.col("o_avg_speed"), F.col("n_avg_speed"), rel_tol))
    status = (F.when(F.col("o_satid").isNull(), F.lit("new"))
              .when(F.col("n_satid").isNull(), F.lit("orphan"))
              .when(differs, F.lit("changed")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select(F.coalesce("o_satid", "n_satid").alias("satid"),
                    F.coalesce("o_day", "n_day").alias("day"), "status",
                    F.col("o_total_records").alias("old_total_records"),
                    F.col("n_total_records").alias("new_total_records"),
                    F.col("o_avg_speed").alias("old_avg_speed"),
                    F.col("n_avg_speed").alias("new_avg_speed")))


def names_per_satellite(history: DataFrame) -> DataFrame:
    """Add ``names_for_satid`` over a table with one row per (satid, satname)."""
    return history.withColumn("names_for_satid",
                              F.count(F.lit(1)).over(Window.partitionBy("satid")))
