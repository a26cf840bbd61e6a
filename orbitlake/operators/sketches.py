"""Approximate and sampled views of the archive for very large histories.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable, so they aggregate partially inside each task and
never gather a satellite's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.timecols import utc_date


def approx_distinct_satellites_daily(archive: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact fix count and approximate distinct satellites per UTC day."""
    keyed = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    return (keyed.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("fixes"),
                 F.approx_count_distinct("satid", rsd).alias("approx_satellites")))


def approx_speed_quantiles(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of speed per satellite.

    ``accuracy`` bounds the rank error at ``n / accuracy`` positions.
    """
    s = F.col("speed_km_s")
    used = archive.where(F.col("satid").isNotNull() & s.isNotNull() & ~F.isnan(s))
    q = F.percentile_approx(s, [0.5, 0.95], accuracy)
    return (used.groupBy("satid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("satid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_satellites(archive: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Satellites holding at least ``min_share`` of the archive rows, with their share.

    Counting rows per satellite is itself a partial aggregation (one counter
    per satellite per task), so the shares are exact at sketch cost; only the
    grand total, a single number, comes back to the Spark driver.
    """
    keyed = archive.where(F.col("satid").isNotNull())
    counts = keyed.groupBy("satid").agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.count()
    if total == 0:
        return counts.select("satid", F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= min_share).select("satid", share.alias("est_share"))


def archive_sample(scan: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of the rows of a Parquet scan, repeatable for a given seed and input.

    Each row is decided by a hash of the seed, its file and its place in the
    file, so the sample does not depend on how the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scan.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
