"""One history per satellite out of several stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.tracks import with_orbital_speed

#: The stores, the most trusted first.
STORES = ("archive", "serving", "topic")
PLACE = ("satlatitude", "satlongitude", "sataltitude")


def unified_track_history(archive: DataFrame, served: DataFrame, fixes: DataFrame) -> DataFrame:
    """Merge three stores into one row per (satid, timestamp), with speeds across their seams.

    Where several rows share a key, the most trusted store supplies the name
    and the position; within it the smallest position and then the greatest
    name win, so the choice does not depend on row order. ``stores`` counts the
    stores that know the fix. Rows without a key or a position are left out.
    """
    rows = None
    for rank, frame in enumerate((archive, served, fixes)):
        part = frame.select("satid", F.col("timestamp").cast("long").alias("timestamp"), "satname", *PLACE,
                            F.lit(rank).alias("rank"))
        rows = part if rows is None else rows.unionByName(part)
    usable = F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
    for c in PLACE:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    named = rows.where(usable).groupBy("satid", "timestamp", "rank", *PLACE).agg(F.max("satname").alias("satname"))
    merged = named.groupBy("satid", "timestamp").agg(
        F.min(F.struct("rank", *PLACE, "satname")).alias("first"),
        F.bit_count(F.bit_or(F.pow(F.lit(2), F.col("rank")).cast("int"))).cast("int").alias("stores"))
    source = F.element_at(F.array(*map(F.lit, STORES)), F.col("first.rank") + 1)
    one = merged.select("satid", "timestamp", "first.satname", *[f"first.{c}" for c in PLACE],
                        source.alias("source"), "stores")
    return with_orbital_speed(one, tiebreak=())
