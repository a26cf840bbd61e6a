"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Component (its least node) of every node in ``links`` (``a``, ``b``: long).

    Each round links the neighbours of every node to the least of them: first
    those greater than the node, then the node and those less than it. The graph
    is done when it consists of stars around the least nodes. Rounds are written
    to the shared work folder, so a lost executor costs one round at most.
    """
    def counted(frame: DataFrame) -> tuple[DataFrame, tuple]:
        out = written(frame, "components")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first())

    # Every link leads from the greater node u to the lesser v.
    down, before = counted(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        either = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = either.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = (either.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large, _ = counted(up.where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        down, after = counted(small.where("u <> v").distinct())
        if after == before:
            break
        before = after
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
