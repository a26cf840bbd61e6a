"""Ingesting a topic of several partitions in increments.

Offsets count within a partition, so only (partition, offset) names a record.
Each run first writes down the offsets that it takes from every partition, then
archives their fixes. A run that finds the last such note without its fixes
takes the same records again; otherwise it goes on after them in each partition.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.timecols import calendar_parts, to_instant
from orbitlake.operators import envelopes, tracks
from orbitlake.session import use_utc
from orbitlake.sources import archive, fs

RECORD = ("partition", "offset")
FIX = (*RECORD, "pos")


def _note(root: str, run: int) -> str:
    return f"{root.rstrip('/')}/_progress/{run:09d}.json"


def progress(spark: SparkSession, root: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """Number of the latest run, 0 before the first, and its [first, end) offsets by partition.

    A partition that the run had nothing to take from keeps its end.
    """
    notes = sorted(fs.list_names(spark, f"{root.rstrip('/')}/_progress"))
    notes = [n for n in notes if n.endswith(".json")]
    if not notes:
        return 0, {}
    run = int(notes[-1].removesuffix(".json"))
    return run, {int(p): tuple(span) for p, span in json.loads(fs.read_text(spark, _note(root, run))).items()}


def ingest_new(records: DataFrame, root: str) -> int:
    """Archive the fixes of all records that no run has taken yet; returns the number of the latest run.

    ``records`` is the whole topic or its readable rest. Partitions may be new.
    Every fix is written once, to the hour folder of its time, together with the
    partition, offset and position that name it.
    """
    spark = use_utc(records.sparkSession)
    run, spans = progress(spark, root)
    if not run or fs.exists(spark, f"{root.rstrip('/')}/{archive.WRITTEN}/{run}"):
        # One row for each partition of the topic.
        ends = {r["partition"]: r["end"] for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
        done = {p: end for p, (_, end) in spans.items()}
        spans = {p: (done.get(p, 0), max(done.get(p, 0), ends.get(p, 0))) for p in sorted(done | ends)}
        if all(first == end for first, end in spans.values()):
            return run
        run += 1
        fs.write_text(spark, _note(root, run), json.dumps(spans))
    taken = reduce(or_, [(F.col("partition") == p) & (F.col("offset") >= first) & (F.col("offset") < end)
                         for p, (first, end) in spans.items() if first < end])
    fixes = envelopes.flatten_parsed(envelopes.with_parsed(records.where(taken)), list(RECORD))
    timed = fixes.withColumn("datetime", to_instant(F.col("timestamp"))).withColumns(calendar_parts("datetime"))
    archive.write_once(spark, root, str(run), lambda path: archive.write_hours(timed, path))
    return run


def with_track_speeds(spark: SparkSession, root: str) -> DataFrame:
    """All archived fixes with speeds over each satellite's whole track, whatever partition they came by.

    Of fixes at one time, the lower partition comes first, then the lower offset.
    A late record changes the speed of the fix after it, so speeds belong to a
    finished history and not to the run that archived the fix.
    """
    fixes, _ = archive.stored(use_utc(spark), root)
    return tracks.with_orbital_speed(fixes, tiebreak=FIX)


def publish_speeds(spark: SparkSession, root: str, target: str) -> None:
    """Write all fixes ingested so far, with their speeds, as the current archive at ``target``."""
    archive.replace(with_track_speeds(spark, root).select(*FIX, *schemas.ARCHIVE_COLUMNS), target)


def partitioned_archive(spark: SparkSession, target: str) -> DataFrame:
    """The published archive with the partition, offset and position of every fix."""
    rows, _ = archive.stored(spark, target)
    return rows.select(*FIX, *schemas.FLAT_FIX_COLUMNS[2:], "speed_km_s")
