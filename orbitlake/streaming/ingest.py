"""The ingest stream: topic -> parsed fixes -> per-batch speed -> serving and archive.

``lag`` cannot run on a stream, so each micro-batch is handled as a static
DataFrame in ``foreachBatch``: a track is one satellite within one batch.
The enriched batch is persisted once and written twice - sped rows upserted
into the keyed positions table, every row appended to the hourly archive -
and both writes are named by the batch, so a replayed batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.timecols import fits_int
from orbitlake.operators import envelopes, tracks
from orbitlake.session import use_utc
from orbitlake.sources import archive
from orbitlake.sources.keyed import KeyedTable
from orbitlake.streaming.runs import run_name, start_and_wait


@dataclass
class IngestTargets:
    archive_root: str
    positions_path: str
    checkpoint: str


def serving_rows(enriched: DataFrame) -> DataFrame:
    """Rows the keyed positions table accepts: a speed, a key, and a 32-bit time."""
    ok = (F.col("speed_km_s").isNotNull() & F.col("satid").isNotNull()
          & F.col("timestamp").isNotNull() & fits_int(F.col("timestamp")))
    return enriched.where(ok).select(
        "satid", F.col("timestamp").cast("int").alias("timestamp"), "satname", "datetime",
        "satlatitude", "satlongitude", "sataltitude", "eclipsed", "speed_km_s")


def enrich_batch(fixes: DataFrame) -> DataFrame:
    """Per-batch orbital speed plus the archive's calendar columns."""
    return tracks.archive_rows(tracks.with_orbital_speed(fixes))


def batch_writer(targets: IngestTargets, run: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        fixes = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if fixes.isEmpty():
                return
            enriched = enrich_batch(fixes).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                KeyedTable(batch.sparkSession, targets.positions_path).upsert(
                    serving_rows(enriched), write_id=f"{run}-{batch_id}")
                archive.write_batch(enriched, targets.archive_root, f"{run}-{batch_id}")
            finally:
                enriched.unpersist()
        finally:
            fixes.unpersist()
    return write


def start_ingest(spark: SparkSession, records: DataFrame, targets: IngestTargets,
                 trigger: dict | None = None):
    """Start the ingest query on a stream of topic records.

    The default trigger is a 30-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is available and stop. The
    positions table must exist (see ``ensure_serving_tables``).
    """
    use_utc(spark)
    fixes = envelopes.flatten_positions(records)
    run = run_name(spark, targets.checkpoint)
    writer = (fixes.writeStream.foreachBatch(batch_writer(targets, run))
              .option("checkpointLocation", targets.checkpoint))
    return start_and_wait(writer, trigger)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive.scan(spark, root).select(*schemas.ARCHIVE_COLUMNS)
