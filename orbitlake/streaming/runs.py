"""Run bookkeeping shared by the streaming jobs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from orbitlake.sources import fs


def run_name(spark: SparkSession, checkpoint: str) -> str:
    """A unique name fixed for the life of a checkpoint.

    Batch ids restart at 0 with a new checkpoint, so writes are named by run
    and batch id; a restart with the same checkpoint reuses the same names, so
    a replayed batch finds its own output, and two runs never share a name.
    """
    marker = f"{checkpoint.rstrip('/')}/_orbitlake_run"
    text = fs.read_text(spark, marker)
    if text is None:
        text = f"{time.time_ns()}_{uuid.uuid4().hex[:12]}"
        fs.write_text(spark, marker, text)
    return text


def start_and_wait(writer, trigger: dict | None):
    """Start a stream with the given trigger; block until a bounded trigger finishes.

    ``{"drain": True}`` runs back-to-back micro-batches until everything
    available is processed and then stops the query.
    """
    trigger = dict(trigger or {"processingTime": "30 seconds"})
    if trigger.pop("drain", False):
        query = writer.trigger(processingTime="0 seconds").start()
        query.processAllAvailable()
        query.stop()
        return query
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query
