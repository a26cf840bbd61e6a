"""Small topic records and archive rows built inside the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from orbitlake import schemas

UTC = dt.timezone.utc
# 2026-02-15 23:59:40 UTC: fixes after it cross midnight.
T = 1771199980


def envelope(fixes, satname="SAT-1", satid=1, count=0) -> bytes:
    """A made-up API response holding the given fixes."""
    return json.dumps({"info": {"satname": satname, "satid": satid, "transactionscount": count},
                       "positions": fixes}).encode("utf-8")


def fix(ts, lat=0.0, lon=0.0, alt=400.0, eclipsed=False) -> dict:
    return {"satlatitude": lat, "satlongitude": lon, "sataltitude": alt, "azimuth": None,
            "elevation": None, "ra": None, "dec": None, "timestamp": ts, "eclipsed": eclipsed}


def records(spark: SparkSession, values, first_offset=0, broker=None) -> DataFrame:
    """Topic records with consecutive offsets and a broker time per record."""
    broker = broker or dt.datetime(2026, 2, 16, 0, 0, tzinfo=UTC)
    rows = [(None, v, "orbit-fixes", 0, first_offset + i, broker + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def archive_rows(spark: SparkSession, rows) -> DataFrame:
    """Archive rows from (satname, satid, lat, lon, alt, ts, eclipsed, speed) tuples."""
    full = []
    for name, satid, lat, lon, alt, ts, ecl, speed in rows:
        when = dt.datetime.fromtimestamp(ts, UTC) if ts is not None else None
        parts = (when.year, when.month, when.day, when.hour) if when else (None,) * 4
        full.append((name, satid, lat, lon, alt, ts, ecl, speed, when, *parts))
    return spark.createDataFrame(full, schemas.ARCHIVE)
