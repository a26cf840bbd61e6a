"""Epoch-second conversions, always in UTC.

``timestamp_seconds`` is used instead of a round trip through formatted text,
which depends on the session zone and is an hour off in a repeated
daylight-saving hour. Values outside years 1 to 9999 become NULL because
converting them raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_epoch(seconds) -> Column:
    """Epoch seconds as BIGINT, NULL unless they fall within years 1 to 9999."""
    s = _col(seconds).cast("long")
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), s)


def fits_int(seconds) -> Column:
    """True when the value fits a 32-bit INT column."""
    return _col(seconds).between(INT_MIN, INT_MAX)


def to_instant(seconds) -> Column:
    """Epoch seconds as a TIMESTAMP; out-of-range values give NULL."""
    return F.timestamp_seconds(checked_epoch(seconds))


def utc_date(seconds) -> Column:
    """UTC calendar date of epoch seconds (session zone pinned to UTC)."""
    return F.to_date(to_instant(seconds))


def hour_start(seconds) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", to_instant(seconds))


def calendar_parts(instant) -> dict[str, Column]:
    """Year, month, day of month and hour of an instant."""
    i = _col(instant)
    return {"year": F.year(i), "month": F.month(i), "day": F.dayofmonth(i), "hour": F.hour(i)}



def epoch_fraction_of(instant) -> Column:
    """Epoch seconds of a TIMESTAMP with the fraction kept, as DOUBLE."""
    return F.unix_micros(_col(instant)).cast("double") / 1e6
