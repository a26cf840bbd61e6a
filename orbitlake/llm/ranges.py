"""Even key ranges, and the range of a key as a column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 20_000
DRAW = 1 << 40


def key_bounds(frame: DataFrame, key: str, ranges: int, sample_keys: int = SAMPLE_KEYS) -> list:
    """Keys that cut a column into about ``ranges`` even ranges, the greatest key last.

    The bounds come from about ``sample_keys`` keys that are drawn by their hash,
    so they depend on the keys alone and not on how the rows are dealt to tasks.
    """
    keys = frame.select(F.col(key).alias("k")).where("k is not null")
    count, greatest = keys.agg(F.count("*"), F.max("k")).first()
    if not count:
        return []
    drawn = F.pmod(F.xxhash64("k"), F.lit(DRAW)) < int(min(1.0, sample_keys / count) * DRAW)
    sample = sorted(r["k"] for r in keys.where(drawn).collect())
    cuts = {sample[i * len(sample) // ranges] for i in range(1, ranges)} if sample else set()
    return sorted(cuts | {greatest})


def range_of(key: Column, bounds: list) -> Column:
    """Number of bounds below the key, by binary search; NULL keys are in range 0."""
    if len(bounds) < 2:
        return F.lit(0)
    inner = bounds[:-1]
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(inner).bit_length()))])
    keys = F.array(*[F.lit(b) for b in inner])
    further = lambda at, step: F.when(
        (at + step <= len(inner)) & (F.get(keys, at + step - 1) < key), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further)
