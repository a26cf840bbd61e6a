"""Order-dependent operators over tracks, safe against hot tracks.

A track (for example one satellite) can hold a large share of all rows, so a
window partitioned by the track would put that whole track into a single
task. Here all rows are cut into even ranges of their whole order - track,
time and tie-breaks - whatever holds the most of them: one satellite, one
instant, or rows without a time. Each range ends with a row that was drawn from
the table, so the row before a range is known as soon as the ranges are: rows
are shuffled once, and nothing is written or summed up first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Several ranges per shuffle partition, so that their hashes spread them evenly.
RANGES_PER_PARTITION = 4
SAMPLE_PER_RANGE = 40
#: The size of a table is judged by one in this many keys.
COUNTED_SLICE = 64
HASHES = 1 << 40
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _drawn(rows: DataFrame, order: Sequence[str], draw_by: Sequence[str], wanted: int) -> DataFrame:
    """About ``wanted`` rows with different keys, drawn by a hash of ``draw_by``.

    Such a filter moves below aggregations and parsing, so only what is drawn is
    summed up or parsed. Rows tied on the whole order count once.
    """
    place = F.pmod(F.xxhash64(*draw_by), F.lit(HASHES))
    counted = rows.where(place < HASHES // COUNTED_SLICE).agg(F.approx_count_distinct(F.xxhash64(*order))).first()[0]
    share = wanted / (counted * COUNTED_SLICE) if counted > SAMPLE_PER_RANGE else 1
    drawn = rows if share >= 1 else rows.where(place < int(share * HASHES))
    return drawn.dropDuplicates(list(order))


def number_ranges(df: DataFrame, order: Sequence[str], carry: Sequence[str] = (),
                  draw_by: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """Add ``_range``, the number of the even range of ``order`` that holds a row; also name the row before it.

    Ranges ascend in the order, NULL first. The column returned beside the rows reads the
    number from ``_range`` and gives the ``order`` and ``carry`` columns of the last row of
    the range before, NULL in the first range.
    ``draw_by`` names order columns that tell the records of the source apart, if
    fewer than all do; bounds are then drawn without parsing the other records.
    The order columns must come out alike whenever ``df`` is computed.
    """
    ranges = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = list(dict.fromkeys([*order, *carry]))
    rows = df.select(*columns)
    text = lambda names: F.to_json(F.struct(*names), JSON)
    sample = (_drawn(rows, order, draw_by or order, ranges * SAMPLE_PER_RANGE).repartition(1)
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
              .select(text(order), text(columns)).collect())
    cuts = dict(tuple(sample[i * len(sample) // ranges]) for i in range(1, ranges)) if sample else {}
    listed = lambda texts, names: F.from_json(
        F.lit(f"[{','.join(texts)}]"), T.ArrayType(rows.select(*names).schema), JSON)
    keys, at = listed(cuts.keys(), order), F.col("_range")
    # A search by halves, one column for each step: Spark compiles these, but not a loop in one expression.
    # Where Spark moves a filter on the range below the search, it writes out each step as often as the
    # next one names it. So that is twice at most; a place past the last key gives NULL, which is no step.
    ranged = df.withColumns({"_range": F.lit(0), "_key": F.struct(*order)})
    for step in [1 << b for b in reversed(range(len(cuts).bit_length()))]:
        further = F.get(keys, at + (step - 1)) < F.col("_key")
        ranged = ranged.withColumn("_range", at + F.when(further, step).otherwise(0))
    return ranged.drop("_key"), F.get(listed(cuts.values(), columns), at - 1)


def with_ranges(df: DataFrame, order: Sequence[str], draw_by: Sequence[str] = ()) -> DataFrame:
    """Add ``_range``, the number of the even range of ``order`` that holds the row."""
    return number_ranges(df, order, draw_by=draw_by)[0]


def previous_in_order(df: DataFrame, track: Sequence[str], time_col: str, tiebreak: Sequence[str],
                      carry: dict[str, str], draw_by: Sequence[str] = (), keep_range: bool = False) -> DataFrame:
    """Attach, for every row, columns of the preceding row of its track.

    Rows are ordered by ``time_col`` (NULL first) and then by ``tiebreak``.
    ``carry`` maps each output column to the input column copied from the
    previous row; they are NULL on a track's first row. NULL track values
    form one track. Rows tied on the whole order are taken in an arbitrary order.
    ``draw_by`` is that of ``number_ranges``. With ``keep_range``, rows keep ``_range``
    for a ``running_max_before`` over the same order, which then shuffles no more.
    """
    order = [*track, time_col, *tiebreak]
    numbered, last = number_ranges(df, order, list(carry.values()), draw_by)
    ranged = numbered.repartition("_range").withColumn("_handed", last)
    row = lambda at: F.struct(F.struct(*[at(c).alias(c) for c in track]).alias("_track"),
                              *[at(src).alias(dst) for dst, src in carry.items()])
    inside = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    handed = F.when(F.col("_handed").isNotNull(), row(lambda c: F.col("_handed")[c]))
    rows = ranged.withColumn("_before", F.coalesce(F.lag(row(F.col)).over(inside), handed))
    same = F.col("_before")["_track"].eqNullSafe(F.struct(*track))
    found = rows.withColumns({dst: F.when(same, F.col("_before")[dst]) for dst in carry})
    return found.drop("_before", "_handed", *([] if keep_range else ["_range"]))


def running_max_before(df: DataFrame, track: Sequence[str], order: Sequence[str], value_col: str,
                       out_col: str, draw_by: Sequence[str] = ()) -> DataFrame:
    """Greatest ``value_col`` over earlier rows of the track.

    With one ``order`` column, rows that share its value do not see each other;
    several columns should tell all rows apart. Ranges that ``previous_in_order``
    kept for the same order are used again.
    """
    ranged = df
    if "_range" not in df.columns:
        ranged = with_ranges(df, [*track, *order], draw_by).repartition("_range")
    inside = Window.partitionBy("_range", *track).orderBy(*order)
    inside = (inside.rangeBetween if len(order) == 1 else inside.rowsBetween)(Window.unboundedPreceding, -1)
    rows = ranged.withColumn("_inside", F.max(value_col).over(inside))
    ranges_before = Window.partitionBy(*track).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first track of a range can have begun before it, so a range has one row here.
    handed = (ranged.groupBy("_range", *track).agg(F.max(value_col).alias("_most"))
              .select("_range", F.struct(*track).alias("_track"), F.max("_most").over(ranges_before).alias("_earlier"))
              .where(F.col("_earlier").isNotNull()))
    earlier = F.when(F.col("_track").eqNullSafe(F.struct(*track)), F.col("_earlier"))
    return (rows.join(F.broadcast(handed), "_range", "left").withColumn(out_col, F.greatest("_inside", earlier))
            .drop("_inside", "_track", *({"_earlier"} - {out_col}), "_range"))
