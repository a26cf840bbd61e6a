"""Per-satellite track operators: previous fix, speeds, gaps and runs.

A track is every fix of one satellite (NULL satid is one track) in time
order, NULL times first. Topic fixes break ties by arrival (``offset``,
then array position ``pos``). Archive rows have no arrival order, so tied
archive rows are taken in the order of a hash of the row: fixed, but
arbitrary, which is all the data allows.

Everything order-dependent goes through ``previous_in_order`` or
``running_max_before``, which spread a hot satellite over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions import geo
from orbitlake.functions.timecols import calendar_parts, to_instant, utc_date
from orbitlake.operators.ordered import previous_in_order, running_max_before

PREVIOUS = {"prev_lat": "satlatitude", "prev_lon": "satlongitude", "prev_timestamp": "timestamp"}
TOPIC_TIEBREAK = ("offset", "pos")
ARCHIVE_TIEBREAK = ("_row_hash",)


def with_previous_fix(fixes: DataFrame, track=("satid",), tiebreak=TOPIC_TIEBREAK) -> DataFrame:
    """Add prev_lat, prev_lon and prev_timestamp from the preceding fix of the track."""
    record = [c for c in tiebreak if c != "pos"]
    return previous_in_order(fixes, list(track), "timestamp", list(tiebreak), PREVIOUS, draw_by=record)


def speed_column():
    """Orbital speed of each fix from its previous-fix columns."""
    return geo.orbital_speed("prev_lat", "prev_lon", "prev_timestamp",
                             "satlatitude", "satlongitude", "timestamp", "sataltitude")


def ground_km_column():
    return geo.ground_distance_km("prev_lat", "prev_lon", "satlatitude", "satlongitude")


def with_orbital_speed(fixes: DataFrame, track=("satid",), tiebreak=TOPIC_TIEBREAK) -> DataFrame:
    """Add ``speed_km_s`` between each fix and the previous fix of its track."""
    prev = with_previous_fix(fixes, track, tiebreak)
    return prev.withColumn("speed_km_s", speed_column()).drop(*PREVIOUS)


def previous_fix(fixes: DataFrame) -> DataFrame:
    """Each topic fix with the previous latitude, longitude and time of its track."""
    return with_previous_fix(fixes).select("offset", "pos", "satid", "timestamp",
                                                             *PREVIOUS)


def orbital_speed_track(fixes: DataFrame) -> DataFrame:
    """Whole-track orbital speed of every topic fix."""
    return with_orbital_speed(fixes).select("offset", "pos", "satid", "timestamp",
                                                              "speed_km_s")


def micro_batch_id(broker_time, batch_seconds: int = 30):
    """Index of the fixed processing-time grid cell a record arrived in."""
    return F.floor(F.unix_micros(broker_time) / F.lit(batch_seconds * 1_000_000)).cast("long")


def orbital_speed_per_batch(fixes_with_broker_time: DataFrame, batch_seconds: int = 30) -> DataFrame:
    """Speeds as a micro-batch job computes them: each batch is its own set of tracks."""
    batched = fixes_with_broker_time.withColumn(
        "batch_id", micro_batch_id(F.col("broker_time"), batch_seconds))
    sped = with_orbital_speed(batched, track=("satid", "batch_id"))
    return sped.select("offset", "pos", "batch_id", "satid", "timestamp", "speed_km_s")


def ground_distance_pairs(fixes: DataFrame) -> DataFrame:
    """Surface distance from the previous fix of the track to each fix."""
    return with_previous_fix(fixes).select(
        "offset", "pos", "satid", ground_km_column().alias("ground_km"))


def ground_speed_track(fixes: DataFrame) -> DataFrame:
    """Surface distance, elapsed seconds and ground speed from the previous fix."""
    prev = with_previous_fix(fixes)
    ground = ground_km_column()
    elapsed = F.col("timestamp") - F.col("prev_timestamp")
    speed = F.when(ground.isNotNull() & elapsed.isNotNull(), geo.ground_speed(ground, elapsed))
    return prev.select("offset", "pos", "satid", ground.alias("ground_km"),
                       elapsed.alias("elapsed_s"), speed.alias("ground_speed_km_s"))


def archive_rows(fixes_with_speed: DataFrame) -> DataFrame:
    """Archive layout of sped fixes: UTC instant and calendar partition columns."""
    instant = to_instant(F.col("timestamp"))
    parts = calendar_parts(F.col("datetime"))
    return (fixes_with_speed.withColumn("datetime", instant).withColumns(parts)
            .select(*schemas.ARCHIVE_COLUMNS))


def with_row_hash(archive: DataFrame) -> DataFrame:
    """Add ``_row_hash``, the tie-break for archive rows that share a satellite and time."""
    return archive.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in schemas.ARCHIVE_COLUMNS]))


def collapse_copies(archive: DataFrame) -> DataFrame:
    """Distinct archive rows with their number of copies (``_copies``).

    Replayed batches repeat whole rows, and one group of copies may be very
    large; counting them is a partial aggregation, so the copies collapse
    inside each task before any shuffle.
    """
    return archive.groupBy(*schemas.ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def _sped_distinct_rows(archive: DataFrame) -> DataFrame:
    """Whole-track speed of each distinct archive row, computed once per group of copies.

    Copies of a row are tied on the whole order, so they can be taken one
    after another: the first copy has the speed against the row before, and
    every further copy follows an identical row (time step 0, no speed).
    """
    distinct = with_row_hash(collapse_copies(archive))
    prev = with_previous_fix(distinct, tiebreak=ARCHIVE_TIEBREAK)
    return prev.withColumn("track_speed", speed_column()).drop(*PREVIOUS, "_row_hash")


def archive_track_speed(archive: DataFrame) -> DataFrame:
    """Recompute orbital speeds over each satellite's whole archived history.

    One output row per archive row: the first copy of a repeated row carries
    the speed, the other copies get NULL.
    """
    sped = _sped_distinct_rows(archive)
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    expanded = sped.select("*", copy)
    speed = F.when(F.col("_copy") == 1, F.col("track_speed"))
    return expanded.select("satid", "satname", "timestamp", "satlatitude", "satlongitude",
                           "sataltitude", speed.alias("speed_km_s"))


def latest_position(fixes: DataFrame) -> DataFrame:
    """Each satellite's newest fix (by time, then offset, then pos) with its whole-track speed.

    Only the newest fix needs a speed, and its predecessor is the greatest
    fix ordered before it, so two per-satellite aggregations (combined
    inside each task) replace a window over every track. The per-satellite
    table is joined back without a hint: adaptive execution broadcasts it
    when small and splits a hot satellite's partition when not.
    """
    cols = ["satname", "satlatitude", "satlongitude", "sataltitude", "eclipsed"]
    known = fixes.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "offset", "pos")
    newest = (known.groupBy("satid")
              .agg(F.max(F.struct(order.alias("k"), *[F.col(c) for c in cols])).alias("_n"))
              .select("satid", F.col("_n.k").alias("_k"), *[F.col(f"_n.{c}").alias(c) for c in cols]))
    before = (known.join(newest.select("satid", "_k"), "satid")
              .where(order < F.col("_k"))
              .groupBy("satid")
              .agg(F.max(F.struct(order.alias("k"), "satlatitude", "satlongitude")).alias("_p")))
    both = newest.join(before, "satid", "left")
    speed = geo.orbital_speed(F.col("_p.satlatitude"), F.col("_p.satlongitude"), F.col("_p.k.timestamp"),
                              F.col("satlatitude"), F.col("satlongitude"), F.col("_k.timestamp"),
                              F.col("sataltitude"))
    return both.select("satid", "satname", F.col("_k.timestamp").alias("timestamp"), "satlatitude",
                       "satlongitude", "sataltitude", "eclipsed", speed.alias("speed_km_s"))


def distinct_times(archive: DataFrame) -> DataFrame:
    """Distinct (satid, timestamp) pairs with both present, as BIGINT time."""
    return (archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
            .select("satid", F.col("timestamp").cast("long").alias("timestamp")).distinct())


def track_gaps(archive: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Consecutive distinct fix times of a satellite further apart than ``gap_seconds``."""
    times = distinct_times(archive)
    prev = previous_in_order(times, ["satid"], "timestamp", [], {"_prev": "timestamp"})
    gap = F.col("timestamp") - F.col("_prev")
    return (prev.where(gap > gap_seconds)
            .select("satid", F.col("_prev").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"), gap.alias("gap_s")))


def eclipse_intervals(archive: DataFrame, max_step_s: int = 60) -> DataFrame:
    """Maximal runs of consecutive eclipsed fixes with steps of at most ``max_step_s``.

    Each (satid, timestamp) counts once; if its rows disagree, eclipsed wins.
    A run starts at an eclipsed fix whose predecessor is lit, missing or too
    far back; every eclipsed fix belongs to the latest start at or before it.
    """
    fixes = (archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("eclipsed").isNotNull())
             .groupBy("satid", F.col("timestamp").cast("long").alias("timestamp"))
             .agg(F.bool_or("eclipsed").alias("eclipsed")))
    prev = previous_in_order(fixes, ["satid"], "timestamp", [],
                             {"_pt": "timestamp", "_pe": "eclipsed"}, keep_range=True)
    starts = F.col("eclipsed") & (F.col("_pt").isNull() | ~F.col("_pe")
                                  | (F.col("timestamp") - F.col("_pt") > max_step_s))
    marked = prev.withColumn("_start", F.when(starts, F.col("timestamp")))
    carried = running_max_before(marked, ["satid"], ["timestamp"], "_start", "_run")
    run_start = F.coalesce(F.col("_start"), F.col("_run"))
    return (carried.where(F.col("eclipsed"))
            .groupBy("satid", run_start.alias("start_ts"))
            .agg(F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("fixes")))


def ground_track_length_daily(archive: DataFrame) -> DataFrame:
    """Surface distance and seconds between consecutive distinct fixes, per later fix's day."""
    lat, lon = F.col("satlatitude"), F.col("satlongitude")
    usable = archive.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
                           & lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    points = (usable.groupBy("satid", F.col("timestamp").cast("long").alias("timestamp"))
              .agg(F.min(F.struct(lat.alias("la"), lon.alias("lo"))).alias("_p"))
              .select("satid", "timestamp", F.col("_p.la").alias("satlatitude"),
                      F.col("_p.lo").alias("satlongitude")))
    prev = previous_in_order(points, ["satid"], "timestamp", [], PREVIOUS)
    pairs = prev.where(F.col("prev_timestamp").isNotNull())
    return (pairs.groupBy("satid", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.sum(ground_km_column()).alias("distance_km"),
                 F.sum(F.col("timestamp") - F.col("prev_timestamp")).alias("seconds"),
                 F.count(F.lit(1)).alias("pairs")))


def out_of_order_arrivals(fixes: DataFrame) -> DataFrame:
    """Fixes that arrived after a later fix of the same satellite had arrived."""
    with_max = running_max_before(fixes, ["satid"], ["offset"], "timestamp", "earlier_max", draw_by=["offset"])
    # A plain filter on satid would move below the parser and parse every record once more.
    late = with_max.where(F.when(F.col("satid").isNotNull(), F.col("timestamp")) < F.col("earlier_max"))
    return late.select("offset", "pos", "satid", "timestamp", "earlier_max",
                       (F.col("earlier_max") - F.col("timestamp")).alias("lateness_s"))


def archive_speed_gaps(archive: DataFrame) -> DataFrame:
    """Per satellite and UTC day: archived fixes, stored speeds, whole-track speeds, and
    the fixes whose stored speed is NULL although the whole track gives one - the
    speeds a micro-batch boundary dropped and a backfill would restore.

    Only the first copy of a repeated row can have a whole-track speed, so
    the counts come straight from the distinct rows and their copy counts.
    """
    rows = _sped_distinct_rows(archive)
    known = rows.where(F.col("satid").isNotNull() & F.col("timestamp").isNotNull())
    stored = F.when(F.col("speed_km_s").isNotNull(), F.col("_copies")).otherwise(F.lit(0))
    lost = F.col("speed_km_s").isNull() & F.col("track_speed").isNotNull()
    return (known.groupBy("satid", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.sum("_copies").alias("fixes"), F.sum(stored).alias("stored_speeds"),
                 F.count("track_speed").alias("track_speeds"), F.count_if(lost).alias("recoverable")))
