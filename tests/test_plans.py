"""Physical plans: one shuffle of the fixes per track operator, pruning and pushdown,
no Python in the batch hot paths."""

import datetime as dt

from orbitlake.operators import envelopes, tracks
from orbitlake.plans import jobs, queries as q
from orbitlake.session import new_work_dir
from orbitlake.sources import archive
from tests.helpers import assert_same_rows, folder, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full_shuffles(plan: str) -> int:
    return plan.count("REPARTITION_BY_COL")


def test_track_speed_shuffles_fixes_once(spark):
    plan = _plan(q.archive_track_speed(spark, folder("sf0.01")))
    assert _full_shuffles(plan) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_speed_parses_once(spark):
    plan = _plan(q.orbital_speed_track(spark, folder("sf0.01")))
    assert plan.count("Scan parquet") == plan.count("Generate posexplode") == 1
    assert _full_shuffles(plan) == plan.count("Exchange hashpartitioning") == 1


def test_rollup_reads_only_needed_columns(spark):
    plan = _plan(jobs.daily_rollup(q._archive(spark, folder("sf0.01"))))
    assert "IsNotNull(speed_km_s)" in plan
    assert "satlatitude" not in plan and "eclipsed" not in plan


def test_range_scan_prunes_hour_folders(spark):
    root = new_work_dir(spark, "archive")
    rows = tracks.archive_rows(tracks.with_orbital_speed(
        envelopes.flatten_positions(spark.read.parquet(f"{folder('sf0.001')}/feed_messages.parquet"))))
    archive.append(rows.where("timestamp is not null").select(*rows.columns), root)
    start = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    scanned = archive.range_scan(spark, root, start, end)
    full = archive.scan(spark, root)
    expect = full.where((full.datetime >= start) & (full.datetime < end)).count()
    assert scanned.count() == expect
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(scanned._jdf.queryExecution(),
                                                                  "formatted")
    filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "year" in filters and "day" in filters and "hour" in filters


def test_rows_without_time_are_split_evenly(spark):
    from orbitlake.operators.ordered import with_ranges
    rows = tracks.with_row_hash(q._archive(spark, folder("sf0.1"))).where("timestamp is null").select(
        "satid", "timestamp", "_row_hash").distinct()
    sizes = [r["count"] for r in with_ranges(rows, ["satid", "timestamp", "_row_hash"]).groupBy("_range").count().collect()]
    assert len(sizes) > 8 and max(sizes) <= 4 * sum(sizes) / len(sizes)


def test_range_scan_of_a_flat_archive_is_pushed_to_the_reader(spark):
    where = f"{folder('sf0.01')}/fix_archive.parquet"
    start, end = (dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc) for d in (1, 8))
    flat = archive.range_scan(spark, where, start, end)
    assert "GreaterThanOrEqual(datetime" in _plan(flat)
    root = new_work_dir(spark, "archive")
    archive.append(archive.scan(spark, where), root)
    foldered = archive.range_scan(spark, root, start, end)
    assert 0 < flat.count() == foldered.count() and flat.exceptAll(foldered).isEmpty()
    days = (dt.date(2026, 2, 1), dt.date(2026, 2, 7))
    assert archive.day_scan(spark, where, *days).exceptAll(archive.day_scan(spark, root, *days)).isEmpty()


def test_a_large_hour_is_written_by_several_tasks(spark):
    """Even when all its rows are copies of one."""
    root = new_work_dir(spark, "archive")
    row = archive.scan(spark, f"{folder('sf0.001')}/fix_archive.parquet").where("timestamp is not null").limit(1)
    copies = spark.createDataFrame(row.collect() * 40_000, row.schema).repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        archive.append(copies, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    back = archive.scan(spark, root)
    assert back.count() == 40_000 and len(back.inputFiles()) > 1


def test_ranges_are_found_without_loops_in_an_expression(spark):
    """Spark interprets such a loop for every row."""
    from orbitlake.operators.ordered import with_ranges
    rows = spark.range(3000).selectExpr("nullif(id % 7, 0) as satid", "id * 31 % 3001 as timestamp")
    ranged = with_ranges(rows, ["satid", "timestamp"])
    assert "lambda" not in _plan(ranged)
    found = [r["_range"] for r in sorted(ranged.collect(), key=lambda r: (r["satid"] or 0, r["timestamp"]))]
    assert found == sorted(found) and len(set(found)) > 8


def test_sound_records_are_parsed_once(spark):
    recs = spark.read.parquet(f"{folder('odd')}/feed_messages.parquet")
    every, sound = envelopes.flatten_positions(recs), envelopes.flatten_sound(recs)
    assert _plan(sound).count("from_json") == _plan(every).count("from_json")
    bad = envelopes.malformed_messages(recs).select("offset")
    assert_same_rows(spark_rows(sound), spark_rows(every.join(bad, "offset", "left_anti")))


def test_streams_that_need_a_satellite_parse_records_once(spark):
    from orbitlake.streaming import alerts, jobs as sjobs
    recs = spark.read.parquet(f"{folder('odd')}/feed_messages.parquet")
    every = envelopes.flatten_positions(recs)
    norms = alerts.orbit_norms(q._archive(spark, folder("odd")))
    once = _plan(every).count("from_json")
    for found in (sjobs.newest_per_satellite(every), sjobs.with_event_time(recs), alerts.orbit_alerts(recs, norms)):
        assert _plan(found).count("from_json") == once
    known = envelopes.with_satellite_and_time(every)
    assert_same_rows(spark_rows(known), spark_rows(every.where("satid is not null and timestamp is not null")))


def test_the_search_for_ranges_stays_small_in_a_plan(spark):
    """With many ranges, a filter on the range must not make planning take minutes."""
    from orbitlake.operators.ordered import with_ranges
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.range(3000).selectExpr("id % 7 as satid", "id * 31 % 3001 as timestamp")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        ranged = with_ranges(rows, ["satid", "timestamp"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    steps = [line for line in ranged._jdf.queryExecution().analyzed().toString().splitlines() if "CASE WHEN" in line]
    assert len(steps) >= 8 and max(line.count("_range#") for line in steps) <= 3
