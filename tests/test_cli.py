"""The command line runs jobs and named queries."""

from orbitlake.__main__ import main
from orbitlake.plans import queries as q
from orbitlake.session import new_work_dir
from orbitlake.sources import archive
from orbitlake.sources.keyed import KeyedTable
from tests.helpers import folder


def test_query_to_parquet(spark):
    out = new_work_dir(spark, "cli")
    assert main(["query", "daily_avg_speed", folder("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == q.daily_rollup(spark, folder("sf0.001")).count()


def test_unknown_query(spark):
    assert main(["query", "no_such_query", folder("sf0.001")]) == 2


def test_rollup_over_partitioned_archive(spark):
    root, daily = new_work_dir(spark, "archive"), new_work_dir(spark, "daily")
    archive.append(q._archive(spark, folder("sf0.001")), root)
    assert main(["rollup", "--archive", root, "--daily-table", daily]) == 0
    keyed = KeyedTable(spark, daily).read()
    assert keyed.count() == keyed.select("satid", "day").distinct().count() > 0


def test_backfill_compact_range_migrate_and_ingest(spark):
    src = folder("sf0.001")
    built, compacted = new_work_dir(spark, "archive"), new_work_dir(spark, "compacted")
    daily, positions = new_work_dir(spark, "daily"), new_work_dir(spark, "positions")
    assert main(["backfill", "--topic-folder", src, "--archive", built]) == 0
    assert archive.scan(spark, built).count() == q.flatten_positions(spark, src).count()
    assert main(["compact", "--archive", built, "--target", compacted]) == 0
    assert archive.scan(spark, compacted).count() == archive.scan(spark, built).count()
    assert main(["rollup-range", "--archive", compacted, "--daily-table", daily,
                 "--first-day", "2026-03-15", "--last-day", "2026-03-20"]) == 0
    days = KeyedTable(spark, daily).read().select("day").distinct().collect()
    assert days and all("2026-03-15" <= str(r.day) <= "2026-03-20" for r in days)
    assert main(["migrate", "--positions-table", positions, "--daily-table", daily]) == 0
    topic = new_work_dir(spark, "topic")
    spark.read.parquet(f"{src}/feed_messages.parquet").write.parquet(topic)
    ingested = new_work_dir(spark, "ingest")
    assert main(["ingest", "--topic-files", topic, "--archive", ingested, "--positions-table",
                 positions, "--checkpoint", new_work_dir(spark, "ck"), "--drain"]) == 0
    assert archive.scan(spark, ingested).count() == q.flatten_positions(spark, src).count()
