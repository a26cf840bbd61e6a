"""Approximate queries within their error bounds; job rules for empty and missing input."""

import math

import pytest
from pyspark.sql import functions as F

from orbitlake.plans import jobs, queries as q
from orbitlake.session import new_work_dir
from orbitlake.sources import archive, fs
from orbitlake.sources.keyed import KeyedTable
from tests.fixtures import archive_rows
from tests.helpers import duck, folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    return folder(request.param)


def test_approx_distinct_within_bound(spark, where):
    exact = dict(duck(where).execute(
        "SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE), count(DISTINCT satid) "
        "FROM fix_archive WHERE satid IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1").fetchall())
    got = q.approx_distinct_satellites_daily(spark, where).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_satellites - exact[r.day]) <= 0.15 * exact[r.day]


def test_approx_quantile_ranks(spark, where):
    speeds = {}
    for satid, s in duck(where).execute(
            "SELECT satid, speed_km_s FROM fix_archive WHERE satid IS NOT NULL "
            "AND speed_km_s IS NOT NULL AND NOT isnan(speed_km_s)").fetchall():
        speeds.setdefault(satid, []).append(s)
    for r in q.approx_speed_quantiles(spark, where).collect():
        values = sorted(speeds[r.satid])
        n = len(values)
        assert r.n == n
        for qq, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_satellites(spark, where):
    rows = duck(where).execute("SELECT satid, count(*) FROM fix_archive WHERE satid IS NOT NULL "
                               "GROUP BY satid").fetchall()
    total = sum(c for _, c in rows)
    share = {s: c / total for s, c in rows}
    got = {r.satid: r.est_share for r in q.approx_heavy_satellites(spark, where).collect()}
    assert {s for s, v in share.items() if v >= 0.05} <= set(got)
    assert all(share[s] >= 0.04 and abs(v - share[s]) <= 0.1 * share[s] for s, v in got.items())


def test_sample_bounds_and_repeatability(spark, where):
    full = q._archive(spark, where)
    n = full.count()
    a, b = q.archive_sample(spark, where), q.archive_sample(spark, where)
    c = a.count()
    assert abs(c - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(full).count() == 0
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_rollup_missing_archive_fails(spark):
    with pytest.raises(Exception):
        jobs.daily_rollup_from_archive(spark, new_work_dir(spark, "missing"), new_work_dir(spark, "d"))


def test_rollup_without_speeds_skips_write(spark):
    rows = archive_rows(spark, [("S", 1, 0.0, 0.0, 400.0, 1771199980, False, None)])
    target = new_work_dir(spark, "daily")
    stats = jobs.daily_rollup_job(spark, rows, target)
    assert stats.count() == 0
    assert not fs.exists(spark, f"{target}/data")


def test_compaction_one_file_per_hour_and_no_overwrite(spark):
    rows = q._archive(spark, folder("sf0.001"))
    target = new_work_dir(spark, "compact")
    jobs.archive_compaction(spark, rows, target)
    back = archive.scan(spark, target)
    assert back.count() == rows.count()
    per_folder = back.select(F.input_file_name().alias("f")).distinct() \
        .select(F.regexp_extract("f", r"(.*)/part-", 1).alias("d")).groupBy("d").count()
    assert per_folder.agg(F.max("count")).first()[0] == 1
    with pytest.raises(FileExistsError):
        jobs.archive_compaction(spark, rows, target)


def test_rollup_rerun_is_idempotent(spark):
    where = folder("sf0.01")
    once = q.daily_stats_table_after_rollup(spark, where)
    assert once.count() == once.select("satid", "day").distinct().count()
    table = KeyedTable(spark, new_work_dir(spark, "daily"))
    table.create_if_absent(__import__("orbitlake").schemas.DAILY_STATS, ["satid", "day"])
    rows = q._archive(spark, where)
    jobs.daily_rollup_job(spark, rows, table.path)
    first = sorted(map(tuple, table.read().collect()), key=repr)
    jobs.daily_rollup_job(spark, rows, table.path)
    assert sorted(map(tuple, table.read().collect()), key=repr) == first
