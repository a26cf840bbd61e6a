"""Streaming jobs: batch boundaries, replays, state across batches, and batch equivalence."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.plans import jobs, queries as q, streams as st
from orbitlake.session import new_work_dir
from orbitlake.sources import archive
from orbitlake.sources.keyed import KeyedTable
from orbitlake.sources.topic import stream_table, stream_topic_files
from orbitlake.streaming import ingest
from orbitlake.streaming import stateful
from orbitlake.streaming import jobs as sjobs
from tests import brute
from tests.fixtures import T, envelope, fix, records
from tests.helpers import assert_same_rows, folder, rows_of, spark_rows

DRAIN = {"availableNow": True}


def _topic_folder(spark, batches):
    """One Parquet file per batch, written in order so each is its own micro-batch."""
    where = new_work_dir(spark, "topic")
    offset = 0
    for values in batches:
        records(spark, values, first_offset=offset).coalesce(1).write.mode("append").parquet(where)
        offset += len(values)
    return where


def _boundary_batches():
    return [[envelope([fix(T, lon=0, alt=400), fix(T + 10, lon=1, alt=410)])],
            [envelope([fix(T + 20, lon=2, alt=420), fix(T + 30, lon=4, alt=430),
                       fix(T + 50, lon=5, alt=440)])]]


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_ingest_batch_boundaries_and_replay(spark):
    src = _topic_folder(spark, _boundary_batches())
    root = new_work_dir(spark, "ingest")
    targets = ingest.IngestTargets(f"{root}/archive", f"{root}/positions", f"{root}/ck")
    jobs.ensure_serving_tables(spark, targets.positions_path, f"{root}/daily")
    ingest.start_ingest(spark, stream_topic_files(spark, src), targets, trigger=DRAIN)
    rows = archive.scan(spark, targets.archive_root).orderBy("timestamp").collect()
    speeds = [r.speed_km_s for r in rows]
    assert speeds[0] is None and speeds[2] is None
    for got, want in zip([speeds[1], speeds[3], speeds[4]], [11.835078, 23.739968, 5.943719]):
        assert got == pytest.approx(want, abs=1e-6)
    daily = {r.day: r for r in jobs.daily_rollup(archive.scan(spark, targets.archive_root)).collect()}
    assert daily[dt.date(2026, 2, 15)].total_records == 1
    assert daily[dt.date(2026, 2, 16)].avg_speed == pytest.approx(14.841844, abs=1e-6)
    assert KeyedTable(spark, targets.positions_path).read().count() == 3

    # Lose the last commit, as a crash after the writes would, and restart.
    for name in ("1", ".1.crc"):
        path = _local(f"{targets.checkpoint}/commits/{name}")
        if os.path.exists(path):
            os.remove(path)
    ingest.start_ingest(spark, stream_topic_files(spark, src), targets, trigger=DRAIN)
    assert archive.scan(spark, targets.archive_root).count() == 5
    assert KeyedTable(spark, targets.positions_path).read().count() == 3


def test_stateful_speed_crosses_batches(spark):
    src = _topic_folder(spark, _boundary_batches())
    root = new_work_dir(spark, "stateful")
    stateful.track_speeds(stream_topic_files(spark, src), f"{root}/out", f"{root}/ck", DRAIN)
    speeds = [r.speed_km_s for r in spark.read.parquet(f"{root}/out").orderBy("offset", "pos").collect()]
    assert speeds[0] is None
    for got, want in zip(speeds[1:], [11.835078, 11.852531, 23.739968, 5.943719]):
        assert got == pytest.approx(want, abs=1e-6)


def test_late_fix_never_replaces_newer(spark):
    src = _topic_folder(spark, [[envelope([fix(T + 100, lon=3)])], [envelope([fix(T, lon=1)])]])
    root = new_work_dir(spark, "latest")
    sjobs.latest_position_stream(spark, stream_topic_files(spark, src), f"{root}/t", f"{root}/ck", DRAIN)
    rows = sjobs.read_latest_positions(spark, f"{root}/t").collect()
    assert [(r.timestamp, r.satlongitude) for r in rows] == [(T + 100, 3.0)]


@pytest.fixture(scope="module")
def odd():
    where = folder("odd")
    recs = brute.load(where, "feed_messages")
    return where, recs, brute.flatten(recs)


def test_flatten_files_equals_batch(spark, odd):
    where, _, _ = odd
    assert_same_rows(spark_rows(st.stream_flatten_files(spark, where)),
                     spark_rows(q.flatten_positions(spark, where)))


def test_quarantine_equals_batch(spark, odd):
    where, _, _ = odd
    assert_same_rows(spark_rows(st.stream_quarantine(spark, where)),
                     spark_rows(q.malformed_messages(spark, where)))


def test_dedup_equals_batch(spark, odd):
    where, _, _ = odd
    batch = q.message_dedup(spark, where).drop("copies")
    assert_same_rows(spark_rows(st.stream_message_dedup(spark, where)), spark_rows(batch))


def test_publish_equals_batch(spark, odd):
    where, _, _ = odd
    assert_same_rows(spark_rows(st.stream_publish_responses(spark, where)),
                     spark_rows(q.poll_and_publish(spark, where)))


def test_stateful_speed_matches_brute_force(spark, odd):
    where, _, fixes = odd
    expected = [(r["offset"], r["pos"], r["satid"], r["timestamp"], s)
                for r, s in brute.stateful_speeds(fixes)]
    assert_same_rows(spark_rows(st.stream_track_speed_stateful(spark, where)), rows_of(expected))


def test_running_daily_matches_brute_force(spark, odd):
    where, _, fixes = odd
    groups = defaultdict(list)
    for r, s in brute.stateful_speeds(fixes):
        if s is not None:
            day = dt.datetime.fromtimestamp(r["timestamp"], dt.timezone.utc).date()
            groups[(r["satid"], r["satname"], day)].append((s, r["sataltitude"]))
    expected = [(k[0], k[1], k[2], sum(s for s, _ in v) / len(v), max(a for _, a in v),
                 min(a for _, a in v), len(v)) for k, v in groups.items()]
    assert_same_rows(spark_rows(st.stream_daily_stats_running(spark, where)), rows_of(expected))


def test_latest_position_stream_matches_brute_force(spark, odd):
    where, _, fixes = odd
    best = {}
    for r in fixes:
        if r["satid"] is not None and r["timestamp"] is not None:
            k = (r["timestamp"], r["offset"], r["pos"])
            if r["satid"] not in best or k > best[r["satid"]][0]:
                best[r["satid"]] = (k, r)
    expected = [(s, r["satname"], r["timestamp"], r["satlatitude"], r["satlongitude"],
                 r["sataltitude"], r["eclipsed"]) for s, (_, r) in best.items()]
    assert_same_rows(spark_rows(st.stream_latest_position(spark, where)), rows_of(expected))


def test_single_batch_ingest_equals_whole_track(spark, odd):
    where, _, fixes = odd
    got = st.stream_ingest(spark, where)
    assert got.count() == len(fixes)
    whole = [brute.orbital(p, r) for r, p in brute.with_previous(fixes)]
    sped = got.where(F.col("speed_km_s").isNotNull()).count()
    assert sped == sum(1 for v in whole if v is not None)
    serving = st.stream_ingest_serving(spark, where)
    assert serving.select("satid", "timestamp").distinct().count() == serving.count()


def test_watermark_counts_are_closed_hours(spark, odd):
    where, _, fixes = odd
    got = st.stream_hourly_counts_watermark(spark, where).collect()
    counts = defaultdict(int)
    for r in fixes:
        if r["satid"] is not None and r["timestamp"] is not None:
            hour = dt.datetime.fromtimestamp(r["timestamp"] - r["timestamp"] % 3600)
            counts[(r["satid"], hour)] += 1
    found = defaultdict(int)
    for row in got:
        found[(row.satid, row.hour)] += row.fixes
    assert found and all(n == counts[k] for k, n in found.items())


def test_batch_without_fixes_writes_nothing(spark):
    # A made-up error response in its own micro-batch.
    src = _topic_folder(spark, [[envelope([fix(T, lon=0), fix(T + 10, lon=1)])], [b'{"error": "x"}']])
    root = new_work_dir(spark, "ingest")
    targets = ingest.IngestTargets(f"{root}/archive", f"{root}/positions", f"{root}/ck")
    jobs.ensure_serving_tables(spark, targets.positions_path, f"{root}/daily")
    ingest.start_ingest(spark, stream_topic_files(spark, src), targets, trigger=DRAIN)
    assert archive.scan(spark, targets.archive_root).count() == 2
    batches = spark.read.parquet(targets.archive_root).select("ingest_batch").distinct().count()
    assert batches == 1


def test_serving_holds_fixes_with_same_record_predecessor(spark, odd):
    where, _, fixes = odd
    serving = {(r.satid, r.timestamp): r for r in st.stream_ingest_serving(spark, where).collect()}
    expected = 0
    for r, p in brute.with_previous(fixes):
        s = brute.orbital(p, r)
        if (p is not None and p["offset"] == r["offset"] and s is not None and r["satid"] is not None
                and -2 ** 31 <= r["timestamp"] < 2 ** 31 and s == s):
            expected += 1
            got = serving[(r["satid"], r["timestamp"])]
            assert got.speed_km_s == pytest.approx(s, rel=1e-9)
    assert expected > 0
    legacy = spark.read.parquet(f"{where}/served_positions.parquet").collect()
    stream_keys = {(r["satid"], r["timestamp"]) for r in fixes}
    for row in legacy:
        if (row.satid, row.timestamp) not in stream_keys:
            kept = serving[(row.satid, row.timestamp)]
            assert kept.speed_km_s is None and kept.satname == row.satname


def test_future_date_closes_no_hour(spark):
    # Made-up fixes: one is dated ten years ahead, the others follow hour by hour.
    batches = [[envelope([fix(T, lon=0)])], [envelope([fix(T + 315_360_000, lon=1)])]]
    batches += [[envelope([fix(T + h * 3600, lon=2)])] for h in range(1, 6)]
    root = new_work_dir(spark, "hourly")
    records = stream_topic_files(spark, _topic_folder(spark, batches))
    timed = records.withColumn("timestamp", F.expr(f"timestamp_seconds({T} + 3600 * greatest(0, offset - 1))"))
    sjobs.hourly_counts_watermark(timed, f"{root}/out", f"{root}/ck", DRAIN)
    hours = {r.hour for r in spark.read.parquet(f"{root}/out").collect()}
    assert len(hours) >= 4


def test_table_may_be_a_file_or_a_folder(spark):
    where, root = folder("sf0.001"), new_work_dir(spark, "tables")
    for name in ("feed_messages", "api_responses"):
        spark.read.parquet(f"{where}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for query in (st.stream_flatten_files, st.stream_publish_responses):
        assert sorted(map(repr, query(spark, where).collect())) == sorted(map(repr, query(spark, root).collect()))


def test_batches_follow_the_size_of_a_table(spark):
    root = new_work_dir(spark, "sizes")
    for i in range(6):
        one = records(spark, [envelope([fix(T + i, lon=i)])], first_offset=i)
        one.coalesce(1).write.mode("append").parquet(f"{root}/feed_messages.parquet")
    for name, options, batches in (("whole", {}, 1), ("small", {"batch_bytes": 1}, 6)):
        topic = stream_table(spark, root, "feed_messages", schemas.TOPIC_RECORD, **options)
        sjobs.flatten_to_files(topic, f"{root}/{name}", f"{root}/{name}-ck", DRAIN)
        commits = os.listdir(_local(f"{root}/{name}-ck/commits"))
        assert len([c for c in commits if c.isdigit()]) == batches
        assert spark.read.parquet(f"{root}/{name}").count() == 6
