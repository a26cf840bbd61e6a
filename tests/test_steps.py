"""Single steps of the jobs, each against values worked out without the library's operators."""

import math

import pytest

from orbitlake import schemas
from orbitlake.plans import inventory as inv
from orbitlake.plans import queries as q
from tests import brute
from tests.helpers import assert_same_rows, duck, duck_rows, folder, rows_of, spark_rows

ODD = folder("odd")


@pytest.fixture(scope="module")
def pairs():
    return brute.with_previous(brute.flatten(brute.load(ODD, "feed_messages")))


def same_as_table(got, table):
    want = table.select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_stream_delivers_every_record(spark):
    same_as_table(inv.stream_source(spark, ODD), spark.read.parquet(f"{ODD}/feed_messages.parquet"))


def test_archive_scan_returns_every_row(spark):
    same_as_table(inv.archive_scan(spark, ODD).select(*schemas.ARCHIVE_COLUMNS), q._archive(spark, ODD))


def test_written_archive_holds_every_fix_with_its_speed(spark, pairs):
    expected = [(r["satid"], r["timestamp"], r["satlatitude"], brute.orbital(p, r)) for r, p in pairs]
    got = inv.archive_write(spark, ODD).select("satid", "timestamp", "satlatitude", "speed_km_s")
    fits = [r for r in expected if r[1] is None or brute.INT_MIN <= r[1] <= brute.INT_MAX]
    assert_same_rows(spark_rows(got.where("timestamp is null or timestamp between -2147483648 and 2147483647")),
                     rows_of(fits))


def test_sped_and_served_rows(spark, pairs):
    sped = [(r["satid"], r["timestamp"], brute.orbital(p, r)) for r, p in pairs if brute.orbital(p, r) is not None]
    assert_same_rows(spark_rows(inv.speed_not_null(spark, ODD).select("satid", "timestamp", "speed_km_s")), rows_of(sped))
    served = [r for r in sped if r[0] is not None and r[1] <= brute.INT_MAX]
    got = inv.serving_projection(spark, ODD)
    assert got.columns == [f.name for f in schemas.POSITIONS.fields]
    assert_same_rows(spark_rows(got.select("satid", "timestamp", "speed_km_s")), rows_of(served))


def test_positions_upsert_keeps_other_keys_and_takes_new_speeds(spark, pairs):
    live = {(r["satid"], r["timestamp"]): set() for r in brute.load(ODD, "served_positions")
            if r["satid"] is not None and r["timestamp"] is not None}
    new = {}
    for r, p in pairs:
        speed = brute.orbital(p, r)
        if speed is not None and r["satid"] is not None and r["timestamp"] <= brute.INT_MAX:
            new.setdefault((r["satid"], r["timestamp"]), []).append(speed)
    got = {(r.satid, r.timestamp): r.speed_km_s for r in inv.positions_upsert(spark, ODD).collect()}
    assert got.keys() == live.keys() | new.keys()
    for key, speed in got.items():
        wanted = new.get(key, [None])
        assert any(a is speed or (a is not None and (math.isclose(a, speed, rel_tol=1e-9) or a != a and speed != speed))
                   for a in wanted)


@pytest.mark.parametrize("step, columns", [
    (inv.daily_avg_speed, "satid, satname, day, avg_speed"),
    (inv.daily_altitude_range, "satid, satname, day, max_altitude, min_altitude"),
    (inv.daily_record_count, "satid, satname, day, total_records"),
    (inv.stats_row_count, "count(*)")])
def test_daily_steps(spark, step, columns):
    _, expected = duck_rows(duck(ODD), f"SELECT {columns} FROM ({q.reference_sql('daily_rollup').rstrip().rstrip(';')})")
    assert_same_rows(spark_rows(step(spark, ODD)), expected)


def test_decoded_text_and_credits(spark):
    records = brute.load(ODD, "feed_messages")
    text = [(r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in records]
    assert_same_rows(spark_rows(inv.decode_value(spark, ODD)), rows_of(text))
    left = []
    for r in records:
        if (doc := brute.parse(r["value"])) is not None:
            _, satid, count = brute.header(doc)
            left.append((r["offset"], satid, None if count is None else 1000 - count))
    assert_same_rows(spark_rows(inv.remaining_credits(spark, ODD)), rows_of(left))


def test_radius_arc_and_time_step(spark, pairs):
    radius = [(r["satid"], r["timestamp"], r["sataltitude"], None if r["sataltitude"] is None else 6371.0 + r["sataltitude"])
              for r in brute.load(ODD, "fix_archive")]
    assert_same_rows(spark_rows(inv.orbit_radius(spark, ODD)), rows_of(radius))
    arcs, steps = [], []
    for r, p in pairs:
        ground = p and brute.ground_km(p["satlatitude"], p["satlongitude"], r["satlatitude"], r["satlongitude"])
        known = ground is not None and r["sataltitude"] is not None
        arcs.append((r["offset"], r["pos"], r["satid"], ground * (6371.0 + r["sataltitude"]) / 6371.0 if known else None))
        timed = p is not None and p["timestamp"] is not None and r["timestamp"] is not None
        steps.append((r["offset"], r["pos"], r["satid"], r["timestamp"] - p["timestamp"] if timed else None))
    assert_same_rows(spark_rows(inv.arc_distance(spark, ODD)), rows_of(arcs))
    assert_same_rows(spark_rows(inv.time_delta(spark, ODD)), rows_of(steps))


def test_response_fixes(spark):
    calls = [r for r in brute.load(ODD, "api_responses") if r["status"] == 200]
    expected = []
    for call in calls:
        for f in brute.flatten([{"offset": call["request_id"], "value": call["body"], "timestamp": call["requested_at"]}]):
            expected.append(tuple(f[c] for c in ("offset", "pos", "broker_time", "satname", "satid", "satlatitude",
                                                 "satlongitude", "sataltitude", "timestamp", "eclipsed")))
    assert_same_rows(spark_rows(q.response_fixes(spark, ODD)), rows_of(expected))


def test_unified_history(spark):
    best, stores = {}, {}
    sources = [("archive", brute.load(ODD, "fix_archive")), ("serving", brute.load(ODD, "served_positions")),
               ("topic", brute.flatten(brute.load(ODD, "feed_messages")))]
    for rank, (name, rows) in enumerate(sources):
        for r in rows:
            place = (r["satlatitude"], r["satlongitude"], r["sataltitude"])
            if r["satid"] is None or r["timestamp"] is None or any(v is None or v != v for v in place):
                continue
            key = (r["satid"], r["timestamp"])
            stores.setdefault(key, set()).add(name)
            text = r["satname"]
            order = (rank, *place, text is None, [-b for b in (text or "").encode()] + [1])
            if key not in best or order < best[key][0]:
                best[key] = (order, dict(r, source=name))
    expected, prev = [], None
    for key in sorted(best):
        r = best[key][1]
        before = prev if prev is not None and prev["satid"] == r["satid"] else None
        expected.append((*key, r["satname"], r["satlatitude"], r["satlongitude"], r["sataltitude"], r["source"],
                         len(stores[key]), brute.orbital(before, r)))
        prev = r
    assert_same_rows(spark_rows(q.unified_track_history(spark, ODD)), rows_of(expected))
