"""Known values: distances, the sample envelope, ties, malformed records and midnight."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orbitlake.functions import geo
from orbitlake.operators import envelopes, rollups, tracks
from tests.fixtures import T, envelope, fix, records

DISTANCES = [
    ((0, 0), (0, 0), 0.0),
    ((0, 0), (0, 1), 111.194927),
    ((0, 179.5), (0, -179.5), 111.194927),
    ((89, 0), (89, 180), 222.389853),
    ((0, 0), (90, 0), 10007.543398),
    ((0, 0), (0, 180), 20015.086796),
]


def test_ground_distances(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1]), km) for a, b, km in DISTANCES]
    rows.append((None, 0.0, 0.0, 1.0, None))
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, km double")
    got = df.select(geo.ground_distance_km("lat1", "lon1", "lat2", "lon2").alias("d"), "km").collect()
    for r in got:
        if r.km is None:
            assert r.d is None
        else:
            assert r.d == pytest.approx(r.km, abs=1e-6)


def test_distance_laws(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.0, 170.0), (89.9, 0.0, -89.9, 180.0)],
                               "a double, b double, c double, d double")
    r = df.select(geo.ground_distance_km("a", "b", "c", "d").alias("x"),
                  geo.ground_distance_km("c", "d", "a", "b").alias("y")).collect()
    for row in r:
        assert row.x == pytest.approx(row.y)
        assert row.x <= 20015.086796 + 1e-6


def test_nan_and_clamp(spark):
    df = spark.createDataFrame([(float("nan"), 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    r = df.select(geo.ground_distance_km("a", "b", "c", "d").alias("x")).first()
    assert math.isnan(r.x)


def test_sample_envelope(spark):
    # Two fixes of a made-up station track, one second apart.
    sample = envelope([fix(1771186481, 51.75853274, 178.21328368, 419.54),
                       fix(1771186482, 51.76079888, 178.31328837, 419.53)],
                      satname="SPACE STATION", satid=25544, count=0)
    recs = records(spark, [sample])
    sped = tracks.with_orbital_speed(envelopes.flatten_positions(recs)).orderBy("pos").collect()
    assert sped[0].speed_km_s is None
    assert sped[1].speed_km_s == pytest.approx(7.341010, abs=1e-6)
    report = envelopes.envelope_report(recs).first()
    assert report.distance_km == pytest.approx(6.887471, abs=1e-6)
    assert report.ground_speed_km_s == pytest.approx(6.887471, abs=1e-6)
    assert report.remaining_credits == 1000
    archive = tracks.archive_rows(tracks.with_orbital_speed(envelopes.flatten_positions(recs)))
    parts = archive.select("year", "month", "day", "hour").distinct().collect()
    assert [(p.year, p.month, p.day, p.hour) for p in parts] == [(2026, 2, 15, 20)]
    daily = rollups.daily_stats(archive).first()
    assert daily.max_altitude == 419.53 and daily.min_altitude == 419.53
    assert daily.total_records == 1


def test_ties_and_notebook_zero(spark):
    fixes = [fix(T, lon=0), fix(T + 10, lon=1), fix(T + 10, lon=2), fix(T + 20, lon=4)]
    recs = records(spark, [envelope(fixes)])
    got = [r.speed_km_s for r in tracks.orbital_speed_track(envelopes.flatten_positions(recs))
           .orderBy("pos").collect()]
    assert got[0] is None and got[2] is None
    assert got[1] == pytest.approx(11.817624, abs=1e-6)
    assert got[3] == pytest.approx(23.635249, abs=1e-6)
    tied = records(spark, [envelope([fix(T + 10, lon=1), fix(T + 10, lon=2)])])
    assert envelopes.envelope_report(tied).first().ground_speed_km_s == 0.0


def test_midnight_and_whole_track(spark):
    batch0 = envelope([fix(T, lon=0, alt=400), fix(T + 10, lon=1, alt=410)])
    batch1 = envelope([fix(T + 20, lon=2, alt=420), fix(T + 30, lon=4, alt=430),
                       fix(T + 50, lon=5, alt=440)])
    recs = records(spark, [batch0, batch1])
    speeds = [r.speed_km_s for r in tracks.orbital_speed_track(envelopes.flatten_positions(recs))
              .orderBy("offset", "pos").collect()]
    assert speeds[0] is None
    for got, want in zip(speeds[1:], [11.835078, 11.852531, 23.739968, 5.943719]):
        assert got == pytest.approx(want, abs=1e-6)
    daily = {r.day: r for r in rollups.daily_stats(
        tracks.archive_rows(tracks.with_orbital_speed(envelopes.flatten_positions(recs)))).collect()}
    late = daily[dt.date(2026, 2, 16)]
    assert late.avg_speed == pytest.approx(13.845406, abs=1e-6)
    assert (late.max_altitude, late.min_altitude, late.total_records) == (440, 420, 3)


def test_malformed_cases(spark):
    # Deliberately broken records, made up for the test.
    values = [b"not json", b'{"error": "x"}', b'{"info": {"satname": "A", "satid": 1}, "positions": []}',
              b'{"info": {"satname": "A", "satid": 1}, "positions": [null]}',
              b'{"positions": [{"satlatitude": 1, "satlongitude": 2, "sataltitude": 3, "timestamp": 5}]}',
              b'{"info": {"satname": "A", "satid": "7"}, "positions": [{"satlatitude": 1, "satlongitude": 2, "sataltitude": 3, "timestamp": 5}]}',
              b'{"info": {"satname": "A", "satid": 1}, "positions": [{"satlatitude": "n/a", "satlongitude": 2, "sataltitude": 3, "timestamp": 5}, {"satlatitude": 1, "satlongitude": 2, "sataltitude": 3, "timestamp": 6}]}',
              b'{"info": {"satname": "A", "satid": 1}, "positions": [{"satlatitude": NaN, "satlongitude": 2, "sataltitude": 3, "timestamp": 2148340416}]}',
              b'{"info": {"satname": "A", "satid": 1}, "positions": [{"satlatitude": 1, "satlongitude": 2, "sataltitude": 3, "timestamp": 1771186481000000}]}',
              None]
    recs = records(spark, values)
    flat = {(r.offset, r.pos): r for r in envelopes.flatten_positions(recs).collect()}
    assert not any(k[0] in (0, 1, 2, 9) for k in flat)
    assert flat[(3, 0)].satlatitude is None
    assert flat[(4, 0)].satid is None and flat[(4, 0)].satlatitude == 1.0
    assert flat[(5, 0)].satid is None and flat[(5, 0)].satname == "A"
    assert flat[(6, 0)].satlatitude is None and flat[(6, 1)].satlatitude == 1.0
    assert math.isnan(flat[(7, 0)].satlatitude) and flat[(7, 0)].timestamp == 2148340416
    assert flat[(8, 0)].timestamp is None
    reasons = {r.offset: r.reason for r in envelopes.malformed_messages(recs).collect()}
    assert reasons == {0: "not_json", 1: "no_positions", 2: "no_positions", 3: "bad_fix",
                       4: "no_header", 5: "bad_header", 6: "bad_fix", 7: "bad_fix", 8: "bad_fix",
                       9: "not_json"}
    parsed = {r.offset: r for r in envelopes.parse_envelopes(recs).collect()}
    assert parsed[1].parsed and parsed[1].n_positions is None
    assert parsed[2].n_positions == 0 and parsed[3].n_positions == 1
    assert not parsed[0].parsed and not parsed[9].parsed


def test_encode_round_trip(spark):
    values = [envelope([fix(T, lat=1.5), None]), b'{"info": {"satname": "A", "satid": "x"}}',
              b'{"positions": [{"satlatitude": NaN, "timestamp": 5}]}']
    recs = records(spark, values)
    out = envelopes.encode_envelopes(recs)
    again = out.select("offset", envelopes.env.parse_envelope(F.col("value_out").cast("string")).alias("e"))
    first = envelopes.with_parsed(recs).select("offset", "_env")
    a = {r.offset: r.e for r in again.collect()}
    b = {r.offset: r._env for r in first.collect()}
    for k in b:
        x, y = a[k].asDict(recursive=True), b[k].asDict(recursive=True)
        assert repr(x) == repr(y)


def test_archive_speed_gaps(spark):
    from tests.fixtures import archive_rows
    # A made-up track whose second batch lost the speed of its first fix.
    rows = [("S", 1, 0.0, 0.0, 400.0, T + 20, False, None),
            ("S", 1, 0.0, 1.0, 410.0, T + 30, False, 11.8),
            ("S", 1, 0.0, 2.0, 420.0, T + 40, False, None),
            ("S", 1, 0.0, 3.0, 430.0, T + 50, False, 11.9)]
    got = tracks.archive_speed_gaps(archive_rows(spark, rows)).collect()
    assert [(r.fixes, r.stored_speeds, r.track_speeds, r.recoverable) for r in got] == [(4, 2, 3, 1)]


def test_archive_speed_with_copies(spark):
    from collections import Counter

    from tests.fixtures import archive_rows
    # A made-up track whose middle fix was archived three times.
    rows = [("S", 1, 0.0, 0.0, 400.0, T, False, None)] + \
        [("S", 1, 0.0, 1.0, 410.0, T + 10, False, None)] * 3 + \
        [("S", 1, 0.0, 2.0, 420.0, T + 20, False, None)]
    got = Counter(round(r.speed_km_s, 6) if r.speed_km_s is not None else None
                  for r in tracks.archive_track_speed(archive_rows(spark, rows)).collect())
    assert got == Counter({None: 3, 11.835078: 1, 11.852531: 1})


def test_observer_pass_over_the_site(spark):
    import json
    # A made-up response: a satellite crossing the observer's meridian from south to north.
    fixes = [fix(T + i * 30, lat=-30.0 + 2.0 * i, lon=10.0) for i in range(31)]
    body = json.dumps({"info": {"satname": "S", "satid": 5, "transactionscount": 1}, "positions": fixes})
    rows = [(1, None, 5, 0.0, 10.0, 0.0, 900, 200, 10, body)]
    schema = ("request_id long, requested_at timestamp, satid int, observer_lat double, "
              "observer_lon double, observer_alt double, seconds int, status int, elapsed_ms int, body string")
    from orbitlake.operators import lookangles
    passes = lookangles.observer_passes(spark.createDataFrame(rows, schema)).collect()
    assert len(passes) == 1
    p = passes[0]
    assert p.peak_ts == T + 15 * 30 and p.peak_elevation_deg == pytest.approx(90.0, abs=1e-6)
    assert p.rise_ts < p.peak_ts < p.set_ts and p.fixes >= 3
