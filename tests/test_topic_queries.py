"""Topic queries against brute-force Python versions, on clean and odd tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import envelopes
from orbitlake.plans import queries as q
from tests import brute
from tests.fixtures import records
from tests.helpers import assert_same_rows, folder, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def topic(request):
    where = folder(request.param)
    records = brute.load(where, "feed_messages")
    return where, records, brute.flatten(records)


def _key(r):
    return (r["offset"], r["pos"])


def test_flatten_positions(spark, topic):
    where, _, fixes = topic
    expected = [tuple(r[c] for c in ("offset", "pos", "satname", "satid", "satlatitude",
                                     "satlongitude", "sataltitude", "timestamp", "eclipsed"))
                for r in fixes]
    assert_same_rows(spark_rows(q.flatten_positions(spark, where)), _norm(expected))


def _norm(rows):
    from tests.helpers import rows_of
    return rows_of(rows)


def test_parse_envelopes(spark, topic):
    where, records, _ = topic
    expected = []
    for rec in records:
        doc = brute.parse(rec["value"])
        name, satid, tc = brute.header(doc)
        p = doc.get("positions") if doc else None
        n = len(p) if isinstance(p, list) else None
        expected.append((rec["offset"], rec["timestamp"], doc is not None, name, satid, tc, n))
    assert_same_rows(spark_rows(q.parse_envelopes(spark, where)), _norm(expected))


def test_malformed_messages(spark, topic):
    where, records, _ = topic
    expected = [(r["offset"], brute.defect(r["value"]),
                 r["value"].decode("utf-8", "replace") if r["value"] is not None else None)
                for r in records if brute.defect(r["value"]) is not None]
    assert_same_rows(spark_rows(q.malformed_messages(spark, where)), _norm(expected))


def test_previous_fix(spark, topic):
    where, _, fixes = topic
    expected = [(r["offset"], r["pos"], r["satid"], r["timestamp"],
                 p and p["satlatitude"], p and p["satlongitude"], p and p["timestamp"])
                for r, p in brute.with_previous(fixes)]
    assert_same_rows(spark_rows(q.previous_fix(spark, where)), _norm(expected))


def test_orbital_speed_track(spark, topic):
    where, _, fixes = topic
    expected = [(r["offset"], r["pos"], r["satid"], r["timestamp"], brute.orbital(p, r))
                for r, p in brute.with_previous(fixes)]
    assert_same_rows(spark_rows(q.orbital_speed_track(spark, where)), _norm(expected), rel=1e-9)


def test_orbital_speed_per_batch(spark, topic):
    where, _, fixes = topic

    def batch(r):
        t = r["broker_time"]
        micros = int(t.timestamp()) * 1_000_000 + t.microsecond
        return (r["satid"], micros // 30_000_000)

    expected = [(r["offset"], r["pos"], batch(r)[1], r["satid"], r["timestamp"], brute.orbital(p, r))
                for r, p in brute.with_previous(fixes, track=batch)]
    assert_same_rows(spark_rows(q.orbital_speed_per_batch(spark, where)), _norm(expected))


def test_ground_speed_track(spark, topic):
    where, _, fixes = topic
    expected = []
    for r, p in brute.with_previous(fixes):
        g = p and brute.ground_km(p["satlatitude"], p["satlongitude"], r["satlatitude"],
                                  r["satlongitude"])
        e = None if p is None or p["timestamp"] is None or r["timestamp"] is None \
            else r["timestamp"] - p["timestamp"]
        speed = None if g is None or e is None else (g / e if e > 0 else 0.0)
        expected.append((r["offset"], r["pos"], r["satid"], g, e, speed))
    assert_same_rows(spark_rows(q.ground_speed_track(spark, where)), _norm(expected))


def test_latest_position(spark, topic):
    where, _, fixes = topic
    speeds = {_key(r): brute.orbital(p, r) for r, p in brute.with_previous(fixes)}
    best = {}
    for r in fixes:
        if r["satid"] is None or r["timestamp"] is None:
            continue
        k = (r["timestamp"], r["offset"], r["pos"])
        if r["satid"] not in best or k > best[r["satid"]][0]:
            best[r["satid"]] = (k, r)
    expected = [(s, r["satname"], r["timestamp"], r["satlatitude"], r["satlongitude"],
                 r["sataltitude"], r["eclipsed"], speeds[_key(r)]) for s, (_, r) in best.items()]
    assert_same_rows(spark_rows(q.latest_position(spark, where)), _norm(expected))


def test_out_of_order_arrivals(spark, topic):
    where, _, fixes = topic
    known = [r for r in fixes if r["satid"] is not None and r["timestamp"] is not None]
    by_sat = defaultdict(list)
    for r in known:
        by_sat[r["satid"]].append(r)
    expected = []
    for rows in by_sat.values():
        for r in rows:
            earlier = [x["timestamp"] for x in rows if x["offset"] < r["offset"]]
            if earlier and r["timestamp"] < max(earlier):
                expected.append((r["offset"], r["pos"], r["satid"], r["timestamp"], max(earlier),
                                 max(earlier) - r["timestamp"]))
    assert_same_rows(spark_rows(q.out_of_order_arrivals(spark, where)), _norm(expected))


def test_daily_stats_whole_track(spark, topic):
    where, _, fixes = topic
    groups = defaultdict(list)
    for r, p in brute.with_previous(fixes):
        s = brute.orbital(p, r)
        if s is not None:
            day = dt.datetime.fromtimestamp(r["timestamp"], dt.timezone.utc).date()
            groups[(r["satid"], r["satname"], day)].append((s, r["sataltitude"]))
    expected = [(k[0], k[1], k[2], sum(s for s, _ in v) / len(v),
                 max(a for _, a in v), min(a for _, a in v), len(v)) for k, v in groups.items()]
    assert_same_rows(spark_rows(q.daily_stats_whole_track(spark, where)), _norm(expected))


def test_envelope_report(spark, topic):
    where, records, _ = topic
    expected = []
    for rec in records:
        doc = brute.parse(rec["value"])
        p = brute.positions(doc)
        if not p or len(p) < 2 or p[0] is None or p[1] is None:
            continue
        name, satid, tc = brute.header(doc)
        a, b = p[0], p[1]
        d = brute.ground_km(*(brute._double(x.get(f)) for x, f in
                              ((a, "satlatitude"), (a, "satlongitude"), (b, "satlatitude"),
                               (b, "satlongitude"))))
        t0, t1 = brute._epoch(a.get("timestamp")), brute._epoch(b.get("timestamp"))
        e = None if t0 is None or t1 is None else t1 - t0
        speed = None if e is None else (None if d is None and e > 0 else (d / e if e > 0 else 0.0))
        expected.append((rec["offset"], satid, name, d, e, speed, None if tc is None else 1000 - tc))
    assert_same_rows(spark_rows(q.envelope_report(spark, where)), _norm(expected))


def test_credits_by_day(spark, topic):
    where, records, _ = topic
    days = defaultdict(list)
    for rec in records:
        _, _, tc = brute.header(brute.parse(rec["value"]))
        if tc is not None:
            days[rec["timestamp"].astimezone(dt.timezone.utc).date()].append(tc)
    expected = [(d, len(v), max(v), 1000 - max(v), sum(1 for x in v if x >= 1000))
                for d, v in days.items()]
    assert_same_rows(spark_rows(q.credits_by_day(spark, where)), _norm(expected))


def test_message_dedup(spark, topic):
    where, records, _ = topic
    first, copies = {}, defaultdict(int)
    for rec in records:
        v = rec["value"]
        copies[v] += 1
        if v not in first or rec["offset"] < first[v]["offset"]:
            first[v] = rec
    expected = [(r["offset"], r["timestamp"], copies[v], v) for v, r in first.items()]
    assert_same_rows(spark_rows(q.message_dedup(spark, where)), _norm(expected))


def test_fix_validation(spark, topic):
    where, _, fixes = topic

    def reason(r):
        lat, lon, alt = r["satlatitude"], r["satlongitude"], r["sataltitude"]
        if r["satid"] is None:
            return "null_satid"
        if r["timestamp"] is None:
            return "null_timestamp"
        if None in (lat, lon, alt):
            return "null_coordinate"
        if any(math.isnan(x) for x in (lat, lon, alt)):
            return "nan_coordinate"
        if not -90 <= lat <= 90:
            return "latitude_range"
        if not -180 <= lon <= 180:
            return "longitude_range"
        return None

    expected = [(r["offset"], r["pos"], reason(r) is None, reason(r)) for r in fixes]
    assert_same_rows(spark_rows(q.fix_validation(spark, where)), _norm(expected))


def test_usable_payloads_and_publish(spark, topic):
    where, _, _ = topic
    responses = brute.load(where, "api_responses")
    usable = []
    for r in responses:
        doc = brute.parse(r["body"]) if r["status"] == 200 else None
        if doc:
            usable.append((r["request_id"], r["requested_at"], r["satid"], "positions" in doc, r["body"]))
    assert_same_rows(spark_rows(q.usable_payloads(spark, where)), _norm(usable))
    published = q.poll_and_publish(spark, where).collect()
    assert sorted(p.request_id for p in published) == sorted(u[0] for u in usable)
    for p in published:
        assert p.key is None


def test_ingest_latency(spark, topic):
    where, records, fixes = topic
    newest = {}
    for r in fixes:
        if r["timestamp"] is not None:
            newest[r["offset"]] = max(newest.get(r["offset"], r["timestamp"]), r["timestamp"])
    by_hour = defaultdict(list)
    for rec in records:
        if rec["offset"] in newest:
            t = rec["timestamp"].astimezone(dt.timezone.utc)
            delay = t.timestamp() - newest[rec["offset"]]
            by_hour[t.replace(minute=0, second=0, microsecond=0)].append(delay)

    def rank(v, qq):
        v = sorted(v)
        return v[max(1, math.ceil(qq * len(v))) - 1]

    expected = [(h, len(v), rank(v, 0.5), rank(v, 0.99), max(v), sum(1 for x in v if x > 3600))
                for h, v in by_hour.items()]
    assert_same_rows(spark_rows(q.ingest_latency(spark, where)), _norm(expected), rel=1e-9)


def _look(obs, sat):
    la, lo = math.radians(obs[0]), math.radians(obs[1])

    def vec(lat, lon, alt):
        a, b, r = math.radians(lat), math.radians(lon), 6371.0 + alt
        return (r * math.cos(a) * math.cos(b), r * math.cos(a) * math.sin(b), r * math.sin(a))

    o, s = vec(*obs), vec(*sat)
    d = [s[i] - o[i] for i in range(3)]
    east = -math.sin(lo) * d[0] + math.cos(lo) * d[1]
    north = -math.sin(la) * math.cos(lo) * d[0] - math.sin(la) * math.sin(lo) * d[1] + math.cos(la) * d[2]
    up = math.cos(la) * math.cos(lo) * d[0] + math.cos(la) * math.sin(lo) * d[1] + math.sin(la) * d[2]
    return math.degrees(math.atan2(east, north)) % 360, math.degrees(math.asin(up / math.sqrt(sum(x * x for x in d))))


def test_look_angle_audit(spark, topic):
    where, _, _ = topic
    got = {(r.request_id, r.pos): r for r in q.look_angle_audit(spark, where).collect()}
    checked = 0
    for row in brute.load(where, "api_responses"):
        doc = brute.parse(row["body"]) if row["status"] == 200 else None
        for i, e in enumerate(brute.positions(doc) or []):
            if e is None:
                continue
            lat, lon, alt = (brute._double(e.get(k)) for k in ("satlatitude", "satlongitude", "sataltitude"))
            if None in (lat, lon, alt) or any(math.isnan(x) for x in (lat, lon, alt)):
                continue
            az, el = _look((row["observer_lat"], row["observer_lon"], row["observer_alt"]), (lat, lon, alt))
            r = got[(row["request_id"], i)]
            assert r.elevation_deg == pytest.approx(el, abs=1e-9)
            assert min(abs(r.azimuth_deg - az), 360 - abs(r.azimuth_deg - az)) < 1e-6
            checked += 1
    assert checked > 0


# Records made up for the test: each breaks one rule of the envelope format.
ODD_VALUES = [
    b'{"info": {"satname": 5, "satid": 1, "transactionscount": 2}, "positions": []}',
    b'{"info": {"satname": {"a": "b"}, "satid": "1"}, "positions": [{"satlatitude": 1, "timestamp": 9}]}',
    b'{"info": {"satname": "NaN", "satid": 1}, "positions": [{"satlatitude": "NaN", "satlongitude": NaN,'
    b' "sataltitude": "5", "timestamp": 9, "eclipsed": "true"}]}',
    b'{"info": {"satname": "A", "satid": 1}, "positions": [1, {"satlatitude": 1.5, "satlongitude": 2,'
    b' "sataltitude": NaN, "timestamp": 9}, null, "x", [2]]}',
    b'{"info": {"satname": "A", "satid": 1}, "positions": {"satlatitude": 1}}',
    b'{"info": {"satname": "A", "satid": 1}, "positions": []} trailing',
    b'{"positions": []}], "x": [2', b'{"positions": []}], "end": true}', b'{"positions": []}], "element": [{"positions": []}',
    b'{"positions": []}, {"positions": []}', b'{"positions": []}}', b"{'positions': []}", b"[{}]", b"{}", b"5", b"",
    None,
]


def test_envelopes_that_break_the_format(spark):
    made = [{"offset": i, "value": v, "timestamp": None} for i, v in enumerate(ODD_VALUES)]
    recs = records(spark, ODD_VALUES)
    docs = [brute.parse(v) for v in ODD_VALUES]
    heads = [(i, d is not None, *brute.header(d)) for i, d in enumerate(docs)]
    found = envelopes.parse_envelopes(recs).orderBy("offset").drop("broker_time", "n_positions")
    assert [tuple(r) for r in found.collect()] == heads
    flat = [tuple(r[c] for c in schemas.FLAT_FIX_COLUMNS) for r in brute.flatten(made)]
    assert_same_rows(spark_rows(envelopes.flatten_positions(recs)), _norm(flat))
    reasons = {i: brute.defect(v) for i, v in enumerate(ODD_VALUES)}
    assert {r["offset"]: r["reason"] for r in envelopes.malformed_messages(recs).collect()} == reasons

    first = envelopes.with_parsed(recs).where("_env is not null").select("offset", "_env")
    again = envelopes.encode_envelopes(recs).withColumnRenamed("value_out", "value")
    assert_same_rows(spark_rows(envelopes.with_parsed(again).select("offset", F.to_json("_env"))),
                     spark_rows(first.select("offset", F.to_json("_env"))))


def test_text_is_no_number_however_it_is_written(spark):
    # Made up for the test: a latitude as text that a lenient reader would take for a number.
    texts = ['"NaN"', '"INF"', '"-INF"', '"+Infinity"', '"-Infinity"', '"\\u004eaN"', '"1.5"', '"n/a"']
    made = [f'{{"positions": [{{"satlatitude" : {t}, "satlongitude": 2.5, "timestamp": 9}}]}}'.encode() for t in texts]
    got = envelopes.flatten_positions(records(spark, made)).select("satlatitude", "satlongitude", "timestamp")
    assert [tuple(r) for r in got.collect()] == [(None, 2.5, 9)] * len(texts)


def test_only_top_level_keys_count(spark):
    bodies = ['{"meta": {"positions": [1]}, "x": NaN}', '{"positions": null}', "{}", '{"a": 1} trailing', None]
    rows = [(i, dt.datetime(2026, 2, 1), 7, 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "request_id long, requested_at timestamp, satid int, status int, body string")
    found = envelopes.usable_payloads(responses).select("request_id", "has_positions").collect()
    assert sorted(map(tuple, found)) == [(0, False), (1, True)]


def test_response_fixes(spark, topic):
    where, _, _ = topic
    made = [{"offset": r["request_id"], "value": r["body"], "timestamp": r["requested_at"]}
            for r in brute.load(where, "api_responses") if r["status"] == 200]
    expected = [(r["offset"], r["pos"], r["broker_time"], *(r[c] for c in schemas.FLAT_FIX_COLUMNS[2:]))
                for r in brute.flatten(made)]
    assert_same_rows(spark_rows(q.response_fixes(spark, where)), _norm(expected))
