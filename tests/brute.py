"""Brute-force versions of the topic queries in plain Python, used as test oracles.

They parse every record with the standard library's JSON reader and walk
each track row by row, independently of the Spark operators.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799
R = 6371.0


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse(raw):
    if raw is None:
        return None
    text = raw.decode("utf-8", "replace") if isinstance(raw, (bytes, bytearray)) else raw
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _int32(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None


def _double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _epoch(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if MIN_EPOCH <= v <= MAX_EPOCH else None


def header(doc):
    info = doc.get("info") if doc else None
    if not isinstance(info, dict):
        return None, None, None
    name = info.get("satname")
    return (name if isinstance(name, str) else None, _int32(info.get("satid")),
            _int32(info.get("transactionscount")))


def positions(doc):
    p = doc.get("positions") if doc else None
    return p if isinstance(p, list) else None


def flatten(records: list[dict]) -> list[dict]:
    rows = []
    for rec in records:
        doc = parse(rec["value"])
        if doc is None:
            continue
        name, satid, _ = header(doc)
        for i, e in enumerate(positions(doc) or []):
            e = e if isinstance(e, dict) else {}
            rows.append({"offset": rec["offset"], "pos": i, "satname": name, "satid": satid,
                         "satlatitude": _double(e.get("satlatitude")),
                         "satlongitude": _double(e.get("satlongitude")),
                         "sataltitude": _double(e.get("sataltitude")),
                         "timestamp": _epoch(e.get("timestamp")),
                         "eclipsed": e.get("eclipsed") if isinstance(e.get("eclipsed"), bool) else None,
                         "broker_time": rec["timestamp"]})
    return rows


def h_term(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return h if math.isnan(h) else min(max(h, 0.0), 1.0)


def ground_km(lat1, lon1, lat2, lon2):
    h = h_term(lat1, lon1, lat2, lon2)
    return None if h is None else R * 2 * math.asin(math.sqrt(h)) if not math.isnan(h) else math.nan


def orbital(prev, cur):
    if prev is None or prev["timestamp"] is None or cur["timestamp"] is None:
        return None
    dt = cur["timestamp"] - prev["timestamp"]
    if dt <= 0 or cur["sataltitude"] is None:
        return None
    g = ground_km(prev["satlatitude"], prev["satlongitude"], cur["satlatitude"], cur["satlongitude"])
    if g is None:
        return None
    return (R + cur["sataltitude"]) / R * g / dt


def _order(row):
    ts = row["timestamp"]
    return (ts is not None, ts if ts is not None else 0, row["offset"], row["pos"])


def tracks(rows, track=lambda r: r["satid"]):
    groups = defaultdict(list)
    for r in rows:
        groups[track(r)].append(r)
    for key in groups:
        groups[key].sort(key=_order)
    return groups


def with_previous(rows, track=lambda r: r["satid"]):
    out = []
    for group in tracks(rows, track).values():
        prev = None
        for r in group:
            out.append((r, prev))
            prev = r
    return out


def stateful_speeds(rows):
    newest, out = {}, []
    for r in sorted((r for r in rows if r["satid"] is not None), key=lambda r: (r["offset"], r["pos"])):
        if r["timestamp"] is None:
            out.append((r, None))
            continue
        prev = newest.get(r["satid"])
        out.append((r, orbital(prev, r)))
        key = (r["timestamp"], r["offset"], r["pos"])
        if prev is None or key > (prev["timestamp"], prev["offset"], prev["pos"]):
            newest[r["satid"]] = r
    return out


def defect(raw):
    doc = parse(raw)
    if doc is None:
        return "not_json"
    p = doc.get("positions")
    if not isinstance(p, list) or len(p) == 0:
        return "no_positions"
    info = doc.get("info")
    if not isinstance(info, dict):
        return "no_header"
    name, satid, _ = header(doc)
    if name is None or satid is None:
        return "bad_header"
    for e in p:
        if not isinstance(e, dict):
            return "bad_fix"
        for f in ("satlatitude", "satlongitude", "sataltitude"):
            v = _double(e.get(f))
            if v is None or math.isnan(v):
                return "bad_fix"
        if _epoch(e.get("timestamp")) is None:
            return "bad_fix"
    return None
