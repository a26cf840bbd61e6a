"""Whole-track archive speeds against a brute force that allows every valid tie order."""

from collections import Counter, defaultdict

import pytest

from orbitlake.plans import queries as q
from tests import brute
from tests.helpers import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_track_speed(spark, scale):
    where = folder(scale)
    rows = brute.load(where, "fix_archive")
    tracks = defaultdict(lambda: defaultdict(list))
    for r in rows:
        tracks[r["satid"]][r["timestamp"]].append(r)
    allowed = Counter()
    for groups in tracks.values():
        times = sorted(groups, key=lambda t: (t is not None, t or 0))
        previous = None
        for t in times:
            group = groups[t]
            for i, r in enumerate(group):
                key = (r["satid"], r["timestamp"], r["satlatitude"], r["satlongitude"], r["sataltitude"])
                options = {None}
                if previous is not None:
                    for p in previous:
                        s = brute.orbital(p, r)
                        options.add(None if s is None else round(s, 6))
                if len(group) == 1 and previous is not None and len(previous) == 1:
                    s = brute.orbital(previous[0], r)
                    options = {None if s is None else round(s, 6)}
                allowed[key] = allowed[key] | frozenset(options) if key in allowed else frozenset(options)
            previous = group
    got = q.archive_track_speed(spark, where).collect()
    assert len(got) == len(rows)
    for g in got:
        key = (g.satid, g.timestamp, g.satlatitude, g.satlongitude, g.sataltitude)
        value = None if g.speed_km_s is None else round(g.speed_km_s, 6)
        if value is not None and value != value:
            continue
        assert value in allowed[key], (key, value, allowed[key])
