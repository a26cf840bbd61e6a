"""Properties of the geometry and of the track operators, with generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orbitlake.functions import geo
from orbitlake.operators import envelopes, tracks
from orbitlake.plans import jobs, queries as q
from tests.fixtures import T, envelope, fix, records
from tests.helpers import folder

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)
point = st.tuples(lat, lon)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(point, point, st.floats(min_value=0, max_value=40000)), min_size=1, max_size=30))
def test_distance_laws(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1], alt) for a, b, alt in pairs]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, mb double, alt double")
    out = df.select(
        geo.ground_distance_km("la", "lo", "lb", "mb").alias("ab"),
        geo.ground_distance_km("lb", "mb", "la", "lo").alias("ba"),
        geo.ground_distance_km("la", "lo", "la", "lo").alias("aa"),
        geo.arc_distance_km("la", "lo", "lb", "mb", geo.orbit_radius_km("alt")).alias("arc"),
        "alt").collect()
    for r in out:
        assert math.isclose(r.ab, r.ba, rel_tol=1e-9, abs_tol=1e-9)
        assert r.aa == 0.0
        assert 0.0 <= r.ab <= math.pi * geo.EARTH_RADIUS_KM + 1e-6
        if r.ab > 1e-6:
            assert math.isclose(r.arc / r.ab, (6371.0 + r.alt) / 6371.0, rel_tol=1e-9)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(lat, lon, st.integers(min_value=0, max_value=600)), min_size=2, max_size=25),
       st.randoms())
def test_speed_independent_of_input_order(spark, steps, rnd):
    fixes = [fix(T + i * 7 + s, lat=a, lon=o) for i, (a, o, s) in enumerate(steps)]
    values = [envelope(fixes[i:i + 3]) for i in range(0, len(fixes), 3)]
    recs = records(spark, values)
    first = tracks.orbital_speed_track(envelopes.flatten_positions(recs)).collect()
    shuffled = recs.orderBy(F.rand(rnd.randint(0, 1000))).repartition(3)
    second = tracks.orbital_speed_track(envelopes.flatten_positions(shuffled)).collect()
    assert sorted(first, key=_arrival) == sorted(second, key=_arrival)


def _arrival(row):
    return (row.offset, row.pos)


def test_daily_totals_count_every_sped_row(spark):
    for scale in ("sf0.01", "odd"):
        rows = q._archive(spark, folder(scale))
        total = jobs.daily_rollup(rows).agg(F.sum("total_records")).first()[0]
        assert total == rows.where(F.col("speed_km_s").isNotNull()).count()
