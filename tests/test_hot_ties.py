"""Many copies of one fix are split over several tasks and still get exact results."""

from orbitlake.operators import envelopes
from orbitlake.operators.ordered import previous_in_order, with_ranges
from orbitlake.operators.tracks import PREVIOUS
from tests import brute
from tests.fixtures import T, envelope, fix, records
from tests.helpers import assert_same_rows, rows_of, spark_rows


def _topic(spark):
    # A made-up retry storm: one message re-sent 400 times among normal traffic.
    storm = envelope([fix(T + 5, lon=0.5), fix(T + 6, lon=0.6)])
    values = [envelope([fix(T, lon=0), fix(T + 1, lon=0.1)])] + [storm] * 400 + \
        [envelope([fix(T + 3, lon=0.3)]), envelope([fix(T + 9, lon=0.9), fix(T + 4000, lon=9)])]
    return records(spark, values)


def test_copies_are_split_evenly(spark):
    fixes = envelopes.flatten_positions(_topic(spark))
    ranged = with_ranges(fixes, ["satid", "timestamp", "offset", "pos"])
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert len(sizes) > 8 and max(sizes) <= 4 * sum(sizes) / len(sizes)


def test_split_groups_give_exact_previous_rows(spark):
    recs = _topic(spark)
    fixes = envelopes.flatten_positions(recs)
    got = previous_in_order(fixes, ["satid"], "timestamp", ["offset", "pos"], PREVIOUS)
    flat = brute.flatten([r.asDict() for r in recs.collect()])
    expected = [(r["offset"], r["pos"], p and p["satlatitude"], p and p["satlongitude"],
                 p and p["timestamp"]) for r, p in brute.with_previous(flat)]
    assert_same_rows(spark_rows(got.select("offset", "pos", *PREVIOUS)), rows_of(expected))
