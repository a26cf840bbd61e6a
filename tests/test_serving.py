"""Rebuilding the serving tables, and the choice of their store."""

from collections import defaultdict

import pytest

from orbitlake.plans import jobs, queries as q
from orbitlake.session import new_work_dir
from orbitlake.sources import serving
from tests import brute
from tests.fixtures import T, archive_rows
from tests.helpers import assert_same_rows, duck, duck_rows, folder, rows_of, spark_rows

COLUMNS = ("satid", "timestamp", "satname", "datetime", "satlatitude", "satlongitude", "sataltitude", "eclipsed", "speed_km_s")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_position_is_one_archived_row(spark, size):
    sources = defaultdict(set)
    for r in brute.load(folder(size), "fix_archive"):
        if None not in (r["satid"], r["timestamp"], r["speed_km_s"]):
            sources[r["satid"], r["timestamp"]].add(repr(rows_of([[r[c] for c in COLUMNS if c != "datetime"]])))
    found = q.serving_store_rebuild(spark, folder(size))
    assert found.columns == list(COLUMNS)
    rows = found.drop("datetime").collect()
    assert len(rows) == len(sources)
    assert all(repr(rows_of([r])) in sources[r.satid, r.timestamp] for r in rows)
    assert found.where("unix_seconds(datetime) <> timestamp or datetime is null").isEmpty()


def test_daily_statistics_are_rebuilt_too(spark):
    store = serving.KeyedStore(spark, new_work_dir(spark, "serving"))
    for _ in range(2):
        jobs.rebuild_serving(q._archive(spark, folder("sf0.01")), store)
    _, expected = duck_rows(duck(folder("sf0.01")), q.reference_sql("daily_stats_keyed"))
    assert_same_rows(spark_rows(store.read("daily_stats")), expected)


def test_the_setting_chooses_the_store(spark):
    assert serving.store_from_settings(spark, "/a/b/").root == "/a/b"
    with pytest.raises(ValueError):
        serving.store_from_settings(spark)
    for value, kind in (("cassandra:satellite", serving.CassandraStore), ("keyed:/x", serving.KeyedStore)):
        spark.conf.set(serving.SETTING, value)
        try:
            store = serving.store_from_settings(spark, "/other")
        finally:
            spark.conf.unset(serving.SETTING)
        assert isinstance(store, kind)


def test_cassandra_gets_one_row_per_key_and_its_table(spark, monkeypatch):
    """The connector is not installed, so a Parquet folder stands in for it."""
    target = new_work_dir(spark, "cassandra")
    monkeypatch.setattr(serving.CassandraStore, "FORMAT", "parquet")
    options = serving.CassandraStore.options
    monkeypatch.setattr(serving.CassandraStore, "options", lambda self, t: options(self, t) | {"path": f"{target}/{t}"})
    store = serving.CassandraStore(spark, "satellite")
    assert options(store, "positions") == {"keyspace": "satellite", "table": "positions"}
    rows = [("S", 1, float(i), 0.0, 400.0, T, False, 7.0) for i in range(3)] + [("S", 1, 0.0, 0.0, 400.0, T + 1, False, None)]
    jobs.rebuild_serving(archive_rows(spark, rows), store)
    assert store.read("positions").count() == 1 == store.read("daily_stats").count()
