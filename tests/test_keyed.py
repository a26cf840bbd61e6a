"""Keyed serving tables: upsert, NULL keys, additive migration, reruns."""

import pytest
from pyspark.sql import types as T

from orbitlake.plans import jobs
from orbitlake.session import new_work_dir
from orbitlake.sources import archive, keyed
from orbitlake.sources.keyed import KeyedTable
from orbitlake.streaming.runs import run_name
from tests.fixtures import archive_rows

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def test_upsert_last_write_wins(spark):
    table = KeyedTable(spark, new_work_dir(spark, "kt"))
    assert table.create_if_absent(SCHEMA, ["k"])
    assert not table.create_if_absent(SCHEMA, ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b"), (None, "x")], SCHEMA), version=1)
    table.upsert(spark.createDataFrame([(1, "c")], SCHEMA), version=2)
    table.upsert(spark.createDataFrame([(1, "c")], SCHEMA), version=2)
    assert sorted(table.read().collect()) == [(1, "c"), (2, "b")]


def test_add_missing_columns(spark):
    table = KeyedTable(spark, new_work_dir(spark, "kt"))
    table.create_if_absent(SCHEMA, ["k"])
    table.upsert(spark.createDataFrame([(1, "a")], SCHEMA), version=1)
    wider = T.StructType(SCHEMA.fields + [T.StructField("w", T.DoubleType())])
    assert table.add_missing_columns(wider) == ["w"]
    assert table.add_missing_columns(wider) == []
    assert table.read().collect() == [(1, "a", None)]


def test_serving_migration_twice(spark):
    root = new_work_dir(spark, "serving")
    legacy = spark.createDataFrame([(7, 100, "S")], "satid int, timestamp int, satname string")
    jobs.adopt_legacy_positions(spark, legacy, f"{root}/positions")
    for _ in range(2):
        jobs.ensure_serving_tables(spark, f"{root}/positions", f"{root}/daily")
    rows = KeyedTable(spark, f"{root}/positions").read().collect()
    assert len(rows) == 1 and rows[0].speed_km_s is None and rows[0].satname == "S"


def test_compaction_keeps_current_rows(spark):
    table = KeyedTable(spark, new_work_dir(spark, "kt"))
    table.create_if_absent(SCHEMA, ["k"])
    for version, rows in enumerate([[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")]], start=1):
        table.upsert(spark.createDataFrame(rows, SCHEMA), version=version)
    compact = table.compact_into(new_work_dir(spark, "kt-compact"))
    assert sorted(compact.read().collect()) == sorted(table.read().collect())
    assert compact.versions().select("write_version").distinct().count() == 1


def test_last_write_wins_between_stream_and_batch(spark):
    table = KeyedTable(spark, new_work_dir(spark, "keyed"))
    schema = "k int, v string"
    table.create_if_absent(spark.createDataFrame([], schema).schema, ["k"])
    write = lambda v, **how: table.upsert(spark.createDataFrame([(1, v)], schema), **how)
    for value, how in (("stream", {"write_id": "run-0"}), ("batch", {}), ("stream again", {"write_id": "run-1"})):
        write(value, **how)
        assert [r.v for r in table.read().collect()] == [value]
    assert write("replayed", write_id="run-0") is None
    assert [r.v for r in table.read().collect()] == ["stream again"]


def test_runs_started_together_have_names_of_their_own(spark):
    a, b = new_work_dir(spark, "ck"), new_work_dir(spark, "ck")
    assert run_name(spark, a) == run_name(spark, a) != run_name(spark, b)


def test_half_written_batch_is_written_again(spark):
    rows, root = archive_rows(spark, [("A", 1, 1.0, 2.0, 400.0, 1767225600 + i, False, 7.6) for i in range(5)]), new_work_dir(spark, "archive")
    # Half a batch without its marker, as an interrupted copy leaves it.
    rows.limit(2).write.partitionBy("year", "month", "day", "hour").parquet(f"{root}/ingest_batch=run-0")
    for _ in range(2):
        archive.write_batch(rows, root, "run-0")
        assert archive.scan(spark, root).count() == 5


def test_many_batches_leave_few_versions_to_read(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_VERSIONS", 4)
    table = KeyedTable(spark, new_work_dir(spark, "kt"))
    table.create_if_absent(SCHEMA, ["k"])
    spark.sql("CREATE NAMESPACE IF NOT EXISTS merged")
    table.list_as("merged.kt")
    for batch in range(11):
        table.upsert(spark.createDataFrame([(batch % 3, str(batch)), (100 + batch, "x")], SCHEMA), write_id=f"run-{batch}")
        assert table.versions().select("write_version").distinct().count() < 4
        current = sorted(table.read().collect())
        assert len(current) == min(batch + 1, 3) + batch + 1 and (batch % 3, str(batch)) in current
        assert sorted(spark.table("merged.kt").collect()) == current
    assert table.upsert(spark.createDataFrame([(0, "replayed")], SCHEMA), write_id="run-3") is None


def test_a_merge_that_stopped_before_its_pointer_is_made_again(spark, monkeypatch):
    table = KeyedTable(spark, new_work_dir(spark, "kt"))
    table.create_if_absent(SCHEMA, ["k"])
    table.upsert(spark.createDataFrame([(1, "a")], SCHEMA), version=5)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(keyed.fs, "write_text", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        table.merge_versions()
    table.upsert(spark.createDataFrame([(2, "b")], SCHEMA), version=4)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    table.merge_versions()
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_serving_tables_are_listed_in_their_namespace(spark):
    root = new_work_dir(spark, "serving")
    legacy = spark.createDataFrame([(7, 100, "S")], "satid int, timestamp int, satname string")
    jobs.adopt_legacy_positions(spark, legacy, f"{root}/positions")
    jobs.ensure_serving_tables(spark, f"{root}/positions", f"{root}/daily")
    listed = {r.tableName for r in spark.sql("SHOW TABLES IN satellite").collect()}
    assert {"positions", "daily_stats"} <= listed
    shown = spark.table("satellite.positions")
    assert shown.columns == KeyedTable(spark, f"{root}/positions").read().columns
    assert [(r.satid, r.satname, r.speed_km_s) for r in shown.collect()] == [(7, "S", None)]
    assert spark.table("satellite.daily_stats").isEmpty()
