"""Increments of a topic whose offsets repeat between its partitions."""

import pytest
from pyspark.sql import functions as F

from orbitlake.session import new_work_dir
from orbitlake.sources import archive, fs
from orbitlake.streaming import partitions
from tests.fixtures import T, envelope, fix, records


def topic(spark, *parts):
    """One partition for each list of values."""
    out = None
    for number, values in enumerate(parts):
        part = records(spark, values).withColumn("partition", F.lit(number))
        out = part if out is None else out.unionByName(part)
    return out


def names(frame):
    return sorted((r.partition, r.offset, r.pos) for r in frame.collect())


def test_each_partition_goes_on_where_it_stopped(spark):
    root = new_work_dir(spark, "partitions")
    a, b, c = ([envelope([fix(T + 10 * i + p, lon=i)]) for i in range(4)] for p in range(3))
    assert partitions.ingest_new(topic(spark, a[:1], b[:3]), root) == 1
    assert partitions.progress(spark, root) == (1, {0: (0, 1), 1: (0, 3)})
    assert partitions.ingest_new(topic(spark, a, b[:3], c[:2]), root) == 2
    assert partitions.progress(spark, root) == (2, {0: (1, 4), 1: (3, 3), 2: (0, 2)})
    assert partitions.ingest_new(topic(spark, a, b[:3], c[:2]), root) == 2
    found = names(archive.stored(spark, root)[0])
    assert found == [(p, o, 0) for p, n in ((0, 4), (1, 3), (2, 2)) for o in range(n)]


def test_a_broken_run_takes_the_same_records_again(spark, monkeypatch):
    root = new_work_dir(spark, "partitions")
    values = [envelope([fix(T + i)]) for i in range(5)]

    def broken(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(archive, "write_hours", broken)
        partitions.ingest_new(topic(spark, values[:2], values[:1]), root)
    more = topic(spark, values, values)
    assert partitions.ingest_new(more, root) == 1
    assert names(archive.stored(spark, root)[0]) == [(0, 0, 0), (0, 1, 0), (1, 0, 0)]
    assert partitions.ingest_new(more, root) == 2
    assert len(names(archive.stored(spark, root)[0])) == 10
    assert fs.exists(spark, f"{root}/{archive.WRITTEN}/2")


def test_speeds_cross_partitions_and_runs(spark):
    """A late record from another partition comes between two archived fixes."""
    root = new_work_dir(spark, "partitions")
    first = [envelope([fix(T, lon=0.0), fix(T + 20, lon=2.0)])]
    partitions.ingest_new(topic(spark, first), f"{root}/fixes")
    partitions.ingest_new(topic(spark, first, [envelope([fix(T + 10, lon=0.5), fix(T + 20, lon=2.0)])]), f"{root}/fixes")
    partitions.publish_speeds(spark, f"{root}/fixes", f"{root}/archive")
    rows = partitions.partitioned_archive(spark, f"{root}/archive").orderBy("timestamp", "partition").collect()
    arc = 6771.0 * 3.141592653589793 / 180
    assert [r.speed_km_s and round(r.speed_km_s * 10 / arc, 9) for r in rows] == [None, 0.5, 1.5, None]
