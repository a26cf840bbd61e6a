"""Vector codes against Lloyd's rounds over one array."""

import math
import random

import numpy as np
import pytest

from orbitlake.llm import vector_codes as vc

VECTORS = "vec_id long, embedding array<float>, label int, row string, part int, entry int, moved int"


def lloyd(rows):
    """Codes, errors and codebooks of rows (id, vector, label) in exact integers."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.array([[math.floor(4096 * v) for v in np.float32(r[1]).tolist()] for r in rows], dtype=object).reshape(len(rows), 8, -1)
    books = x[:16].swapaxes(0, 1).copy()
    for left in range(6, -1, -1):
        distance = np.array([[[int(((v[p] - b) ** 2).sum()) for b in books[p]] for p in range(8)] for v in x])
        entry = distance.argmin(axis=2)
        for p in range(8) if left else ():
            for e in range(len(books[p])):
                members = x[entry[:, p] == e, p]
                if len(members):
                    books[p, e] = [s // len(members) for s in members.sum(axis=0)]
    error = distance.min(axis=2).sum(axis=1)
    labels = {r[2]: sum(int(e) for s, e in zip(rows, error) if s[2] == r[2]) for r in rows}
    return sorted((r[0], "".join(f"{e:02x}" for e in c), int(d), labels[r[2]]) for r, c, d in zip(rows, entry, error)), books


def vectors_for_test(seed, count, size):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.0, 0.5]) for _ in range(size)], rng.choice([1, 2, None])) for i in range(count)]
    # A third of the vectors are equal.
    rows = [(i, rows[0][1] if i % 3 == 0 else v, label) for i, v, label in rows]
    return rows + [(count, None, 1), (count + 1, [None] * size, 1), (count + 2, [float("nan")] * size, 1),
                   (count + 3, [-float("inf")] * size, 1), (count + 4, [], 1)]


@pytest.mark.parametrize("count, size", [(400, 16), (5, 8)])
def test_equals_rounds_over_one_array(spark, count, size):
    rows = vectors_for_test(count, count, size)
    coded, books = vc.compressed(spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], VECTORS).repartition(3))
    expected, expected_books = lloyd(rows)
    assert sorted(map(tuple, coded.collect())) == expected
    assert books.tolist() == expected_books.tolist()


def test_odd_vectors(spark):
    rows = [(1, [1.0] * 8, None), (1, [1.0] * 8, None), (None, [2.0] * 8, 1), (3, [1.0] * 16, 1), (4, [3e38] * 8, 1)]
    coded, _ = vc.compressed(spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], VECTORS))
    assert sorted(((r.vec_id or 0), r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (4, 0)]
    with pytest.raises(ValueError):
        vc.compressed(spark.createDataFrame([(1, [1.0] * 9, None, "x", 1, 2, 3)], VECTORS))


def test_no_vectors(spark):
    coded, books = vc.compressed(spark.createDataFrame([(1, None, 1, "x", 1, 2, 3)], VECTORS))
    assert coded.columns == ["vec_id", "code", "error", "label_error"] and coded.isEmpty()
    assert books.size == 0


def test_hot_entries_have_more_owners(spark):
    members = spark.range(8000).selectExpr("id as row", "0 as position", "if(id % 10 = 0, int(id) % 7 + 1, 0) as entry")
    counts = {(0, r.entry): r["count"] for r in members.groupBy("entry").count().collect()}
    sizes = vc.to_owners(members, counts).selectExpr("spark_partition_id() as p").groupBy("p").count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 2500
