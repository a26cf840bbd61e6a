"""Compression of vectors to short codes: one small codebook for each part of a vector.

The codebooks are learnt by Lloyd's rounds over all vectors. The parts of the vectors
lie in shared files, dealt by their place in the vector, their codebook entry and a
salt, so that an entry is updated where its members are. A round writes the members
that keep their entry where they are; only those that change it are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import discard, written

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Greatest size of a component once scaled; squared distances then fit 64 bits.
MOST = 1 << 27
#: Members of one owner, as a share of an even shuffle partition.
OWNER_SHARE = 0.25


def scaled(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down; beyond ``MOST`` they count as ``MOST``."""
    most = F.lit(float(MOST))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, most), -most)).cast("int"))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite components, and as many as that of the least id.

    Adds ``row``, a number that tells repeated rows apart.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", "label", scaled(F.col("embedding")).alias("components"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components")).first()
    size = first[0] if first else PARTS
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    return written(rows.where(F.size("components") == size).withColumn("row", F.monotonically_increasing_id()), "vectors")


def first_codebooks(rows: DataFrame) -> np.ndarray:
    """The parts of the vectors with the least ids: an array of part, entry and component."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(ENTRIES).collect()
    return np.array([r["components"] for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)


def nearest(position: np.ndarray, part: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry with the least squared distance from each part (the first of equals), and that distance."""
    best = np.full(len(part), np.iinfo(np.int64).max)
    entry = np.zeros(len(part), np.int32)
    for i in range(codebooks.shape[1]):
        distance = ((part - codebooks[position, i]) ** 2).sum(axis=1)
        closer = distance < best
        best[closer], entry[closer] = distance[closer], i
    return entry, best


def assigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members with their nearest ``entry``, its squared ``distance``, and whether they ``moved``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            entry, distance = nearest(batch.column("position").to_numpy(), part, codebooks)
            moved = entry != batch.column("entry").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "position", "part")), *map(pa.array, (entry, distance, moved))],
                ["row", "position", "part", "entry", "distance", "moved"])

    return members.select("row", "position", "part", "entry").mapInArrow(
        run, "row long, position int, part array<int>, entry int, distance long, moved boolean")


def updated(members: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """Codebooks with every used entry replaced by its members' mean, rounded down, and the member counts.

    Owners add up their members; one row of sums for each entry reaches the driver.
    """
    sums = members.groupBy("position", "entry").agg(
        F.count("*").alias("n"), *[F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(codebooks.shape[2])])
    out, counts = codebooks.copy(), {}
    for position, entry, n, *total in sums.collect():
        out[position, entry] = [s // n for s in total]
        counts[position, entry] = n
    return out, counts


def to_owners(members: DataFrame, counts: dict[tuple[int, int], int]) -> DataFrame:
    """Deal members by position, entry and salt; an entry has salts in proportion to its members."""
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1.0, OWNER_SHARE * sum(counts.values()) / partitions)
    entries = 1 + max((e for _, e in counts), default=0)
    salts = F.array(*[F.lit(int(-(-counts.get((p, e), 1) // share))) for p in range(PARTS) for e in range(entries)])
    of_entry = F.get(salts, F.col("position") * entries + F.col("entry"))
    salt = F.pmod(F.xxhash64("row"), F.greatest(F.coalesce(of_entry, F.lit(1)), F.lit(1)))
    return members.withColumn("_salt", salt).repartition(partitions, "position", "entry", "_salt").drop("_salt")


def learnt(rows: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Final codebooks, and the members with their final entry and distance."""
    codebooks = first_codebooks(rows)
    width = codebooks.shape[2]
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.slice("components", i * width + 1, width))
    start = assigned(rows.select("row", F.posexplode(parts).alias("position", "part"), F.lit(-1).alias("entry")), codebooks)
    after, counts = updated(start, codebooks)
    members = written(to_owners(start, counts).withColumn("moved", F.lit(False)), "members")
    for done in range(1, ROUNDS + 1):
        codebooks = after
        arriving = to_owners(members.where("moved"), counts)
        found = written(assigned(members.where("not moved").unionByName(arriving), codebooks), "members")
        discard(members)
        members = found
        if done < ROUNDS:
            after, counts = updated(members, codebooks)
    return codebooks, members


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Code of every vector, and the codebooks (an array of part, entry and component).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Rows whose vector is
    NULL, empty or not wholly finite are left out, as are those whose length differs
    from that of the least id. Returns ``vec_id``, ``code`` (the entry of every part,
    two hexadecimal digits each), ``error`` (squared distance from the entries, in
    units of 1/4096) and ``label_error``, the sum of errors over equal labels.
    Repeated rows each keep their row. Without a usable row the codebooks are empty.
    """
    rows = usable(vectors)
    if rows.isEmpty():
        nothing = rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                              F.lit(0).cast("long").alias("label_error"))
        return nothing, np.zeros((PARTS, 0, 0), np.int64)
    codebooks, members = learnt(rows)
    entries = [F.max(F.when(F.col("position") == i, F.col("entry"))).alias(f"e{i}") for i in range(PARTS)]
    code = F.concat(*[F.lpad(F.lower(F.hex(f"e{i}")), 2, "0") for i in range(PARTS)])
    found = members.groupBy("row").agg(F.sum("distance").alias("error"), *entries).select("row", "error", code.alias("code"))
    coded = written(rows.select("row", "vec_id", "label").join(found, "row"), "codes")
    labels = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "labels")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error"), codebooks)
