"""Near-duplicate documents by min-hashing, banding and verification.

Every distinct five-word shingle of a text emits points of a Poisson process;
each point falls into a random slot, and a slot keeps the shingle that reached
it first. A shingle stops as soon as its next point comes later than all slots
were reached. All shingles weigh the same however often they occur, so the share
of equal slots of two texts estimates the Jaccard similarity of their shingle
sets. Texts that agree in a whole band of slots are candidates; their shingle
sets decide. Of pairs with a similarity of 0.8, 25 bands of 5 slots miss about
one in 20,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orbitlake.llm.components import components
from orbitlake.llm.ragged import blocks
from orbitlake.llm.tables import discard, scratch_tables, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
BLOCK_CHARS = 1_000_000
MOST_POINTS = 64
#: Members of a bucket, beside its first, that its others are compared with: one that meets the most texts, then random ones.
HUBS = 4
#: Members of a large bucket are compared in blocks of so many shingles; a short text counts as LEAST_SHINGLES.
BLOCK_SHINGLES, LEAST_SHINGLES = 200_000, 200
COLUMNS = 4096
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle.

    A text of fewer than five words has one shingle, one without words none.
    """
    rows = [t.split() for t in texts]
    size = np.array([len(r) for r in rows], np.int64)
    words = [w for row in rows for w in (row + [""] * (SHINGLE_WORDS - 1))]
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    value = np.fromiter((xxh3_64_intdigest(w.encode()) for w in known), np.uint64, len(known))
    word = value[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
    padded = size + SHINGLE_WORDS - 1
    owner = np.repeat(np.arange(len(texts)), padded)
    at = np.arange(len(words)) - np.repeat(np.cumsum(padded) - padded, padded)
    valid = np.flatnonzero(at < np.repeat(np.maximum(size - SHINGLE_WORDS + 1, size > 0), padded))
    found = np.zeros(len(valid), np.uint64)
    for i in range(SHINGLE_WORDS):
        found = mixed(found + GOLDEN + word[valid + i])
    owner = owner[valid]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])][:len(owner)])
    return owner[new], found[new]


def signatures(count: int, owner: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """For each text and slot, the shingle that reaches the slot first."""
    first = np.full(count * SLOTS, np.inf)
    taken = np.zeros(count * SLOTS, np.uint64)
    time, drawn, points = np.zeros(len(owner)), 0, 1
    while len(owner):
        turn = np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64)
        random = mixed(shingle[:, None] + turn * GOLDEN)
        wait = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        arrival = time[:, None] + np.cumsum(wait, axis=1)
        slot = owner[:, None] * SLOTS + (mixed(random) % np.uint64(SLOTS)).astype(np.int64)
        early = arrival < first[slot]
        when, where = arrival[early], slot[early]
        order = np.argsort(-when, kind="stable")  # the earliest is written last and stays
        first[where[order]] = when[order]
        taken[where[order]] = np.broadcast_to(shingle[:, None], slot.shape)[early][order]
        drawn, points = drawn + points, min(2 * points, MOST_POINTS)
        going = arrival[:, -1] < first.reshape(count, SLOTS).max(axis=1)[owner]
        owner, shingle, time = owner[going], shingle[going], arrival[going, -1]
    return taken.reshape(count, SLOTS)


def bands(taken: np.ndarray) -> np.ndarray:
    """One hash for each band of slots."""
    parts = taken.reshape(len(taken), BANDS, BAND_SLOTS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, parts.shape[:2])
    for i in range(BAND_SLOTS):
        out = mixed(out + parts[:, :, i])
    return out.view(np.int64)


def sketched(rows: DataFrame) -> DataFrame:
    """Bands and shingle set of every text of ``rows`` (id, key, text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in blocks(texts, BLOCK_CHARS):
                owner, found = shingles(texts[a:b])
                taken = signatures(b - a, owner, found)
                cut = np.searchsorted(owner, np.arange(b - a + 1))
                short = (found >> np.uint64(32)).astype(np.uint32).view(np.int32)
                some = np.diff(cut) > 0
                out = batch[["id", "key"]].iloc[a:b].copy()
                out["bands"] = [list(x) if y else [] for x, y in zip(bands(taken), some)]
                out["shingles"] = [short[s:e] for s, e in zip(cut, cut[1:])]
                yield out

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, key long, bands array<long>, shingles array<int>")


def alike(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether each set of ``a`` and each of ``b`` have at least this Jaccard similarity."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    values = [np.concatenate(side) for side in (a, b)]
    common = np.intersect1d(*values)
    sides = []
    for size, value in zip(sizes, values):
        at = np.searchsorted(common, value)
        found = np.flatnonzero(common[np.minimum(at, len(common) - 1)] == value) if len(common) else at[:0]
        found = found[np.argsort(at[found], kind="stable")]
        sides.append((len(size), np.repeat(np.arange(len(size)), size)[found], at[found]))
    both = np.zeros((len(a), len(b)))
    for start in range(0, len(common), COLUMNS):
        parts = []
        for count, owner, at in sides:
            i, j = np.searchsorted(at, [start, start + COLUMNS])
            part = np.zeros((count, COLUMNS), np.float32)
            part[owner[i:j], at[i:j] - start] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return both >= similarity * (sizes[0][:, None] + sizes[1] - both)


def links_within(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the components of all members (``band``, ``key``, ``component``) of each bucket.

    Every member is compared with every other one. A large bucket is cut into
    parts, and each two parts are compared by a task of their own.
    """
    members = written(members.join(sets.select("key", "size"), "key"), "members")
    weight = F.sum(F.greatest("size", F.lit(LEAST_SHINGLES)))
    parts = (members.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                         F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("parts"))
             .where("lo <> hi").select("band", "parts"))
    dealt = (members.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", "key", "component", "part", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")).join(sets.select("key", "shingles"), "key"))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        a, b = (block[block["part"] == block[side].iat[0]] if len(block) else block for side in "ij")
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        x, y = a["component"].to_numpy(), b["component"].to_numpy()
        near = alike(a["shingles"].tolist(), b["shingles"].tolist(), similarity) & (x[:, None] != y)
        at, to = np.nonzero(near)
        return pd.DataFrame({"a": x[at], "b": y[to]}).drop_duplicates()

    return dealt.groupBy("band", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates of every document.

    Returns ``id_col``, ``text_key`` (hash of the text) and ``class_id``: the
    least id among all documents that are linked, directly or over others, by
    equal texts or a Jaccard similarity of their shingle sets of at least
    ``similarity``. Equal texts are compared once. A document with a NULL text
    is a class of its own.
    """
    with scratch_tables():
        return written(_classes(docs, id_col, text_col, similarity), "classes", keep=True)


def _classes(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    key = F.xxhash64(F.lit(7), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    sketches = written(sketched(rows.where("text is not null")), "sketches")

    # Buckets in which at least two different texts meet.
    members = sketches.select("key", F.explode("bands").alias("band"))
    buckets = (members.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last"), F.count("*").alias("size"))
               .where("hub <> last").drop("last"))
    shared = written(members.join(buckets, "band").distinct(), "buckets")
    # A text in the midst of its copies meets more of them than any copy does.
    reach = shared.groupBy("key").agg(F.sum("size").alias("reach"))
    others = [F.min_by("key", F.xxhash64("band", "key", F.lit(i))).alias(f"hub{i}") for i in range(1, HUBS)]
    hubs = written(shared.join(reach, "key").groupBy("band").agg(
        F.max_by("key", F.struct("reach", "key")).alias("hub0"), *others), "hubs")
    met = written(shared.join(hubs, "band").drop("band", "size").distinct(), "met")
    # One sketch of every text that meets another: that of its least id.
    needed = met.select("key").distinct()
    one = sketches.groupBy("key").agg(F.min("id").alias("id")).join(needed, "key")
    sets = written(sketches.select("id", "key", "shingles").join(one, ["key", "id"], "left_semi")
                   .dropDuplicates(["key"]).select("key", "shingles", F.size("shingles").alias("size")), "shingles")
    discard(sketches)

    def verified(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("key").alias("a"), F.col("shingles").alias("in_a"))
        b = sets.select(F.col("key").alias("b"), F.col("shingles").alias("in_b"))
        both = F.size(F.array_intersect("in_a", "in_b"))
        near = pairs.join(a, "a").join(b, "b").where(both >= similarity * (F.size("in_a") + F.size("in_b") - both))
        return written(near.select("a", "b"), "links")

    # Most members are like the first of their bucket, which is the same text in
    # all buckets of a group. The others are compared with further members too.
    to_first = verified(met.select(F.col("key").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct())
    nearest = to_first.groupBy("a").agg(F.min("b").alias("root"))
    roots = met.select("key").distinct().join(nearest.withColumnRenamed("a", "key"), "key", "left").select(
        "key", F.coalesce("root", "key").alias("root"))
    pairs = met.select(F.col("key").alias("a"), F.explode(F.array(*[f"hub{i}" for i in range(HUBS)])).alias("b"))
    pairs = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
             .join(roots.select(F.col("key").alias("a"), F.col("root").alias("root_a")), "a")
             .join(roots.select(F.col("key").alias("b"), F.col("root").alias("root_b")), "b")
             .where("root_a <> root_b").select("a", "b"))
    linked = components(to_first.unionByName(verified(pairs))).withColumnRenamed("node", "key")

    # Members that are no hubs may still be like each other. That matters where
    # they belong to different components.
    compared = F.array("hub", *[f"hub{i}" for i in range(HUBS)])
    others = (shared.join(hubs, "band").where(~F.array_contains(compared, F.col("key"))).select("band", "key")
              .join(linked, "key", "left").withColumn("component", F.coalesce("component", "key")))
    joined = components(links_within(others, sets, similarity)).select(
        F.col("node").alias("component"), F.col("component").alias("whole"))

    ids = rows.select("id", "key", F.col("text").isNull().alias("none"))
    least = ids.where("not none").groupBy("key").agg(F.min("id").alias("least"))
    least = (least.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
             .join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component")))
    classes = least.groupBy("component").agg(F.min("least").alias("class_id"))
    of_key = least.join(classes, "component").select("key", "class_id")
    return (ids.where("not none").join(of_key, "key")
            .select(F.col("id").alias(id_col), F.col("key").alias("text_key"), "class_id")
            .unionByName(ids.where("none").select(F.col("id").alias(id_col), F.lit(None).cast("long").alias("text_key"),
                                                  F.col("id").alias("class_id"))))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each class: that with the least id, once if its row is repeated."""
    found = near_duplicates(docs, id_col, text_col)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("class_id"))).select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct()
    key = F.when(F.col(text_col).isNotNull(), F.xxhash64(F.lit(7), F.col(text_col)))
    keyed = docs.withColumn("_key", key)
    first = keyed.join(kept, keyed[id_col].eqNullSafe(kept["_id"]) & keyed["_key"].eqNullSafe(kept["_key"]), "left_semi")
    return first.dropDuplicates([id_col, "_key"]).drop("_key")
