"""Removal of long byte strings that occur more than once in a corpus.

Suffix arrays decide what is repeated, but only where a repeat is possible:
every stretch of ``LENGTH`` bytes holds an anchor that depends on its bytes
alone, and text around anchors that occur nowhere else is left out first. The
rest is dealt to shards. Each shard sorts its suffixes by refinement, compares
neighbours and passes on one key per distinct string; keys that another shard
has too are found by binary search and returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.near_duplicates import GOLDEN, mixed
from orbitlake.llm.ragged import blocks
from orbitlake.llm.tables import discard, scratch_tables, written

LENGTH = 200
#: Bytes after an anchor that are compared, and starts among which one is an anchor.
ANCHOR_BYTES = 64
REACH = LENGTH - ANCHOR_BYTES + 1
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20
#: Least number with a second, third, ... eighth byte.
BYTE_VALUES = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def words_at(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), order, padded, strides=(1,)).astype(np.uint64)


def sliding(values: np.ndarray, width: int, pick: np.ufunc, rest: int) -> np.ndarray:
    """Least or greatest of every ``width`` values in a row, from running ones of fixed blocks."""
    count = len(values) - width + 1
    grid = np.full(-(-len(values) // width) * width, rest, np.uint64)
    grid[:len(values)] = values
    grid = grid.reshape(-1, width)
    before = pick.accumulate(grid, axis=1).ravel()
    after = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(after[:count], before[width - 1:width - 1 + count])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the anchors of texts that lie one after another.

    An anchor has the least hash of eight bytes among ``REACH`` successive
    places, so equal strings of ``LENGTH`` bytes have one at the same place.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = words_at(data)
    value = mixed(word)[:len(data) - ANCHOR_BYTES + 1]
    low = sliding(value, REACH, np.minimum, np.iinfo(np.uint64).max)
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, low, edge]), REACH, np.maximum, 0) == value)
    at = at[at + ANCHOR_BYTES <= ends[np.searchsorted(ends, at, side="right")]]
    key = np.zeros(len(at), np.uint64)
    for i in range(0, ANCHOR_BYTES, 8):
        key = mixed(key + GOLDEN + word[at + i])
    return at, key


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks of all places within ``width`` from a start on."""
    change = np.zeros(size + width + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:size]) > 0


def suspects(texts: list[bytes], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined texts, and marks of the places from which a repeated string may start."""
    data, ends = joined(texts)
    at, key = anchors(data, ends)
    at = at[np.isin(key, repeated)]
    # A string starts up to REACH - 1 places before its anchor.
    start = covered(len(data) - 1 - at, REACH, len(data))[::-1].copy()
    for end in ends:
        start[max(0, end - LENGTH + 1):end] = False
    return data, start


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes, equal ones by position.

    Each refinement sorts the groups of still equal suffixes by the group of the
    suffix that follows the compared bytes, which doubles what was compared.
    """
    size = len(data)
    word = words_at(data, ">u8")
    order = np.argsort(word, kind="stable")
    value = word[order]
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    group = np.empty(size + 1, np.int64)
    group[order] = np.repeat(first, np.diff(np.r_[first, size]))
    group[size] = -1
    open_at = np.arange(size)
    compared = 8
    while compared < depth:
        own = group[order[open_at]]
        alone = np.r_[True, own[1:] != own[:-1]] & np.r_[own[1:] != own[:-1], True]
        open_at = open_at[~alone]
        if not len(open_at):
            break
        step = min(compared, depth - compared)
        suffix = order[open_at]
        key = group[suffix] * (size + 1) + group[np.minimum(suffix + step, size)] + 1
        sort = np.argsort(key, kind="stable")
        suffix, key = suffix[sort], key[sort]
        order[open_at] = suffix
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        group[suffix] = np.repeat(open_at[first], np.diff(np.r_[first, len(key)]))
        compared += step
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it in the array, in sorted order.

    Where the neighbour of a position follows that of the position before, the
    prefix is one byte shorter; only at other positions bytes are compared.
    """
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    follows = np.r_[False, (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)]
    word = words_at(data, ">u8")
    prefix = np.zeros(size, np.int64)
    at = np.flatnonzero(~follows & (before >= 0))
    done = 0
    while len(at):
        a, b = at + done, before[at] + done
        inside = np.maximum(a, b) < size
        at, a, b = at[inside], a[inside], b[inside]
        differ = word[a] ^ word[b]
        equal = differ == 0
        prefix[at] = done + 8
        prefix[at[~equal]] = done + 7 - np.searchsorted(BYTE_VALUES, differ[~equal], side="right")
        at, done = at[equal], done + 8
    head = np.maximum.accumulate(np.where(follows, 0, np.arange(size)))
    return (prefix[head] - (np.arange(size) - head))[order]


def string_keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each place on; the lowest bit is free."""
    word = words_at(data)
    key = np.zeros(len(at), np.uint64)
    for i in range(0, LENGTH, 8):
        key = mixed(key + GOLDEN + word[at + i])
    return key & ~np.uint64(1)


def shard_keys(texts: list[bytes], repeated: np.ndarray) -> np.ndarray:
    """Sorted keys of the distinct strings of a shard; odd if the shard has it more than once."""
    data, start = suspects(texts, repeated)
    if not start.any():
        return np.zeros(0, np.uint64)
    kept = covered(np.flatnonzero(start), LENGTH, len(data))
    data, start = data[kept], start[kept]
    order = suffix_array(data, LENGTH)
    string = np.cumsum(common_prefixes(data, order) < LENGTH)
    string, order = string[start[order]], order[start[order]]
    first = np.flatnonzero(np.r_[True, string[1:] != string[:-1]])
    often = np.diff(np.r_[first, len(string)]) > 1
    return np.sort(string_keys(data, order[first]) | often.astype(np.uint64))


def shared_keys(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each shard, those of its keys that it has more than once or another shard has."""
    every = np.sort(np.concatenate(shards))
    plain = every & ~np.uint64(1)
    twice = np.unique(np.concatenate([plain[1:][plain[1:] == plain[:-1]], plain[every != plain]]))
    if not len(twice):
        return [s[:0] for s in shards]
    out = []
    for keys in shards:
        keys = keys & ~np.uint64(1)
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        out.append(keys[twice[at] == keys])
    return out


def repeated_spans(texts: list[bytes], repeated: np.ndarray, shared: np.ndarray) -> list[tuple[list, list]]:
    """Starts and ends of the maximal runs of bytes that repeated strings cover, per text."""
    data, start = suspects(texts, repeated)
    at = np.flatnonzero(start)
    at = at[np.isin(string_keys(data, at), shared)]
    gone = covered(at, LENGTH, len(data))
    out, begin = [], 0
    for text in texts:
        edge = np.diff(np.r_[False, gone[begin:begin + len(text)], False].astype(np.int8))
        out.append((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)))
        begin += len(text)
    return out


def anchor_keys(rows: DataFrame) -> DataFrame:
    """Distinct anchors of every text, and whether the text has them more than once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["data"].tolist()
            for a, b in blocks(texts, BLOCK_BYTES):
                data, ends = joined(texts[a:b])
                at, key = anchors(data, ends)
                owner = np.searchsorted(ends, at, side="right")
                order = np.lexsort((key, owner))
                owner, key = owner[order], key[order]
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])][:len(key)])
                often = np.diff(np.r_[new, len(key)]) > 1
                yield pd.DataFrame({"key": batch["key"].to_numpy()[a:b][owner[new]],
                                    "anchor": key[new].view(np.int64), "often": often})

    return rows.select("key", "data").mapInPandas(run, "key long, anchor long, often boolean")


def repeated_bytes(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Runs of bytes that strings of ``LENGTH`` bytes with another occurrence cover.

    Returns one row for each distinct text that has any: ``text_key``, and
    ``starts`` and ``ends`` of the runs in its UTF-8 bytes. Another occurrence
    may be in the same text and may overlap. A text that several rows have is
    covered whole. NULL and shorter texts have no runs.
    """
    with scratch_tables():
        return written(_runs(docs, text_col, shard_bytes), "runs", keep=True)


def _runs(docs: DataFrame, text_col: str, shard_bytes: int) -> DataFrame:
    rows = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).cast("binary").alias("data")).where(
        F.octet_length(text_col) >= LENGTH)
    found = written(anchor_keys(rows), "anchors")
    often = (found.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("often").alias("o"))
             .where("a <> b or o").select("anchor"))
    suspect = found.join(often, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

    copies = rows.groupBy("key").agg(F.count("*").alias("copies"), F.max(F.octet_length("data")).alias("size"))
    texts = written(rows.join(suspect, "key").dropDuplicates(["key"]), "suspects")
    discard(found)
    total = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))

    def keys_of(group: pd.DataFrame) -> pd.DataFrame:
        keys = shard_keys(group["data"].tolist(), all_anchors(group))
        # Even ranges of keys, each with about as many as two shards have.
        part = ((keys >> np.uint64(32)) * np.uint64(-(-shards // 2)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
        return pd.DataFrame({"part": part[first], "shard": group["shard"].iloc[0],
                             "keys": [k.tobytes() for k in np.split(keys, first[1:])][:len(first)]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        out = shared_keys([np.frombuffer(k, np.uint64) for k in group["keys"]])
        frame = pd.DataFrame({"shard": group["shard"], "keys": [k.tobytes() for k in out]})
        return frame[frame["keys"].str.len() > 0]

    def spans_of(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(shared["keys"]), np.uint64)
        if not len(group) or not len(keys):
            return pd.DataFrame({"text_key": [], "starts": [], "ends": []})
        spans = repeated_spans(group["data"].tolist(), all_anchors(group), keys)
        frame = pd.DataFrame({"text_key": group["key"], "starts": [s for s, _ in spans], "ends": [e for _, e in spans]})
        return frame[frame["starts"].str.len() > 0]

    shared = (texts.groupBy("shard").applyInPandas(keys_of, "part long, shard long, keys binary")
              .groupBy("part").applyInPandas(merged, "shard long, keys binary"))
    spans = texts.groupBy("shard").cogroup(shared.groupBy("shard")).applyInPandas(
        spans_of, "text_key long, starts array<long>, ends array<long>")
    spans = written(spans, "spans")
    whole = copies.where("copies > 1").select(
        F.col("key").alias("text_key"), F.array(F.lit(0).cast("long")).alias("starts"),
        F.array(F.col("size").cast("long")).alias("ends"))
    return spans.join(whole, "text_key", "left_anti").unionByName(whole)


def all_anchors(group: pd.DataFrame) -> np.ndarray:
    return np.unique(np.concatenate(group["anchors"].tolist())).view(np.uint64)


def text_key(text: Column) -> Column:
    return F.xxhash64(F.lit(11), text)


def without_repeats(docs: DataFrame, text_col: str = "text", kept_col: str = "kept",
                    spans_col: str = "n_spans") -> DataFrame:
    """Add the bytes of each text that remain (binary), and the number of runs removed.

    All rows and columns stay. A NULL text keeps no bytes and loses none.
    """
    spans = repeated_bytes(docs, text_col).select(
        F.col("text_key").alias("_key"), F.col("starts").alias("_starts"), F.col("ends").alias("_ends"))

    @F.pandas_udf("binary")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for data, first, last in zip(text.tolist(), starts.tolist(), ends.tolist()):
            if first is not None:
                edges = zip([0, *last], [*first, len(data)])
                data = b"".join(data[a:b] for a, b in edges)
            out.append(data)
        return pd.Series(out, dtype=object)

    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    joined_rows = docs.withColumn("_key", text_key(F.col(text_col))).join(spans, "_key", "left")
    return (joined_rows.withColumn(kept_col, cut(data, F.col("_starts"), F.col("_ends")))
            .withColumn(spans_col, F.coalesce(F.size("_starts"), F.lit(0)).cast("long")).drop("_key", "_starts", "_ends"))


def as_text(data: Column) -> Column:
    """UTF-8 bytes as text, without characters of which only a part is left."""

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series([None if d is None else d.decode(errors="ignore") for d in column.tolist()], dtype=object)

    return run(data)
