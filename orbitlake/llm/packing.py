"""Packing of token sequences of a fixed length by best fit over a length histogram.

Best fit needs to know only how many pieces there are of each length, and there
are no more lengths than the capacity. The plan is therefore made on the driver
from that small histogram; each piece then finds its slot by its rank among the
pieces of its length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.bpe import byte_letters
from orbitlake.llm.ragged import blocks
from orbitlake.session import new_work_dir

CAPACITY = 2048
BLOCK_CHARS = 4_000_000
#: The pattern engine gives up on longer runs of white space, so those are cut out first.
LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}")
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteVocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path}: not a plain byte-level vocabulary")
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if token not in self.special}

    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens=self.special)


def token_ids(text: str, encoder: tiktoken.Encoding) -> list[int]:
    """Ids of a whole text, special tokens included.

    A run of white space is one word, but for its last character where more text
    follows, which may belong to the next word.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        start, end = run.span()
        if end < len(text) and not text.startswith(tuple(encoder.special_tokens_set), end):
            end -= 1
        ids += encoder.encode(text[done:start], allowed_special="all") + encoder._encode_single_piece(text[start:end])
        done = end
    return ids + encoder.encode(text[done:], allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: ByteVocabulary, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those that exceed the capacity.

    Returns per piece ``id_col``, ``piece`` (from 0), ``start`` (ids of its text
    before it), ``length`` and ``ids`` (binary: little-endian unsigned 32-bit
    integers). All pieces but the first of a cut text fill the capacity. A NULL
    text counts as empty and gives one piece with the end id alone.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = vocabulary.encoder()
        for batch in batches:
            texts, keys = batch["_text"].tolist(), batch[id_col]
            for a, b in blocks(texts, BLOCK_CHARS):
                out: list[tuple] = []
                for i in range(a, b):
                    ids = np.array(token_ids(texts[i], encoder) + [end_id], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        cuts = [0, len(ids)]
                    out += [(i, n, s, e - s, ids[s:e].tobytes()) for n, (s, e) in enumerate(zip(cuts, cuts[1:]))]
                frame = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids"])
                frame.insert(0, id_col, keys.iloc[frame.pop("row")].array)
                yield frame

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows of (length, first rank, first sequence, pieces per sequence,
    offset): from that rank on, pieces of that length go to consecutive
    sequences, so many to each, from that offset. Sequences that are filled
    alike are handled as one range, so the work depends on the number of
    lengths, not of pieces.
    """
    plan, opened = [], 0
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not ranges[room]:
                insort(rooms, room)
            ranges[room].append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = ranges[room].pop()
                if not ranges[room]:
                    rooms.pop(at)
            else:
                room, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = room // length
            put = min(left, count * each)
            full, rest = divmod(put, each)
            plan.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, bool(rest))
            leave(room, first + full + bool(rest), count - full - bool(rest))
            left, rank = left - put, rank + put
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a column ``length``; its other columns are carried. Adds
    ``sequence_id`` and ``offset``; places in a sequence are gapless from 0.
    A length that is NULL, below 1 or above the capacity gets no place (NULL).
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "pieces")
    # Pieces of one length are dealt over buckets, so that a frequent length is no single group.
    deal = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    pieces.withColumns({"_deal": deal, "_bucket": F.pmod(deal, F.lit(buckets))}).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = (rows.where(F.col("length").between(1, capacity)).groupBy("length", "_bucket")
             .agg(F.count("*").alias("_count")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = (Window.partitionBy("length").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_bucket").orderBy("_deal")
    ranked = (rows.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(sizes, ["length", "_bucket"], "left"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        placed = rank.notna().to_numpy()
        size, rank = length.to_numpy()[placed].astype(np.int64), rank.to_numpy()[placed].astype(np.int64)
        at = np.searchsorted(plan[:, 0] * (1 << 44) + plan[:, 1], size * (1 << 44) + rank, side="right") - 1
        _, first_rank, first, each, offset = plan[at].T
        nth = rank - first_rank
        out = pd.DataFrame({"sequence_id": pd.array([None] * len(placed), "Int64"),
                            "offset": pd.array([None] * len(placed), "Int64")})
        out.loc[placed, "sequence_id"] = first + nth // each
        out.loc[placed, "offset"] = offset + nth % each * size
        return out

    placed = ranked.withColumn("_slot", slot("length", F.col("_before") + F.col("_rank")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_slot.sequence_id", "_slot.offset")
