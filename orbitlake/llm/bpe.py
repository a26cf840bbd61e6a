"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The vocabulary file is read once on the driver; tasks get its tables as numpy
arrays. A task encodes the distinct words of a run of texts together: their
symbols lie in one flat array, and every merge round looks up all adjacent
pairs by binary search in the sorted pair keys and merges the lowest-ranked
pair of each word. A text's ids are then put together from those of its words.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.ragged import blocks, ends_of, take_rows

BLOCK_CHARS = 3_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordVocabulary:
    """Tables of a byte-level BPE vocabulary whose words end in a suffix.

    Reads the JSON format of the ``tokenizers`` library. Supported are files
    that normalise by NFC, white space and lower case, split words by a
    pattern and have no decoder, so that decoding joins tokens by a space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or splits[0].get("type") != "Split":
            raise ValueError(f"{path}: not a vocabulary of lower-case words with word ends")
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = splits[0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + suffix] for c in letters])
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        tokens = [b""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = token.encode() + b" "
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_length = np.array([len(t) for t in tokens])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, joined = (np.array(x) for x in zip(
            *((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys = (left * self.size + right)[order]
        self.ranks, self.joined = order, joined[order]
        # A merge may be applied to all its places in a word at once unless its
        # result takes part in a merge of lower rank, which would come first.
        first_use = np.full(self.size, NO_RANK)
        np.minimum.at(first_use, left, np.arange(len(left)))
        np.minimum.at(first_use, right, np.arange(len(left)))
        self.one_at_a_time = first_use[self.joined] < self.ranks

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words_in", "special_in")}

    @cached_property
    def words_in(self):
        return regex.compile(self.pattern)

    @cached_property
    def special_in(self):
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the sorted merges, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one flat array, and the number of ids of each word."""
        raw = [w.encode() for w in words]
        length = np.array([len(w) for w in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol = self.inner[data]
        last = ends_of(length) - 1
        symbol[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(raw)), length)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        merge = np.full(len(symbol), -1)
        merge[:-1] = np.where(word[1:] == word[:-1], self.look_up(symbol[:-1], symbol[1:]), -1)
        while len(symbol):
            rank = np.where(merge >= 0, self.ranks[merge], NO_RANK)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            over = best == NO_RANK
            if over.any():
                done.append((word[over], symbol[over]))
                going = ~over
                word, symbol, merge, rank, best = (x[going] for x in (word, symbol, merge, rank, best))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # In a run of overlapping places (a a a) every second one merges.
            fresh = np.r_[True, np.diff(hit) > 1]
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            alone = self.one_at_a_time[merge[hit]]
            if alone.any():
                again = np.r_[False, word[hit[1:]] == word[hit[:-1]]]
                hit = hit[~(alone & again)]
            symbol[hit] = self.joined[merge[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            changed[np.maximum(hit - 1, 0)] = True
            # The left neighbour may itself be a symbol that was merged away.
            changed[np.maximum(hit - 2, 0)] = True
            word, symbol, merge, changed = word[keep], symbol[keep], merge[keep], changed[keep]
            at = np.flatnonzero(changed)
            inside = at[at < len(symbol) - 1]
            merge[at] = -1
            inside = inside[word[inside] == word[inside + 1]]
            merge[inside] = self.look_up(symbol[inside], symbol[inside + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def split(self, text: str) -> list[str | tuple[str]]:
        """Cut a text at spaces, so that its words can be found once per distinct piece.

        A special token comes as a tuple, apart from a word that is spelt alike.
        """
        if not any(s in text for s in self.special):
            return lower(text).split(" ")
        out: list[str | tuple[str]] = []
        for part in self.special_in.split(text):
            out += [(part,)] if part in self.special else lower(part).split(" ")
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        pieces = [self.split(t) for t in texts]
        per_text = np.array([len(row) for row in pieces])
        pieces = list(chain.from_iterable(pieces))
        index = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        codes = np.fromiter(map(index.__getitem__, pieces), np.int64, len(pieces))
        del pieces
        words = [[p] if isinstance(p, tuple) else self.words_in.findall(p) for p in index]
        found = list(chain.from_iterable(words))
        known = {w: i for i, w in enumerate(dict.fromkeys(found))}
        plain = [w for w in known if isinstance(w, str)]
        ids, size = self.encode_words(plain)
        if len(plain) < len(known):
            marks = [w for w in known if isinstance(w, tuple)]
            ids = np.r_[ids, [self.special[m[0]] for m in marks]]
            size = np.r_[size, np.ones(len(marks), np.int64)]
            known = {w: i for i, w in enumerate(plain + marks)}
        word_of = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        flat, length = take_rows(ids.astype("<u4"), ends_of(size) - size, size, word_of)
        # Ids per distinct piece, then per text.
        piece_words = np.array([len(row) for row in words])
        ends = np.r_[0, ends_of(length)]
        piece_end = ends[ends_of(piece_words)]
        piece_start = ends[ends_of(piece_words) - piece_words]
        out, got = take_rows(flat, piece_start, piece_end - piece_start, codes)
        cut = np.r_[0, ends_of(got)][np.r_[0, ends_of(per_text)]]
        data = out.tobytes()
        return [data[4 * a:4 * b] for a, b in zip(cut[:-1], cut[1:])]

    def decode(self, rows: list[bytes]) -> list[str]:
        """The tokens of every row of ids, joined by a space."""
        ids = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
        starts = ends_of(self.token_length) - self.token_length
        flat, size = take_rows(self.token_bytes, starts, self.token_length, ids)
        cut = np.r_[0, ends_of(size)][np.r_[0, ends_of(np.array([len(r) // 4 for r in rows]))]]
        data = flat.tobytes()
        return [data[a:max(a, b - 1)].decode() for a, b in zip(cut[:-1], cut[1:])]


def lower(text: str) -> str:
    """NFC and lower case, character by character (a final sigma gets no form of its own)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_texts(docs: DataFrame, vocabulary: WordVocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``id_col``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded``, the text that they stand for, per row. A NULL text counts as
    empty and has no ids. Repeated rows each keep their row; other columns are
    not carried. One pass does both, so that a task holds the vocabulary once.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["_text"].tolist()
            for a, b in blocks(texts, BLOCK_CHARS):
                ids = vocabulary.encode(texts[a:b])
                yield pd.DataFrame({id_col: batch[id_col].iloc[a:b], "ids": ids, "decoded": vocabulary.decode(ids)})

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"`{id_col}` {kind}, ids binary, decoded string")
