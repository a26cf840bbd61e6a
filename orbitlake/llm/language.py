"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams (one to three letters, hashed to
a fixed number of dimensions), weighted by TF-IDF and scaled to length one.
Spherical k-means gives every language several centroids. A text gets the
language of the centroid with the greatest cosine, and counts as rejected when
even that centroid is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.ragged import blocks

UNKNOWN = "und"
DIMENSIONS = 8192
BLOCK_CHARS = 1_000_000
BLOCK_TEXTS = 256


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Lower-case letter of every code point; 0 for anything that is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def profiles(texts: list[str]) -> np.ndarray:
    """Counts of hashed n-grams, one row per text. Every character of a text counts."""
    # Two zeros between texts keep n-grams from crossing them.
    codes = np.frombuffer("\0\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    a = letters()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    a, owner = a[:len(owner) + 2], np.r_[owner, [len(texts) - 1] * 2][:len(a)]
    before, after = a[:-2], a[2:]
    middle, row = a[1:-1], owner[1:-1]
    is_letter = middle > 0
    out = np.zeros(len(texts) * DIMENSIONS, np.float32)
    grams = (middle, middle * np.uint64(0x110000) + after,
             (before * np.uint64(0x110000) + middle) * np.uint64(0x110000) + after)
    for order, gram in enumerate(grams, 1):
        code = (gram[is_letter] + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        code *= np.uint64(0xBF58476D1CE4E5B9)
        slot = (code >> np.uint64(40)).astype(np.int64) % DIMENSIONS
        out += np.bincount(row[is_letter] * DIMENSIONS + slot, minlength=len(out)).astype(np.float32)
    return out.reshape(len(texts), DIMENSIONS)


def scaled(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm > 0, norm, 1)


def cluster(rows: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows that lie far from those chosen before."""
    centres = [scaled(rows.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(count, len(rows)):
        centres.append(rows[np.argmin((rows @ np.array(centres).T).max(axis=1))])
    out = np.array(centres)
    for _ in range(passes):
        near = np.argmax(rows @ out.T, axis=1)
        sums = np.array([rows[near == k].sum(axis=0) for k in range(len(out))])
        out = scaled(sums[np.bincount(near, minlength=len(out)) > 0])
    return out


class LanguageModel:
    """Centroids, their languages, and the n-gram weights they were made with."""

    def __init__(self, names: list[str], centroids: np.ndarray, weight: np.ndarray, least: float):
        self.names, self.centroids, self.weight, self.least = names, centroids, weight, least

    def vectors(self, texts: list[str]) -> np.ndarray:
        return scaled(np.log1p(profiles(texts)) * self.weight)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score (cosine, 0 to 1) and rejection of every text."""
        lang = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        whole = [t or "" for t in texts]
        for a, b in blocks(whole, BLOCK_CHARS):
            for start in range(a, b, BLOCK_TEXTS):
                end = min(b, start + BLOCK_TEXTS)
                rows = self.vectors(whole[start:end])
                if not self.names:
                    continue
                near = rows @ self.centroids.T
                best = np.argmax(near, axis=1)
                some = rows.any(axis=1)
                lang[start:end] = np.where(some, np.array(self.names, object)[best], UNKNOWN)
                score[start:end] = np.where(some, np.clip(near[np.arange(len(best)), best], 0, 1), 0)
        return pd.DataFrame({"lang": lang, "score": score, "rejected": score < self.least})


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
        sample_rows: int = 4000, centroids: int = 4, least: float = 0.1) -> LanguageModel:
    """Learn centroids from labelled documents.

    The fit uses a sample of about ``sample_rows`` labelled rows, shared evenly
    among the languages and drawn by a hash of ``key_col``, so it is the same on
    every run. Tasks turn the sampled texts into n-gram counts; only those
    counts reach the driver. Rows with a NULL text or label are left out. With
    no labelled row at all, the model finds every text unknown.
    """
    rows = docs.select(F.col(key_col).alias("k"), F.col(text_col).alias("t"),
                       F.col(label_col).alias("l")).where("t is not null and l is not null")
    counts = {r["l"]: r["count"] for r in rows.groupBy("l").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), least)
    share = sample_rows / len(counts)
    draw = F.pmod(F.xxhash64(F.col("k").cast("string")), F.lit(1 << 30))
    limit = F.lit(0)
    for name, n in counts.items():
        limit = F.when(F.col("l") == name, int(min(1.0, share / n) * (1 << 30))).otherwise(limit)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in blocks(batch["t"].tolist(), BLOCK_CHARS):
                for start in range(a, b, BLOCK_TEXTS):
                    part = batch.iloc[start:min(b, start + BLOCK_TEXTS)]
                    found = profiles(part["t"].tolist())
                    at = [np.flatnonzero(r) for r in found]
                    yield pd.DataFrame({"k": part["k"].astype(str), "l": part["l"],
                                        "at": [x.astype("<i4").tobytes() for x in at],
                                        "n": [r[x].tobytes() for r, x in zip(found, at)]})

    sample = (rows.where(draw < limit).mapInPandas(count, "k string, l string, at binary, n binary")
              .toPandas().sort_values(["l", "k", "at"], ignore_index=True))
    sample = sample[sample["at"].str.len() > 0]
    vectors = np.zeros((len(sample), DIMENSIONS), np.float32)
    for row, (at, n) in enumerate(zip(sample["at"], sample["n"])):
        vectors[row, np.frombuffer(at, "<i4")] = np.frombuffer(n, np.float32)
    weight = (np.log((1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))) + 1).astype(np.float32)
    # In place: the sample is the largest thing that the driver holds.
    np.log1p(vectors, out=vectors)
    vectors *= weight
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    names, centres = [], []
    for name in sorted(sample["l"].unique()):
        found = cluster(vectors[(sample["l"] == name).to_numpy()], centroids)
        names += [name] * len(found)
        centres.append(found)
    return LanguageModel(names, np.concatenate(centres).astype(np.float32) if centres
                         else np.zeros((0, DIMENSIONS), np.float32), weight, least)


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``rejected`` for a column of whole texts.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected.
    A rejected text with letters still names its nearest language.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def run(column: pd.Series) -> pd.DataFrame:
        return model.predict(column.where(column.notna(), None).tolist())

    return run(text)
