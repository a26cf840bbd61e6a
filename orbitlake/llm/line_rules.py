"""Quality rules for documents: measures of the text and lines shared across documents.

A line that many different documents of one host contain is boilerplate (a
licence, a footer, a menu entry). Such lines count as removed; a document of
which little else is left is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.session import new_work_dir

#: A line may be in so many documents of a host with different texts, however large the host is.
LINE_DOCUMENTS = 10
#: Share of its words that a document must keep.
LEAST_SHARE = 0.2
WINDOW = 5
SALTS = 16

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i, w in enumerate(windows) if w in often])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def line_key(line: str) -> int:
    """Hash of a line without case, digits, punctuation and surplus white space."""
    plain = re.sub(r"[\W\d_]+", " ", line.lower()).strip()
    return xxhash.xxh3_64_intdigest((plain or line.strip(SPACE)).encode()) - (1 << 63)


def measure(text: str) -> tuple:
    """The five measures, a hash of the text, and key and words of each distinct line."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    found: dict[int, int] = {}
    for line in lines:
        key = line_key(line)
        found[key] = found.get(key, 0) + len(line.encode().split())
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63), list(found), list(found.values()))


def measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([measure(t or "") for t in batch["text"].tolist()],
                               columns=[*MEASURES, "text_key", "lines", "line_words"])
            yield pd.concat([batch[["id", "host"]].reset_index(drop=True), out], axis=1)

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "host")}
    return rows.mapInPandas(run, f"id {kinds['id']}, host {kinds['host']}, " + ", ".join(
        f"{m} long" for m in MEASURES) + ", text_key long, lines array<long>, line_words array<long>")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          line_documents: int = LINE_DOCUMENTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Measure every whole text and judge it by its own and by shared lines.

    Returns per row ``id_col``, the measures, ``boilerplate_words`` (words in
    lines that more than ``line_documents`` different texts of the host have),
    ``base_failed`` (few or mostly repeated words) and ``kept``. Copies of one
    text count as one document, so they do not make each other boilerplate. A
    NULL text has no words and fails; rows without a host form one host.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "lines")
    measured(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    host = F.coalesce(F.xxhash64("host"), F.lit(0)).alias("host_key")
    lines = rows.select("row", host, "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", "host_key", "text_key", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    shared = (lines.select("host_key", "line", "text_key").distinct()
              .groupBy("host_key", "line").count().where(F.col("count") > line_documents)
              # The few shared lines are repeated per salt, which splits a line that most documents have.
              .select("host_key", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    removed = (lines.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
               .join(shared, ["host_key", "line", "salt"]).groupBy("row").agg(F.sum("words").alias("gone")))
    n, gone = F.col("n_words"), F.coalesce(F.col("gone"), F.lit(0))
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    depleted = n - gone < least_share * n
    return rows.join(removed, "row", "left").select(
        F.col("id").alias(id_col), *MEASURES, gone.alias("boilerplate_words"),
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))
