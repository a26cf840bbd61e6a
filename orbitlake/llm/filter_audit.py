"""How text filters interact: what each of them removes alone, early, late or in vain.

One pass over the texts notes which filters each document fails. Repeated texts
take a second one: a counting Bloom filter, merged from the counts of all tasks,
clears the texts that are unique for certain, and only the others are shuffled
and compared in full. Every order of the filters is then worked out from one
count for each part of the corpus and each set of failed filters.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import WORD, written

CELLS_PER_TEXT = 16
#: Bounds the merged sketch, which all tasks get, to 256 MB. With more than some
#: 500 million texts, more of them count as possible repeats and are compared in full.
MOST_CELLS = 1 << 31
REPEATED = "E"


def word_filters() -> dict[str, Callable[[Column], Column]]:
    """Filters by letter; each tells from a text whether it fails.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % of
    the characters are capital letters A to Z. D: holds one of ``#$%&*|``.
    """
    words = lambda text: F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = lambda text: F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": lambda text: F.size(words(text)) < 200,
        "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 50 * F.size(words(text)),
        "C": lambda text: 100 * capitals(text).cast("long") > 2 * F.char_length(text),
        "D": lambda text: text.rlike(r"[#$%&*|]"),
    }


def _cells(digest: Column, cells: int) -> list[Column]:
    """The two cells of a text in the sketch."""
    return [F.pmod(digest, F.lit(cells)), F.pmod(F.xxhash64(digest), F.lit(cells))]


def crowded_cells(digests: DataFrame, cells: int) -> DataFrame:
    """Cells of the counting Bloom filter with two texts or more, as bitmaps (``block``, ``bits``).

    Every task counts its own cells before the counts are merged, so a text that
    fills a third of the table sends two rows per task.
    """
    counted = digests.select(F.explode(F.array(*_cells(F.col("digest"), cells))).alias("cell")).groupBy("cell").count()
    return (counted.where("count > 1").groupBy(F.bitmap_bucket_number("cell").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))


def possible_repeats(rows: DataFrame, crowded: DataFrame, cells: int) -> DataFrame:
    """Rows whose text (``digest``) may occur elsewhere; all others are unique for certain."""
    for cell in _cells(F.col("digest"), cells):
        place = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        rows = (rows.withColumn("block", F.bitmap_bucket_number(cell)).join(F.broadcast(crowded), "block")
                .where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("block", "bits"))
    return rows


def first_of_repeats(texts: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Possible repeats, and those of them that have the least id of their text.

    ``texts`` has ``doc_id`` and ``text``, ``digests`` has ``doc_id`` and ``digest``.
    """
    count = digests.count()
    cells = min(MOST_CELLS, 1 << max(15, (CELLS_PER_TEXT * count).bit_length()))
    crowded = written(crowded_cells(digests, cells), "sketch")
    possible = possible_repeats(digests, crowded, cells)
    whole = possible_repeats(texts.withColumn("digest", F.xxhash64("text")), crowded, cells)
    least = whole.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    return possible, least.select("doc_id", F.xxhash64("text").alias("digest"))


def failed_filters(docs: DataFrame, filters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` of every document: a bit for each filter, the last for repeats."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    failed = F.lit(0)
    for i, fails in enumerate(filters.values()):
        failed = failed + F.when(fails(F.col("text")), 1 << i).otherwise(0)
    facts = written(texts.select("doc_id", "part", F.xxhash64("text").alias("digest"), failed.alias("failed")), "filters")
    possible, first = first_of_repeats(texts.select("doc_id", "text"), facts.select("doc_id", "digest"))
    later = (possible.where("doc_id is not null").join(first, ["doc_id", "digest"], "left_anti")
             .select("doc_id", "digest").distinct().withColumn("repeated", F.lit(1 << len(filters))))
    return (facts.join(later, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("failed") + F.coalesce("repeated", F.lit(0))).alias("failed")))


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Effects of every filter at every step of every order, for each part of the corpus.

    ``docs`` has ``doc_id``, ``text`` (NULL: empty) and ``source``, whose values are
    the parts (NULL: an empty string). ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. ``filters`` maps letters to conditions that a failing text meets; the
    letter E is added for texts that a document with a smaller id has too. A
    document without an id neither fails E nor makes others fail it.

    Returns for each part, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by its filter, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing no other filter), removed ones labelled good and toxic
    (``good_lost``, ``toxic_lost``), and ``shapley``, the filter's removals over all
    orders. An empty table has no parts and gives no rows.
    """
    filters = filters or word_filters()
    letters = [*filters, REPEATED]
    sets = 1 << len(letters)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    counts = (failed_filters(docs, filters).join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("bad").alias("bad")))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "bad")).alias("counts"))

    def passing(what: str) -> Column:
        """For every set of filters, the documents that pass all of it."""
        return F.transform(F.sequence(F.lit(0), F.lit(sets - 1)), lambda chosen: F.aggregate(
            F.filter("counts", lambda c: c["failed"].bitwiseAND(chosen) == 0), F.lit(0).cast("long"),
            lambda total, c: total + c[what]))

    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": 1 << letters.index(letter),
              "before": sum(1 << letters.index(x) for x in order[:i])}
             for order in permutations(letters) for i, letter in enumerate(order)]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")
    at = lambda counted, chosen: F.get(counted, chosen)
    lost = lambda counted: at(counted, F.col("before")) - at(counted, F.col("before") + F.col("bit"))

    def all_orders(letter: int) -> Column:
        """Removals by a filter over all orders: each set of others comes first in so many of them."""
        total = F.lit(0).cast("long")
        for s in range(sets):
            if not s >> letter & 1:
                orders = factorial(s.bit_count()) * factorial(len(letters) - 1 - s.bit_count())
                total = total + orders * (F.get("docs", F.lit(s)) - F.get("docs", F.lit(s | 1 << letter)))
        return total

    shares = F.map_from_arrays(F.array(*[F.lit(1 << i) for i in range(len(letters))]),
                               F.array(*[all_orders(i) for i in range(len(letters))]))
    everything = F.lit(sets - 1)
    removed = lost(F.col("docs"))
    return (parts.select("part", *[passing(w).alias(w) for w in ("docs", "good", "bad")])
            .withColumn("shares", shares)
            .select("*", F.inline(listed))
            .select("part", "filter_order", "step",
                    at(F.col("docs"), F.col("before") + F.col("bit")).alias("kept"), removed.alias("removed"),
                    (at(F.col("docs"), F.lit(0)) - at(F.col("docs"), F.col("bit")) - removed).alias("redundant"),
                    (at(F.col("docs"), everything - F.col("bit")) - at(F.col("docs"), everything)).alias("unique_fails"),
                    lost(F.col("good")).alias("good_lost"), lost(F.col("bad")).alias("toxic_lost"),
                    F.element_at("shares", F.col("bit")).alias("shapley")))
