"""Mixing sources of a corpus to target weights, with column expressions alone.

Every document has a fixed hash. A source that is to give a share of its words
gives the documents below a hash threshold, so a larger budget takes what a
smaller one took and more. The thresholds come from histograms of the words by
source and hash bucket: only the bucket in which a budget ends is cut into finer
ones, until it holds one document. Nothing is sorted, and no task needs a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.ranges import key_bounds, range_of
from orbitlake.llm.tables import WORD, written

#: Bits of the hash in use, and those that each histogram looks at.
HASH_BITS, STEP_BITS = 60, 12
MOST_COPIES = 2


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, number of words (``size``) and ``place``, a fixed hash of the document."""
    place = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)))
    return docs.select("doc_id", "source", words.cast("long").alias("size"), place.alias("place"))


def with_cycled_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give the sources, in order of their code points and NULL last, the weights in turn.

    The order is found range by range, so many sources need not meet in one task.
    """
    ranges = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = key_bounds(sources, "source", ranges)
    ranged = sources.withColumn("_range", F.when(F.col("source").isNull(), len(bounds)).otherwise(
        range_of(F.col("source"), bounds)))
    # One row per range.
    before = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy("source")) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (ranged.join(before, "_range").withColumn("weight", F.get(listed, (rank % len(weights)).cast("int")))
            .drop("_range", "_before"))


def with_targets(sources: DataFrame, share: float, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt to the sources by ``weight``.

    A source gives at most ``most_copies`` times its ``source_size``; what it can't
    give is dealt to the others by weight. Each pass finds the sources that are full
    at the present rate and raises the rate for the rest, until no more become full.
    """
    limit = F.col("source_size") * most_copies
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        over = F.col("weight") * rate >= limit
        given, weight, count = sources.agg(
            F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if count == full or not weight:
            break
        rate, full = (budget - (given or 0)) / weight, count
    return sources.withColumn("target", F.least(F.col("weight") * rate, limit.cast("double")) if weight else limit.cast("double"))


def with_thresholds(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies``, ``below``, ``until`` and ``part`` to the sources: all their documents
    are taken ``copies`` times, those with a ``place`` under ``below`` once more, and
    of the one between ``below`` and ``until``, in which the budget ends, that part.
    """
    size = F.col("source_size")
    copies = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)
    # The bucket in which the budget ends: its first place, width and words, the words
    # still to take from it, and whether it holds several documents.
    state = written(sources.withColumn("copies", copies.cast("int")).select(
        "*", F.lit(0).cast("long").alias("below"), F.lit(1 << HASH_BITS).alias("_width"), size.alias("_words"),
        F.least(F.col("target") - F.col("copies") * size, size.cast("double")).alias("_left"),
        F.lit(True).alias("_many")), "mix")
    kept = sources.columns + ["copies"]
    bucket = ["below", "_width", "_words", "_left", "_many"]
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        going = state.where("_many and _left > 0").select(F.col("source").alias("_source"), "_left", "below", "_width")
        if going.isEmpty():
            break
        place = F.col("place")
        inside = documents.where("size > 0").join(going, F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftright(place, bits + STEP_BITS) == F.shiftright("below", bits + STEP_BITS)))
        counted = inside.groupBy("source", "_left", F.shiftright(place, bits).alias("_at")).agg(
            F.sum("size").alias("_words"), (F.min(place) < F.max(place)).alias("_many"))
        # A source has at most 4,096 buckets here.
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_at"))
        end = F.struct(F.shiftleft("_at", bits).alias("below"), F.lit(1 << bits).alias("_width"), "_words",
                       (F.col("_left") - F.col("_upto") + F.col("_words")).alias("_left"), "_many")
        found = (counted.withColumn("_upto", upto).where("_upto >= _left")
                 .groupBy(F.col("source").alias("_source")).agg(F.min_by(end, "_at").alias("_end")))
        joined = state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
        state = written(joined.select(*kept, *[F.coalesce(F.col("_end")[c], F.col(c)).alias(c) for c in bucket]), "mix")
    return state.select(*kept, "below", (F.col("below") + F.col("_width")).alias("until"),
                        F.when(F.col("_words") > 0, F.col("_left") / F.col("_words")).otherwise(0.0).alias("part"))


def mixed(docs: DataFrame, weights: list[int], share: float) -> DataFrame:
    """Words that a mix takes of every document, ``share`` times the corpus in all.

    ``docs`` has ``doc_id``, ``text`` (NULL: no words) and ``source``. The sources, in
    order of their code points and NULL last, weigh ``weights`` in turn. Returns
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words that the mix is to
    take of the source) and ``taken`` (words that it takes of the document): once or
    twice the size for most. The document in which a source's budget ends gives its
    first words only, and equal rows there share what is left. The mix is the same on
    every run, and a larger target keeps all that a smaller one took.
    """
    documents = written(sizes(docs), "sizes")
    sources = written(documents.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = with_thresholds(documents, with_targets(written(with_cycled_weights(sources, weights), "sources"), share))
    rule = targets.select(F.col("source").alias("_source"), "source_size", "target", "copies", "below", "until", "part")
    # Spark sends the rules to all tasks when they are small and splits a hot source when not.
    again = F.when(F.col("place") < F.col("below"), F.col("size")).when(
        F.col("place") < F.col("until"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(0)
    return (documents.join(rule, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies") + again).alias("taken")))
