"""Document fingerprints that follow the edit distance: order min-hashing.

A text is a sequence of overlapping word pairs. Each pair is numbered by its
occurrence in the text and hashed; the hash assigns it to one of 64 slots. From
each slot the two pairs with the least hashes are taken in the order in which
the text has them, and that tuple is hashed. Two texts agree in a slot only if
they share both pairs in the same order, so moved passages count as changes.

Everything is column expressions. Sorting packed integers puts equal pairs, and
later the pairs of a slot, next to each other, which takes the place of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.ranges import key_bounds, range_of

#: Low bits of a packed integer hold the position of a pair in its text.
POSITION_BITS = 30
SLOT_BITS = 6
TAKEN = 2
TUPLE_BITS = 26
WORD_GAP = "[ \\t\\n\\x0B\\f\\r]+"

POSITION = (1 << POSITION_BITS) - 1


def hash_part(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, POSITION_BITS)


def slot_part(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - SLOT_BITS)


def packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position)


def occurrence(pairs: Column, pair: Column, at: Column) -> Column:
    """Number of equal pairs before this one, in an array that has them side by side."""
    same = lambda back: hash_part(F.get(pairs, at - back)).eqNullSafe(hash_part(pair))
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(POSITION_BITS))])
    further = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
    return F.when(~same(F.lit(1)), 0).when(~same(F.lit(2)), 1).otherwise(further)


def with_signature(frame: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the signature of a text column: an array with one number per filled slot.

    Texts of any length have one: a text with few words fills few slots. A NULL
    text counts as empty. Each step is a column of its own so that arrays are
    built once and not once for each element.
    """
    a, b, c, d, e = (f"_{out_col}_{i}" for i in range(5))
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_GAP)
    frame = frame.withColumn(a, words)
    frame = frame.withColumn(b, F.sort_array(F.transform(a, lambda word, i: packed(
        F.xxhash64(word, F.get(F.col(a), i + 1)), i.cast("long")))))
    frame = frame.withColumn(c, F.sort_array(F.transform(b, lambda pair, i: packed(
        F.xxhash64(hash_part(pair), occurrence(F.col(b), pair, i)), pair.bitwiseAND(F.lit(POSITION))))))
    frame = frame.withColumn(d, F.filter(c, lambda x, i: ~slot_part(
        F.get(F.col(c), i - TAKEN)).eqNullSafe(slot_part(x))))

    def tuple_of(x: Column, i: Column) -> Column:
        after = F.get(F.col(d), i + 1)
        first, second = x.bitwiseAND(F.lit(POSITION)), after.bitwiseAND(F.lit(POSITION))
        pair = (F.when(~slot_part(after).eqNullSafe(slot_part(x)), F.xxhash64(hash_part(x)))
                .when(first < second, F.xxhash64(hash_part(x), hash_part(after)))
                .otherwise(F.xxhash64(hash_part(after), hash_part(x))))
        number = F.shiftleft(slot_part(x), TUPLE_BITS).bitwiseOR(F.shiftrightunsigned(pair, 64 - TUPLE_BITS))
        return F.when(~slot_part(F.get(F.col(d), i - 1)).eqNullSafe(slot_part(x)), number)

    frame = frame.withColumn(e, F.transform(d, tuple_of))
    return frame.withColumn(out_col, F.filter(e, lambda x: x.isNotNull())).drop(a, b, c, d, e)


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits per filled slot."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots filled in either signature that agree, from 0 to 1."""
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, TUPLE_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b)))


def with_next(frame: DataFrame, key: str, carried: dict[str, str], order: Column) -> DataFrame:
    """Add columns of the next row by descending key; the last row is followed by the first.

    ``carried`` names the new columns and their sources. Rows are dealt to even
    key ranges. The greatest key of a range also goes to the range above it,
    whose last row it follows. Ties are taken by ``order``; NULL keys come last.
    """
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = key_bounds(frame, key, 8 * partitions)
    own = F.struct(range_of(F.col(key), bounds).alias("range"), F.lit(False).alias("guest"))
    above = F.struct(((own["range"] + 1) % max(1, len(bounds))).alias("range"), F.lit(True).alias("guest"))
    is_bound = F.array_contains(F.array(*[F.lit(b) for b in bounds]), F.col(key)) if bounds else F.lit(True)
    placed = frame.withColumn("_place", F.explode(F.when(is_bound, F.array(own, above)).otherwise(F.array(own))))
    window = (Window.partitionBy("_place.range")
              .orderBy("_place.guest", F.col(key).desc_nulls_last(), order))
    following = placed.withColumns({new: F.lead(source).over(window) for new, source in carried.items()})
    return following.where(~F.col("_place.guest")).drop("_place")
