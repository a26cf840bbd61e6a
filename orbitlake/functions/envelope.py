"""Envelope encoding and decoding.

An envelope is one API response: a header (``info``) and an array of
position fixes (``positions``). A field of the wrong JSON type becomes NULL
while the rest of the record survives, and a bare ``NaN`` is a number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitlake import schemas

# Daily call quota of the position API; remaining credits are counted from it.
DAILY_QUOTA = 1000

_PARSE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

_NUMBER_KEYS = "|".join(schemas.FIX_FIELDS[:7])
# A name that is no text, or text in place of a number. Spark's reader would convert both.
# Both begin with the same quote, so the search passes over all other characters at once.
_MISTYPED = rf'"(?:satname"\s*:\s*+(?=[^"])|(?:{_NUMBER_KEYS})"\s*:\s*+(?="))'
# Only these can hold such values: a name that is no text, and text that Spark takes for a number.
_ODD_NAME = r'"satname"\s*:\s*+(?!"|null)'
_ODD_NUMBERS = ('NaN"', 'INF"', 'Infinity"', "\\")
_QUOTED_NUMBER = rf'("(?:{_NUMBER_KEYS})":)"(NaN|-?Infinity)"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value) -> Column:
    """Message bytes as text; the bytes are read as UTF-8."""
    return _col(value).cast("string")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _only_object(text: Column, schema: str) -> Column:
    """Parse ``text`` when it is exactly one JSON object; NULL for anything else.

    The reader stops after the first value and ignores names it does not know, so
    the text is read as an array element between two marks. They hold a hash of the
    text: one that closes the array and goes on can't also bring the marks it lacks.
    """
    marked = schema.replace("struct<", "struct<_mark:string,", 1)

    def parsed(t: Column) -> Column:
        mark = F.xxhash64(t).cast("string")
        edge = F.concat(F.lit('{"_mark":"'), mark, F.lit('"}'))
        framed = F.from_json(F.concat(F.lit('{"element":['), edge, F.lit(","), t, F.lit(","), edge, F.lit("]}")),
                             f"element array<{marked}>", _PARSE_OPTIONS)
        return once(framed.getField("element"), lambda e: F.when(
            (F.size(e) == 3) & (F.get(e, 0)["_mark"] == mark) & (F.get(e, 2)["_mark"] == mark), F.get(e, 1)))

    return once(text, parsed)


def _without_mistyped(text: Column) -> Column:
    """The text with NULL for names that are no text and for text in place of numbers.

    The full search takes as long as parsing, so it is left to the few texts that a quick look finds.
    """
    odd = reduce(or_, [text.contains(end) for end in _ODD_NUMBERS], text.rlike(_ODD_NAME))
    return F.when(odd, F.regexp_replace(text, _MISTYPED, '$0null,"_":')).otherwise(text)


def _fixes_one_by_one(text: Column) -> Column:
    """Array of fixes in which elements that are no objects are NULL."""
    elements = _only_object(text, "struct<positions: array<variant>>").getField("positions")
    return F.transform(elements, lambda e: F.when(
        F.schema_of_variant(e).startswith("OBJECT"), F.from_json(e.cast("string"), schemas.FIX, _PARSE_OPTIONS)))


def parse_envelope(text) -> Column:
    """The envelope in JSON text; NULL when the text is not a JSON object.

    The reader gives up a whole array for one element that is no object. Such
    arrays, which are rare, are read again element by element.
    """
    typed = _without_mistyped(_col(text))
    return once(_only_object(typed, schemas.ENVELOPE.simpleString()), lambda e: F.when(e.isNotNull(), F.struct(
        e.getField("info").alias("info"),
        F.coalesce(e.getField("positions"), _fixes_one_by_one(typed)).alias("positions"))))


def encode_envelope(envelope) -> Column:
    """UTF-8 JSON bytes of an envelope, writing missing fields as explicit nulls."""
    e = _col(envelope)
    info = F.when(e.getField("info").isNotNull(), F.struct(
        *[e.getField("info").getField(f.name).alias(f.name) for f in schemas.HEADER.fields]))
    positions = F.transform(e.getField("positions"), lambda p: F.when(p.isNotNull(), F.struct(
        *[p.getField(name).alias(name) for name in schemas.FIX_FIELDS])))
    body = F.struct(info.alias("info"), positions.alias("positions"))
    text = F.to_json(body, {"ignoreNullFields": "false"})
    return F.encode(F.regexp_replace(text, _QUOTED_NUMBER, "$1$2"), "UTF-8")


def remaining_credits(transactions, quota: int = DAILY_QUOTA) -> Column:
    """Calls left of the daily quota; negative when the quota is exceeded."""
    return F.lit(quota) - _col(transactions)


def object_keys(text) -> Column:
    """Top-level keys of a JSON object; NULL for anything else."""
    return F.map_keys(_only_object(_col(text), "map<string,string>"))
