"""Column expressions for all matches of a pattern in a text: their places and replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def between(text: Column, pattern: str) -> Column:
    """The parts of the text around the matches: one more than there are matches."""
    return F.split(text, pattern, -1)


def places(parts: Column, found: Column) -> Column:
    """``start``, ``end`` (exclusive, in characters) and ``value`` of each match."""
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["part"])
        end = start + F.length(x["value"])
        span = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), x["value"].alias("value"))
        return F.struct(end.cast("bigint").alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(parts, F.lit(1), F.size(found)), found, lambda part, value: F.struct(part.alias("part"), value.alias("value")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(pairs, start, add, lambda done: done["spans"]))


def replaced(parts: Column, values: Column) -> Column:
    """The text again, with ``values`` in place of the matches."""
    return F.array_join(F.zip_with(parts, F.concat(values, F.array(F.lit(""))), lambda part, value: F.concat(part, value)), "")
