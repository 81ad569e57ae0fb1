"""Array-of-double vector expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length vectors; 0.0 when either is all zeros; null when either is null."""
    na = F.sqrt(dot(a, a))
    nb = F.sqrt(dot(b, b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(
        (na == 0) | (nb == 0), F.lit(0.0)
    ).otherwise(dot(a, b) / (na * nb))


def scale(v: Column, divisor: Column) -> Column:
    """Vector divided by a count; zeros when the count is 0."""
    return F.transform(v, lambda x: F.when(divisor > 0, x / divisor).otherwise(F.lit(0.0)))
