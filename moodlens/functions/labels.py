"""Label encodings: star ratings, integer categories and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment class names by category value.
CLASS_NAMES = {1: "positive", -1: "negative", 0: "normal"}


def stars_to_polarity(stars: Column) -> Column:
    """-1 for ratings <= 2, 0 for 3, 1 for any other rating; null for null or NaN."""
    return (
        F.when(stars.isNull() | F.isnan(stars), F.lit(None).cast("int"))
        .when(stars <= 2, F.lit(-1))
        .when(stars == 3, F.lit(0))
        .otherwise(F.lit(1))
    )


def exact_category(value: Column) -> Column:
    """The label as an int when it is exactly -1, 0 or 1; otherwise (NaN included) null."""
    v = value.cast("double")
    return F.when(~F.isnan(v) & v.isin(-1.0, 0.0, 1.0), v.cast("int"))


def category_name(category: Column) -> Column:
    """positive, negative or normal for categories 1, -1, 0."""
    expr = F.lit(None).cast("string")
    for value, name in CLASS_NAMES.items():
        expr = F.when(category == value, F.lit(name)).otherwise(expr)
    return expr
