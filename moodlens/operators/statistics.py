"""Exact descriptive statistics per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.stats import QUARTILES
from moodlens.operators.ranking import running_total
from moodlens.session import materialize


def quartiles(rows: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Exact quartiles of ``value`` per ``keys``, nulls left out.

    They interpolate linearly at position (n - 1) * share between ordered values, so 1, 2,
    3, 10 give 1.75, 2.5 and 4.75. Values are counted, then found by running totals of the
    counts, so no task holds a whole group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_total(counts, [F.col(value)], F.col("_n"), keys)

    def value_at(position):
        here = (F.col("before") <= position) & (position < F.col("before") + F.col("_n"))
        return F.max(F.when(here, F.col(value)))

    columns = []
    for name, share in QUARTILES.items():
        position = (F.col("total") - 1) * F.lit(share)
        low, high = F.floor(position), F.ceil(position)
        between = (high - position) * value_at(low) + (position - low) * value_at(high)
        columns.append(F.when(low == high, value_at(low)).otherwise(between).alias(name))
    return placed.groupBy(*keys, "total").agg(*columns).drop("total")


def describe(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` (not null): n_rows, n, mean, sample std, min, quartiles and max of ``value``.

    ``n_rows`` counts all rows and ``n`` those with a value; the rest leaves nulls out. The
    std of one value is null. Without keys there is always one row, also for an empty table.
    """
    by = list(keys) or ["_all"]
    rows = materialize(df.withColumn("_all", F.lit(0)).select(*by, F.col(value).cast("double").alias("_value")), "values")
    v = F.col("_value")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
    )
    if not keys:
        stats = stats.withColumn("_all", F.lit(0))
    return stats.join(quartiles(rows, "_value", by), by, "left").drop("_all")
