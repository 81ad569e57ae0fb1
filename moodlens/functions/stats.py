"""Sketched quartiles and the names of descriptive statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STAT_COLUMNS = ("mean", "std", "min", *QUARTILES, "max")


def approx_quartiles(value: Column, accuracy: int = 10_000) -> Column:
    """Quartiles within rank error 1/accuracy of n, from a bounded-memory sketch."""
    return F.percentile_approx(value.cast("double"), list(QUARTILES.values()), accuracy)


def finish_quartiles(df: DataFrame, source: str = "_quartiles") -> DataFrame:
    """Lift an array of quartiles into columns."""
    return df.withColumns({name: F.col(source)[i] for i, name in enumerate(QUARTILES)}).drop(source)
