"""Table audits: null counts and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_counts(df: DataFrame, table: str, per_column) -> DataFrame:
    """One aggregate pass over ``df``; then one row per column."""
    cols = df.columns
    aggs = [per_column(c).alias(f"_c{i}") for i, c in enumerate(cols)]
    summary = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("value"))
                  for i, c in enumerate(cols)])
    )
    return summary.select(F.lit(table).alias("table_name"), "n_rows", stacked.alias("s")).select(
        "table_name", "s.column_name", F.col("s.value"), "n_rows"
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows where the column is null, and the table's row count."""
    parts = [
        _unpivot_counts(df, name, lambda c: F.count_if(F.col(c).isNull())).withColumnRenamed(
            "value", "n_null"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "n_null", "n_rows")


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, top-level column): Spark SQL type, non-null values and row count."""
    parts = []
    for name, df in tables.items():
        types = F.create_map(
            *[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]
        )
        counted = _unpivot_counts(df, name, lambda c: F.count(F.col(c))).withColumnRenamed(
            "value", "n_non_null"
        )
        parts.append(counted.withColumn("data_type", types[F.col("column_name")]))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "data_type", "n_non_null", "n_rows"
    )
