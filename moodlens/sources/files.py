"""Readers and writers for exchanged files (headed CSV, JSON records, columnar tables).

Writers never swallow errors: a failed write raises to the caller.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields that stand for a missing value in text files, besides empty ones. Case and blanks matter.
NULL_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV; fields with commas, quotes or newlines are quoted with doubled quotes."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def known(field: Column) -> Column:
    """A text field, or null where it is empty or one of ``NULL_MARKERS``."""
    return F.when(~field.isin("", *NULL_MARKERS), field)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Headed CSV with the options ``write_csv`` uses; types inferred unless a schema is given.

    Multi-line records cannot be split inside a file, so convert large inputs to a
    columnar table once and read that.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select([known(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The records of a headed CSV export as columns of ``schema``, and those that can't be read so.

    Columns are found by name, in any order, and others are left out; a missing one is an error.
    Every field is read as text first, so a missing value is told from a text before its type
    matters, and no type depends on what the other rows hold. Records with a field that doesn't
    fit its type come back apart, as text.
    """
    text = spark.read.options(**CSV_OPTIONS).csv(path)
    fields = text.select([known(F.col(f"`{f.name}`")).alias(f.name) for f in schema])
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema if f.dataType != T.StringType()}
    unfit = reduce(or_, [F.col(c).isNotNull() & value.isNull() for c, value in typed.items()], F.lit(False))
    return fields.where(~unfit).withColumns(typed), fields.where(unfit)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines with typed fields (numbers stay numbers, arrays stay arrays)."""
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
