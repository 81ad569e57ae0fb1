"""Imports CSV exports into the typed tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import corpus as C
from moodlens.sources.files import read_typed_csv, write_table
from moodlens.sources.tables import SCHEMAS, read_table, table_path

LABELLED = ("tweet_posts", "forum_comments", "business_reviews")


def import_tables(spark: SparkSession, exports: Mapping[str, str], folder: str) -> dict[str, int]:
    """Write a table to ``folder`` for each headed CSV export; ``exports`` has their paths by table.

    Labelled posts, comments and reviews, video metadata and human summaries are imported alike,
    and ``folder`` can then be given to any job. Returns how many records of each export couldn't
    be read; these lie in ``folder`` as text, under the table's name with ``_rejected``. A table
    that exists already is an error. One task reads a file, as records may have line breaks, so
    export large tables as many files.
    """
    rejected = {}
    for name, path in exports.items():
        typed, unfit = read_typed_csv(spark, path, SCHEMAS[name])
        write_table(typed, table_path(folder, name), mode="error")
        write_table(unfit, table_path(folder, f"{name}_rejected"), mode="error")
        rejected[name] = spark.read.schema(unfit.schema).parquet(table_path(folder, f"{name}_rejected")).count()
    return rejected


def import_csv_sources(spark: SparkSession, exports: Mapping[str, str], folder: str) -> DataFrame:
    """Import the labelled posts, comments and reviews; a row per record, as it was exported."""
    import_tables(spark, {name: exports[name] for name in LABELLED}, folder)
    return C.labelled_texts(*[read_table(spark, folder, name) for name in LABELLED])
