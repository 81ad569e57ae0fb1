"""Metrics against published confusion matrices, and descriptive statistics."""

import pytest
from pyspark.sql import functions as F
from moodlens.operators.statistics import describe

NAMES = {0: "positive", 1: "negative", 2: "normal"}


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v long")
    r = describe(df, "v").first()
    assert (r.n, r.mean, r.min, r.max) == (4, 4.0, 1.0, 10.0)
    assert r.std == pytest.approx(4.082483, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    one = describe(spark.createDataFrame([(5,)], "v long"), "v").first()
    assert one.std is None
    none = describe(spark.createDataFrame([], "v long"), "v").first()
    assert (none.n_rows, none.n, none.q50) == (0, 0, None)


def test_describe_splits_large_groups_and_keeps_their_quartiles(spark):
    many = spark.range(20_001).select(F.lit("many").alias("k"), (F.col("id") * 7919 % 20_001).alias("v"))
    hot = spark.range(5_000).select(F.lit("hot").alias("k"), F.when(F.col("id") < 4_000, 1).otherwise(F.col("id")).alias("v"))
    empty = spark.createDataFrame([("empty", None)], "k string, v long")
    df = many.unionByName(hot).unionByName(empty)
    want = {r.k: r.q for r in df.groupBy("k").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("q")).collect()}
    got = {r.k: [r.q25, r.q50, r.q75] for r in describe(df, "v", ["k"]).collect()}
    assert got == {**want, "empty": [None, None, None]}
