"""Reports on small made-up rows with known answers."""

from pyspark.sql import functions as F

from moodlens.operators import corpus as C
from moodlens.operators import engagement as EG


def test_length_profile(spark):
    flags = ", ".join(f"in_{s} boolean" for s in C.SOURCES)
    rows = [(" ".join("abcdefghijklmnop"[:n]), 1, True, False, n == 10) for n in (1, 2, 3, 10)]
    got = {r.source: r for r in C.length_profile(spark.createDataFrame(rows, f"clean string, category int, {flags}"), 2).collect()}
    assert set(got) == {C.SOURCES[0], C.SOURCES[2]}
    r = got[C.SOURCES[0]]
    assert (r.n_rows, r["mean"], r["min"], r.q25, r.q50, r["max"], r.n_over_window, r.n_at_max) == (4, 4.0, 1, 1.75, 2.5, 10, 2, 1)


def test_growth_between_snapshots(spark):
    rows = [(1, 0, 10, None), (1, 0, 10, None), (1, 36, 40, 4), (1, 60, 30, 5), (2, 0, 1, 1)]
    made = spark.createDataFrame(rows, "video_id long, hour int, playCount long, diggCount long").select(
        "*", F.timestamp_seconds(F.col("hour") * 3600).alias("scraped_at"), F.lit(1).cast("long").alias("commentCount"), F.lit(1).cast("long").alias("shareCount")
    )
    got = EG.growth(made).orderBy("scraped_at").collect()
    assert [(r.video_id, r.days, r.plays_gained, r.likes_gained, r.plays_per_day) for r in got] == [(1, 1.5, 30, None, 20.0), (1, 1.0, -10, 1, -10.0)]


def test_drift_fills_missing_sentiments(spark):
    rows = [("2023-01-01", "positive"), ("2023-01-01", "positive"), ("2023-01-01", "normal"), ("2023-03-01", "negative")]
    got = {(r.month, r.sentiment): (r.n_videos, r.n_month) for r in EG.drift(spark.createDataFrame(rows, "month string, sentiment string")).collect()}
    assert got[("2023-01-01", "positive")] == (2, 3) and got[("2023-01-01", "negative")] == (0, 3) and len(got) == 6
