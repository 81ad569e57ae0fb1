"""Engagement by predicted sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.stats import STAT_COLUMNS, approx_quartiles, finish_quartiles
from moodlens.operators.statistics import describe
from moodlens.operators.videos import COUNT_COLUMNS


def decode_with_index(scored: DataFrame, index: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add ``sentiment``: the class name whose fitted label equals the prediction.

    ``index`` is the label index (at most one row per class, so it is broadcast).
    """
    names = F.broadcast(index.select(F.col("label").alias("_label"), F.col("name").alias("sentiment")))
    return scored.join(names, F.col(prediction_col) == F.col("_label"), "left").drop("_label")


def _long(scored: DataFrame, measures: Sequence[str], class_col: str) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    return scored.select(class_col, stacked.alias("m")).select(class_col, "m.measure", "m.value")


def sentiment_distribution(scored: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Videos per non-null class and their share of all classified videos."""
    counts = scored.where(F.col(class_col).isNotNull()).groupBy(class_col).agg(
        F.count(F.lit(1)).alias("n_videos")
    )
    total = F.sum("n_videos").over(Window.partitionBy())
    return counts.select(class_col, "n_videos", (F.col("n_videos") / total).alias("share"))


def engagement_stats(scored: DataFrame, classes: Sequence[str] | None = None,
                     measures: Sequence[str] = COUNT_COLUMNS, class_col: str = "sentiment") -> DataFrame:
    """n, mean, std, min, quartiles and max of each measure per class, unrounded."""
    rows = scored if classes is None else scored.where(F.col(class_col).isin(list(classes)))
    rows = rows.where(F.col(class_col).isNotNull())
    stats = describe(_long(rows, measures, class_col), "value", [class_col, "measure"])
    return stats.select(class_col, "measure", "n", *STAT_COLUMNS)


def engagement_report(scored: DataFrame, classes: Sequence[str] = ("positive", "negative"),
                      measures: Sequence[str] = COUNT_COLUMNS, class_col: str = "sentiment",
                      digits: int = 2) -> DataFrame:
    """Per (class, measure): videos of the class and statistics rounded half to even."""
    rows = scored.where(F.col(class_col).isin(list(classes)))
    stats = describe(_long(rows, measures, class_col), "value", [class_col, "measure"])
    return stats.select(
        class_col, "measure", F.col("n_rows").alias("n_videos"), *[F.bround(c, digits).alias(c) for c in STAT_COLUMNS]
    )


def approx_engagement_quantiles(scored: DataFrame, classes: Sequence[str] | None = None,
                                measures: Sequence[str] = COUNT_COLUMNS,
                                class_col: str = "sentiment") -> DataFrame:
    """Exact n and sketch-based quartiles (rank error within 1/10,000 of n) per class and measure."""
    rows = scored if classes is None else scored.where(F.col(class_col).isin(list(classes)))
    rows = rows.where(F.col(class_col).isNotNull())
    stats = _long(rows, measures, class_col).groupBy(class_col, "measure").agg(
        F.count("value").alias("n"), approx_quartiles(F.col("value")).alias("_quartiles")
    )
    return finish_quartiles(stats).select(class_col, "measure", "n", "q25", "q50", "q75")


def by_author(scored: DataFrame, authors: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Per (author, class): videos, total plays and total likes.

    Partial sums are combined map-side, so a creator owning a large share of the videos
    reaches the final aggregation as one partial row per task.
    """
    joined = scored.join(authors, "video_id")
    return joined.groupBy("author_handle", class_col).agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("playCount").cast("long").alias("total_plays"),
        F.sum("diggCount").cast("long").alias("total_likes"),
    )


def growth(snapshots: DataFrame) -> DataFrame:
    """What each video gained since its nearest earlier snapshot; copies count once.

    A gain is negative when a count fell and null when either count is missing. Videos
    with a single snapshot give no row.
    """
    gains = {"plays_gained": "playCount", "likes_gained": "diggCount", "comments_gained": "commentCount", "shares_gained": "shareCount"}
    earlier = Window.partitionBy("video_id").orderBy("scraped_at")
    single = snapshots.dropDuplicates(["video_id", "scraped_at"])
    compared = single.select(
        "video_id", "scraped_at", F.lag("scraped_at").over(earlier).alias("previous_scraped_at"),
        *[(F.col(c) - F.lag(c).over(earlier)).alias(name) for name, c in gains.items()],
    ).where(F.col("previous_scraped_at").isNotNull())
    days = (F.unix_micros("scraped_at") - F.unix_micros("previous_scraped_at")) / F.lit(86_400_000_000)
    return compared.select("video_id", "scraped_at", "previous_scraped_at", days.alias("days"), *gains, (F.col("plays_gained") / days).alias("plays_per_day"))


def drift(scored: DataFrame, sentiments: tuple[str, ...] = ("positive", "negative", "normal")) -> DataFrame:
    """Share of videos per sentiment and month; ``scored`` has ``month`` and ``sentiment``."""
    counts = scored.groupBy("month").agg(F.count(F.lit(1)).alias("n_month"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in sentiments])
    each = F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("n_videos")) for s in sentiments])
    return counts.select("month", "n_month", F.inline(each)).select("month", "sentiment", "n_videos", "n_month", (F.col("n_videos") / F.col("n_month")).alias("share"))
