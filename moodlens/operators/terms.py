"""Object-term mention counts over prepared videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.operators.ranking import global_rank, top_k

def rank_order():
    return [F.col("n_videos").desc(), F.col("term").asc()]


def term_counts(prepared: DataFrame) -> DataFrame:
    """Videos mentioning each term (terms are already distinct within a video)."""
    terms = prepared.select(F.explode("object_terms").alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_videos"))


def object_frequencies(prepared: DataFrame) -> DataFrame:
    return global_rank(term_counts(prepared), rank_order(), "rank")


def top_terms(prepared: DataFrame, k: int = 20) -> DataFrame:
    return top_k(term_counts(prepared), rank_order(), k, "rank").select("term", "n_videos", "rank")


def distinct_terms(prepared: DataFrame) -> DataFrame:
    return prepared.select("video_id", "object_terms", F.size("object_terms").cast("int").alias("n_terms"))


def frequencies_by_class(prepared_scored: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Per (class, term): videos of that class mentioning the term, and their share."""
    per_class = prepared_scored.groupBy(class_col).agg(F.count(F.lit(1)).alias("_videos"))
    pairs = prepared_scored.select(class_col, F.explode("object_terms").alias("term"))
    counts = pairs.groupBy(class_col, "term").agg(F.count(F.lit(1)).alias("n_videos"))
    return counts.join(F.broadcast(per_class), class_col).select(
        class_col, "term", "n_videos", (F.col("n_videos") / F.col("_videos")).alias("share")
    )


def approx_top_terms(prepared: DataFrame, k: int = 20, max_items: int = 262_144) -> DataFrame:
    """Top-k terms estimated by a frequent-items sketch instead of an exact count per term.

    Each task keeps at most ``max_items`` counters and the sketches merge across tasks,
    so memory is bounded whatever the number of distinct terms. The count error is at
    most about 3.5 / ``max_items`` of all term mentions.
    """
    terms = prepared.select(F.explode("object_terms").alias("term"))
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("n_videos_est")
    )
