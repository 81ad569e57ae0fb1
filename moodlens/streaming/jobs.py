"""Incremental jobs over file streams of the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import labels as L
from moodlens.operators import videos as V
from moodlens.operators.cleaning import TextCleaner
from moodlens.session import materialize
from moodlens.streaming.changelog import DELETED_COL, batch_writer, current, run_available

SNAPSHOT_VALUE_COLUMNS = [c for c in V.SNAPSHOT_COLUMNS if c != "video_id"] + ["n_snapshots"]
CAPTION_VALUE_COLUMNS = [c for c in V.CAPTION_COLUMNS if c != "video_id"]


def ingest_corpus(posts: DataFrame, cleaner: TextCleaner, sink: str, checkpoint: str) -> None:
    """Append each new (clean_text, category) pair of a post stream, cleaned, to ``sink``.

    Pairs already seen (in any earlier micro-batch) are dropped by the state store, so
    the sink holds every usable pair exactly once. No watermark: late rows are kept.
    """
    valid = posts.select("clean_text", L.exact_category(F.col("category")).alias("category")).where(
        F.col("clean_text").isNotNull() & F.col("category").isNotNull()
    )
    new_pairs = valid.dropDuplicates(["clean_text", "category"])
    cleaned = new_pairs.withColumn("clean", cleaner.clean(F.col("clean_text"))).where(
        F.col("clean").isNotNull()
    )
    writer = cleaned.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, checkpoint)


def upsert_snapshots(snapshots: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the newest snapshot per video (and its distinct snapshot times) in state;
    upsert every changed video into the changelog ``sink``."""
    state = V.snapshot_state(snapshots)
    writer = state.writeStream.outputMode("update").foreachBatch(
        batch_writer(sink, lambda b, _: V.snapshot_rows(b))
    )
    run_available(writer, checkpoint)


def current_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, ["video_id"], SNAPSHOT_VALUE_COLUMNS)


def upsert_captions(captions: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the winning attempt per video in state; upsert changed videos into ``sink``."""
    state = V.caption_state(captions)
    writer = state.writeStream.outputMode("update").foreachBatch(
        batch_writer(sink, lambda b, _: V.caption_rows(b))
    )
    run_available(writer, checkpoint)


def current_captions(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, ["video_id"], CAPTION_VALUE_COLUMNS)


def _follow_descriptions(captions: DataFrame, cleaner: TextCleaner, derive: Callable[[DataFrame], DataFrame],
                         columns: Sequence[str], sink: str, checkpoint: str) -> None:
    """Upsert what ``derive`` makes of each video's current cleaned description into ``sink``.

    A video whose new description gives nothing is marked deleted. Metadata plays no part
    here: readers join the newest, so it may arrive before or after the description.
    """
    def to_rows(batch: DataFrame, _epoch: int) -> DataFrame:
        # Written once: every use of the batch itself would update the stream's state again.
        rows = materialize(V.caption_rows(batch), "described-batch")
        described = rows.where(F.col("error").isNull()).select("video_id", "caption_id", "object", "summary")
        derived = derive(V.clean_descriptions(described, cleaner)).select(
            "video_id", *columns, F.lit(False).alias(DELETED_COL))
        changed = rows.select("video_id").join(derived, "video_id", "left")
        return changed.withColumn(DELETED_COL, F.coalesce(DELETED_COL, F.lit(True)))

    writer = V.caption_state(captions).writeStream.outputMode("update").foreachBatch(batch_writer(sink, to_rows))
    run_available(writer, checkpoint)


def _of_counted_videos(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows of the videos whose newest snapshot has all engagement counts."""
    return rows.join(V.with_counts(V.latest_snapshots(snapshots)), "video_id", "left_semi")


TERM_COLUMNS = ["caption_id", "object_terms"]
SCORE_COLUMNS = ["caption_id", "prediction", "sentiment", "probability"]


def track_object_terms(captions: DataFrame, cleaner: TextCleaner, sink: str, checkpoint: str) -> None:
    """Maintain each video's current object-term set as its captions arrive.

    A newer successful caption replaces the video's terms; counts are computed over the
    current sets (``current_object_terms``), so a replaced caption contributes nothing.
    """
    _follow_descriptions(captions, cleaner, lambda prepared: prepared, TERM_COLUMNS, sink, checkpoint)


def current_object_terms(spark: SparkSession, sink: str, snapshots: DataFrame) -> DataFrame:
    return _of_counted_videos(current(spark, sink, ["video_id"], TERM_COLUMNS), snapshots)


def score_stream(captions: DataFrame, cleaner: TextCleaner, scorer: Callable[[DataFrame], DataFrame], sink: str,
                 checkpoint: str) -> None:
    """Score each video's current caption as it arrives; rescoring replaces the old score.

    ``scorer`` adds prediction, sentiment and probability to rows with cleaned text.
    """
    _follow_descriptions(captions, cleaner, scorer, SCORE_COLUMNS, sink, checkpoint)


def current_scores(spark: SparkSession, sink: str, snapshots: DataFrame) -> DataFrame:
    return _of_counted_videos(current(spark, sink, ["video_id"], SCORE_COLUMNS), snapshots)
