"""Video metadata snapshots and describer attempts: current rows per video and audits.

Every per-video reduction is a single ``groupBy(video_id)`` whose aggregates (max of a
struct, counts) are associative, so Spark combines them map-side, batches can be merged in
any order, and the snapshot and caption sides of a join arrive partitioned the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.operators.cleaning import TextCleaner

SNAPSHOT_COLUMNS = (
    "video_id", "author_handle", "file_name", "webVideoUrl", "createTime", "scraped_at",
    "playCount", "diggCount", "commentCount", "shareCount", "duration_s",
)
CAPTION_COLUMNS = (
    "video_id", "caption_id", "model_name", "described_at", "object", "summary", "error",
    "n_attempts",
)
COUNT_COLUMNS = ("playCount", "commentCount", "diggCount", "shareCount")


def _snapshot_struct(df: DataFrame):
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("video_id", "scraped_at")]
    return F.struct(F.col("scraped_at"), *[F.col(c) for c in rest])


def snapshot_state(snapshots: DataFrame) -> DataFrame:
    """Per video: the newest snapshot (as a struct) and the set of snapshot times seen.

    The state merges exactly with a later batch (``merge_snapshot_state``): newest wins
    and repeated deliveries of one snapshot are counted once.
    """
    return snapshots.groupBy("video_id").agg(
        F.max(_snapshot_struct(snapshots)).alias("latest"),
        F.collect_set("scraped_at").alias("scraped_times"),
    )


def combine_snapshot_states(states: DataFrame) -> DataFrame:
    """One state per video from the states of several batches."""
    return states.groupBy("video_id").agg(
        F.max("latest").alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("scraped_times"))).alias("scraped_times"),
    )


def merge_snapshot_state(current: DataFrame, batch_state: DataFrame) -> DataFrame:
    return combine_snapshot_states(current.unionByName(batch_state))


def snapshot_rows(state: DataFrame) -> DataFrame:
    """The current-video table from a snapshot state."""
    cols = [F.col("video_id")] + [
        F.col(f"latest.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "video_id"
    ]
    return state.select(*cols, F.size("scraped_times").cast("long").alias("n_snapshots"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per video from its newest snapshot, with the count of distinct snapshots."""
    return snapshot_rows(snapshot_state(snapshots))


def _attempt_struct():
    """Orders attempts: any success above any failure, then newest, then highest id."""
    return F.struct(
        F.col("result").isNotNull().alias("ok"),
        F.col("described_at"),
        F.col("caption_id"),
        F.col("model_name"),
        F.col("result.object").alias("object"),
        F.col("result.summary").alias("summary"),
        F.when(F.col("result").isNull(), F.col("error")).alias("error"),
    )


def caption_state(captions: DataFrame) -> DataFrame:
    """Per video: the winning attempt and the number of attempts (mergeable by max and sum)."""
    return captions.groupBy("video_id").agg(
        F.max(_attempt_struct()).alias("best"), F.count(F.lit(1)).alias("n_attempts")
    )


def combine_caption_states(states: DataFrame) -> DataFrame:
    """One state per video from the states of several batches."""
    return states.groupBy("video_id").agg(
        F.max("best").alias("best"), F.sum("n_attempts").alias("n_attempts")
    )


def merge_caption_state(current: DataFrame, batch_state: DataFrame) -> DataFrame:
    return combine_caption_states(current.unionByName(batch_state))


def caption_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "video_id",
        *[F.col(f"best.{c}").alias(c) for c in
          ("caption_id", "model_name", "described_at", "object", "summary", "error")],
        F.col("n_attempts").cast("long").alias("n_attempts"),
    )


def caption_upsert(captions: DataFrame) -> DataFrame:
    """One current description per video: latest success, else latest failure."""
    return caption_rows(caption_state(captions))


def latest_success(captions: DataFrame) -> DataFrame:
    """Per video with a successful attempt: that attempt's id, time, object and summary."""
    ok = captions.where(F.col("result").isNotNull())
    best = ok.groupBy("video_id").agg(
        F.max(
            F.struct(
                "described_at", "caption_id", "model_name",
                F.col("result.object").alias("object"), F.col("result.summary").alias("summary"),
            )
        ).alias("c")
    )
    return best.select(
        "video_id",
        F.col("c.caption_id").alias("caption_id"),
        F.col("c.described_at").alias("described_at"),
        F.col("c.model_name").alias("model_name"),
        F.col("c.object").alias("object"),
        F.col("c.summary").alias("summary"),
    )


def pending_descriptions(snapshots: DataFrame, captions: DataFrame) -> DataFrame:
    """Videos with no successful attempt: failures so far and the latest error."""
    latest = latest_snapshots(snapshots).select("video_id", "file_name")
    attempts = captions.groupBy("video_id").agg(
        F.max(F.col("result").isNotNull()).alias("described"),
        F.count_if(F.col("result").isNull()).alias("n_failed"),
        F.max(
            F.when(F.col("result").isNull(), F.struct("described_at", "caption_id", "error"))
        ).alias("last_failure"),
    )
    joined = latest.join(attempts, "video_id", "left")
    return joined.where(~F.coalesce(F.col("described"), F.lit(False))).select(
        "video_id",
        "file_name",
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        F.col("last_failure.error").alias("last_error"),
    )


def due_for_model(snapshots: DataFrame, captions: DataFrame, model_name: str) -> DataFrame:
    """Videos that other models have described, but not ``model_name``: the file of the newest
    snapshot, and the latest successful description."""
    current = captions.where(F.col("result").isNotNull() & (F.col("model_name") == model_name)).select("video_id").distinct()
    old = latest_success(captions).select("video_id", "model_name", "object", "summary")
    files = latest_snapshots(snapshots).select("video_id", "file_name")
    return files.join(old, "video_id").join(current, "video_id", "left_anti")


def unpack_result(captions: DataFrame) -> DataFrame:
    """The describer's struct lifted to columns by field name."""
    return captions.select(
        "caption_id", "video_id",
        F.col("result.object").alias("object"), F.col("result.summary").alias("summary"),
        "error",
    )


def media_path(file_name, root: str = ""):
    """Root immediately followed by the file name, no separator added; null file gives null."""
    return F.concat(F.lit(root), file_name.cast("string"))


def failure_report(captions: DataFrame) -> DataFrame:
    """Failures by (model, error): attempts, videos, and videos later described by any model."""
    per_video = Window.partitionBy("video_id")
    flagged = captions.select(
        "video_id", "model_name", "error",
        F.max(F.col("result").isNotNull()).over(per_video).alias("recovered"),
    ).where(F.col("error").isNotNull())
    return flagged.groupBy("model_name", "error").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("video_id").alias("n_videos"),
        F.count_distinct(F.when(F.col("recovered"), F.col("video_id"))).alias("n_recovered"),
    )


def strip_openings(captions: DataFrame) -> DataFrame:
    return captions.select(
        "caption_id", "video_id",
        T.strip_phrase(F.col("result.summary"), T.SUMMARY_OPENING).alias("summary_stripped"),
        T.strip_phrase(F.col("result.object"), T.OBJECT_OPENING).alias("object_stripped"),
    )


def clean_descriptions(described: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Clean the raw ``summary`` and ``object`` of described videos and add the object terms.

    Openings are stripped and rows that lack either cleaned text dropped; other columns stay.
    """
    text = described.withColumns({
        "summary": T.strip_phrase(F.col("summary"), T.SUMMARY_OPENING),
        "object": T.strip_phrase(F.col("object"), T.OBJECT_OPENING),
    })
    cleaned = text.withColumn("clean", cleaner.clean(F.col("summary"))).withColumn(
        "object_clean", cleaner.clean(F.col("object"))
    )
    kept = cleaned.na.drop("any", subset=["summary", "object", "clean", "object_clean"])
    return kept.withColumn("object_terms", T.term_set(F.col("object_clean")))


def with_counts(videos: DataFrame) -> DataFrame:
    """Videos whose four engagement counts are all known."""
    return videos.na.drop("any", subset=list(COUNT_COLUMNS))


def prepare_described(described: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Text and object terms of the described videos that have all counts and both texts.

    ``described`` has video_id, webVideoUrl, the four counts, and the raw ``summary`` and
    ``object`` of each video's current successful description.
    """
    return clean_descriptions(with_counts(described), cleaner).select(
        "video_id", "webVideoUrl", *COUNT_COLUMNS, "summary", "object", "clean", "object_clean",
        "object_terms",
    )


def prepare_text(snapshots: DataFrame, captions: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Latest snapshot joined to the latest successful caption, then ``prepare_described``.

    Both sides are reduced per video_id, so the join needs no further exchange.
    """
    meta = latest_snapshots(snapshots).select("video_id", "webVideoUrl", *COUNT_COLUMNS)
    text = latest_success(captions).select("video_id", "summary", "object")
    return prepare_described(meta.join(text, "video_id"), cleaner)
