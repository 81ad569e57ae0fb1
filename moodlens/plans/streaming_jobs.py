"""Streaming jobs over the raw tables of one folder, processed to completion.

Each job streams its table's files in order, writes its sink and checkpoint under the
output folder (so a rerun resumes where the last run stopped), and returns the current
state of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import terms as TM
from moodlens.plans import model_jobs
from moodlens.plans.corpus_jobs import cleaner_for
from moodlens.session import input_path
from moodlens.sources.tables import read_table, stream_table
from moodlens.streaming import jobs as J


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = input_path(spark, root, "streams", name)
    return f"{base}/table", f"{base}/_checkpoint"


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stream_table(spark, root, name)


def streaming_corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _paths(spark, root, "corpus_ingest")
    J.ingest_corpus(_stream(spark, root, "tweet_posts"), cleaner_for(spark, root), sink, ckpt)
    return spark.read.parquet(sink).select("clean_text", "category", "clean")


def streaming_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _paths(spark, root, "snapshot_upsert")
    J.upsert_snapshots(_stream(spark, root, "short_videos"), sink, ckpt)
    return J.current_snapshots(spark, sink)


def streaming_caption_upsert(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _paths(spark, root, "caption_upsert")
    J.upsert_captions(_stream(spark, root, "video_captions"), sink, ckpt)
    return J.current_captions(spark, sink)


def streaming_object_frequencies(spark: SparkSession, root: str) -> DataFrame:
    sink, ckpt = _paths(spark, root, "object_terms")
    J.track_object_terms(_stream(spark, root, "video_captions"), cleaner_for(spark, root), sink, ckpt)
    return TM.object_frequencies(J.current_object_terms(spark, sink, read_table(spark, root, "short_videos")))


def streaming_video_scoring(spark: SparkSession, root: str, model_name: str | None = None) -> DataFrame:
    model_jobs.ensure_trained(spark, root)
    sink, ckpt = _paths(spark, root, "video_scoring")

    def scorer(prepared: DataFrame) -> DataFrame:
        return model_jobs.score_prepared(spark, root, prepared, model_name)

    J.score_stream(_stream(spark, root, "video_captions"), cleaner_for(spark, root), scorer, sink, ckpt)
    return J.current_scores(spark, sink, read_table(spark, root, "short_videos"))
