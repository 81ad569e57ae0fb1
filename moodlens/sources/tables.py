"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its inputs through ``read_table`` so column types never depend on
inference, and only the columns a job selects are read from the columnar files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTION_RESULT = T.StructType(
    [T.StructField("object", T.StringType()), T.StructField("summary", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "business_reviews": T.StructType(
        [
            T.StructField("review_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("business_id", T.StringType()),
            T.StructField("stars", T.DoubleType()),
            T.StructField("useful", T.IntegerType()),
            T.StructField("funny", T.IntegerType()),
            T.StructField("cool", T.IntegerType()),
            T.StructField("text", T.StringType()),
            T.StructField("date", T.TimestampType()),
        ]
    ),
    "tweet_posts": T.StructType(
        [
            T.StructField("tweet_id", T.LongType()),
            T.StructField("clean_text", T.StringType()),
            T.StructField("category", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "forum_comments": T.StructType(
        [
            T.StructField("comment_id", T.LongType()),
            T.StructField("clean_comment", T.StringType()),
            T.StructField("category", T.IntegerType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "short_videos": T.StructType(
        [
            T.StructField("video_id", T.LongType()),
            T.StructField("author_handle", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("webVideoUrl", T.StringType()),
            T.StructField("createTime", T.TimestampType()),
            T.StructField("scraped_at", T.TimestampType()),
            T.StructField("playCount", T.LongType()),
            T.StructField("diggCount", T.LongType()),
            T.StructField("commentCount", T.LongType()),
            T.StructField("shareCount", T.LongType()),
            T.StructField("duration_s", T.IntegerType()),
        ]
    ),
    "video_captions": T.StructType(
        [
            T.StructField("caption_id", T.LongType()),
            T.StructField("video_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("described_at", T.TimestampType()),
            T.StructField("result", CAPTION_RESULT),
            T.StructField("error", T.StringType()),
        ]
    ),
    "summary_annotations": T.StructType(
        [
            T.StructField("annotation_id", T.LongType()),
            T.StructField("webVideoUrl", T.StringType()),
            T.StructField("annotator", T.StringType()),
            T.StructField("summary_from_human", T.StringType()),
            T.StructField("annotated_at", T.TimestampType()),
        ]
    ),
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "lemma_lexicon": T.StructType(
        [T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]
    ),
    "pretrained_vectors": T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("vector", T.ArrayType(T.FloatType())),
        ]
    ),
}

# Tables whose rows describe engagement on videos; measures reported per sentiment.
ENGAGEMENT_MEASURES = ("playCount", "commentCount", "diggCount", "shareCount")

# Bytes of files that a stream takes in one micro-batch.
BYTES_PER_TRIGGER = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, folder: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER,
                 file_glob: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` found in ``folder``, oldest first, with its schema.

    By default ``<name>.parquet`` is read, be it a file or a folder of part files; pass ``file_glob`` (for
    example ``*.parquet``) when ``folder`` holds only that table's part files. A micro-batch takes files
    of up to ``bytes_per_trigger`` together, or a single larger one: each batch visits every partition
    of the state, so one for each small file would cost more than its rows.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_glob is None and files.exists(path) and files.getFileStatus(path).isDirectory():
        folder, file_glob = table_path(folder, name), "*.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", file_glob or f"{name}.parquet")
        .parquet(folder)
    )
