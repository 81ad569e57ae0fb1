"""Idempotent upsert sink: one changelog partition per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
DELETED_COL = "_deleted"


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's rows to ``path/batch_id=<epoch>``."""

    def write(batch: DataFrame, epoch: int) -> None:
        rows = transform(batch, epoch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={epoch}")

    return write


def current(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest changelog row per key, tombstones removed."""
    log = spark.read.parquet(path)
    if DELETED_COL not in log.columns:
        log = log.withColumn(DELETED_COL, F.lit(False))
    value = F.struct(F.col(BATCH_COL), F.col(DELETED_COL), *[F.col(c) for c in columns])
    newest = log.groupBy(*keys).agg(F.max(value).alias("_v"))
    return newest.where(~F.col(f"_v.{DELETED_COL}")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in columns]
    )


def run_available(stream_writer, checkpoint: str):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
