"""Session-level helpers: where shared files go, and size checks for broadcast tables."""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "moodlens.output.dir"


def local_session(app_name: str = "moodlens", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Raises when none is configured: lineage must be cut into shared storage, never into
    a machine-local folder, so the caller has to decide where that is.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write (``moodlens.output.dir``, else the SQL warehouse)."""
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/moodlens"
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def input_name(root: str) -> str:
    """Folder name that stands for an input folder: its last part and a digest of it all."""
    full = root.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]", "_", full.split("/")[-1]) or "input"
    return f"{last}-{hashlib.md5(full.encode()).hexdigest()[:10]}"


def input_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Where jobs keep what they make of the tables in ``root``."""
    return output_path(spark, input_name(root), *parts)


def new_run() -> str:
    """A folder name never used before; later runs get later names."""
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_path(spark: SparkSession, root: str, name: str) -> str:
    """A new folder for one run's table ``name``. Later runs get later names, so runs never
    overwrite each other and the last one in order is the newest."""
    return input_path(spark, root, name, new_run())


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the checkpoint root, for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Cut lineage by writing ``df`` to shared storage and reading it back.

    Used where a result is reused by several later actions (so an expensive or
    non-repeatable step runs once) and must survive the loss of executors. ``compression`` names
    a codec in place of the session's.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def bounded(df: DataFrame, max_rows: int, what: str) -> int:
    """Count ``df`` and fail when it exceeds ``max_rows``.

    Guards every place that ships a table to each task (broadcast join, Arrow lookup):
    such tables must have a proven size bound.
    """
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{what} has {n} rows, above the broadcast bound of {max_rows}")
    return n
