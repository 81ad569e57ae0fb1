"""Turns raw documents into packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents its predecessor kept
and the folder of the tables, and returns the documents it keeps; the last returns their
places in sequences. ``run`` writes every stage's result to shared storage, so a lost
executor costs at most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import decontamination, line_dedup, packing, quality, simhash
from moodlens.llm.words import BLANKS
from moodlens.session import materialize


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key that tells rows apart whose id is null or repeated, and its name.

    They are written first, as the keys would differ if the rows were computed again.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "keyed-documents"), name


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``others``, where no operator's column can
    take the place of one of them."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))


def put_back(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that ``set_apart`` made."""
    return df.select([F.col(c if c in ("doc_id", "text") else f"others.{c}").alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str, **references) -> DataFrame:
    """Documents that the quality rules keep. For languages other than German, English, French and
    Spanish pass ``references``, the ``common_words`` and ``prose`` of ``quality.judge_quality``."""
    return put_back(quality.judge_quality(set_apart(docs), **references).where("quality.kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that earlier ones have; those left without a word go."""
    done = line_dedup.drop_repeated_lines(set_apart(docs))
    kept = put_back(done.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(BLANKS.decode())) != "")), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, or any if none has one."""
    keyed, key = with_row_key(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row"))
    groups = simhash.group_near_duplicates(keyed.select(order.alias("place"), "text"), id_col="place")
    first = groups.where(F.col("place.row") == F.col("component_id.row")).select(F.col("place.row").alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    keyed, key = with_row_key(docs)
    found = decontamination.find_passages(keyed.select(key, "text"), spark.read.parquet(f"{root}/benchmark.parquet"), id_col=key)
    return keyed.join(found.where("n_hit > 0"), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str, stages=None) -> DataFrame:
    """Apply all stages, or ``stages`` in place of ``STAGES``, to the ``documents`` table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in stages or STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
