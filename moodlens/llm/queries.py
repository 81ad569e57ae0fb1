"""Jobs that apply each text operator to the tables of a folder.

Each function takes the session and the folder with the ``documents`` table (and
``benchmark`` and ``labels`` where named) and returns a row per document, or per piece of
one. Long texts, spans and lists are returned as digests, so that results stay small and
can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import decontamination, language_model, licenses, line_dedup, packing, pseudonyms, quality, secret_scan, simhash, toxicity, window_filling

# Key of the pseudonyms in ``pseudonymise_documents``; use a secret of your own for real data.
EXAMPLE_KEY = "example-key"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_remainder() -> Column:
    """Deals documents to five folds by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def _list_digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a language model of four fifths of them."""
    docs, held_out = _table(spark, root, "documents"), id_remainder() == 1
    turn = F.floor(F.crc32(F.col("doc_id").cast("string").cast("binary")) / 5) % language_model.ROUNDS
    scores = language_model.score_texts(docs, ~held_out, turn)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def fill_windows(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in full sequences of 2,048 tokens."""
    return window_filling.fill_sequences(_table(spark, root, "documents"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what stays."""
    done = line_dedup.drop_repeated_lines(_table(spark, root, "documents"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of each document: labels, places, and how sure the best one is."""
    found = licenses.find_licenses(_table(spark, root, "documents")).select("doc_id", "licenses.*")
    words, labels = F.col("phrases.word"), F.col("phrases.label")
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    best = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, F.col("notices.label"))).alias("labels"), best.alias("score"),
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and the items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _list_digest(items).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document, with its fingerprint in hexadecimal."""
    groups = simhash.group_near_duplicates(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is fit for training."""
    judged = quality.judge_quality(_table(spark, root, "documents")).select("doc_id", "quality.*")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, F.col("too_poor").alias("base_failed"), "kept", "character_distance", "word_distance")


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    return pseudonyms.pseudonymise(_table(spark, root, "documents"), EXAMPLE_KEY).select("doc_id", "text", "n_private")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known forms and the places of all."""
    docs = _table(spark, root, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.labelled_strings(docs, "doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.FORMS], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs, labels, held_out = _table(spark, root, "documents"), _table(spark, root, "labels"), id_remainder() == 0
    model = toxicity.train_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
