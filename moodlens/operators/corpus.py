"""Labelled corpus: union of the three sources, deduplication, cleaning and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions import labels as L
from moodlens.functions import text as T
from moodlens.operators.cleaning import TextCleaner
from moodlens.operators.ranking import global_rank
from moodlens.session import materialize

SOURCES = ("tweet", "comment", "review")

# Seeded hash split: the first 8 hex digits of md5('<seed>:' || clean) modulo 10,000.
SPLIT_SEED = 777
SPLIT_BUCKETS = 10_000
TRAIN_SHARE = 0.7


def union_corpora(tweets: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Bag union of the sources aligned by name, labels cast to one integer type.

    Columns: source, source_key, clean_text, category, valid. ``valid`` is false when the
    text or the label is missing; empty or blank text stays valid.
    """
    t = tweets.select(
        F.lit("tweet").alias("source"),
        F.col("tweet_id").cast("string").alias("source_key"),
        F.col("clean_text"),
        L.exact_category(F.col("category")).alias("category"),
    )
    c = comments.select(
        F.lit("comment").alias("source"),
        F.col("comment_id").cast("string").alias("source_key"),
        F.col("clean_comment").alias("clean_text"),
        L.exact_category(F.col("category")).alias("category"),
    )
    r = reviews.select(
        F.lit("review").alias("source"),
        F.col("review_id").alias("source_key"),
        F.col("text").alias("clean_text"),
        L.stars_to_polarity(F.col("stars")).alias("category"),
    )
    union = t.unionByName(c).unionByName(r)
    return union.withColumn("valid", F.col("clean_text").isNotNull() & F.col("category").isNotNull())


def labelled_texts(tweets: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """All records of the sources as they are: source, source_key, text and label (its class, or
    the stars of a review)."""
    columns = {"tweet": (tweets, "tweet_id", "clean_text", "category"), "comment": (comments, "comment_id", "clean_comment", "category"),
               "review": (reviews, "review_id", "text", "stars")}
    parts = [
        df.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("source_key"), F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
        for source, (df, key, text, label) in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(union: DataFrame, path: str) -> None:
    """Write the rows that cannot be used (missing text or label) for later inspection."""
    union.where(~F.col("valid")).write.mode("overwrite").parquet(path)


def valid_rows(union: DataFrame) -> DataFrame:
    return union.where(F.col("valid"))


def deduplicate(valid: DataFrame) -> DataFrame:
    """One row per distinct (clean_text, category), compared exactly; n counts the copies."""
    return valid.groupBy("clean_text", "category").agg(F.count(F.lit(1)).alias("n"))


def corpus_with_sources(valid: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Deduplicate first (the costly cleaning then runs once per distinct pair), then clean.

    Keeps per-source presence flags so audits need no second pass over the sources.
    """
    flags = [F.max(F.col("source") == s).alias(f"in_{s}") for s in SOURCES]
    distinct_pairs = valid.groupBy("clean_text", "category").agg(*flags)
    cleaned = distinct_pairs.withColumn("clean", cleaner.clean(F.col("clean_text")))
    return cleaned.where(F.col("clean").isNotNull())


def build_corpus(valid: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Cleaned three-class corpus: one row per distinct (clean_text, category)."""
    return corpus_with_sources(valid, cleaner).select("clean_text", "category", "clean")


def by_source(corpus_flags: DataFrame) -> DataFrame:
    """A row for each corpus row and source that has it."""
    sources = F.filter(F.array(*[F.when(F.col(f"in_{s}"), s) for s in SOURCES]), lambda s: s.isNotNull())
    return corpus_flags.withColumn("source", F.explode(sources))


LENGTH_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95, "q99": 0.99}


def length_profile(corpus_flags: DataFrame, window: int) -> DataFrame:
    """Token counts of cleaned rows per source and class; ``window`` is the embedding window.

    Rows are first counted per length, of which there are few, so no group is gathered.
    """
    length = F.size(T.split_clean("clean"))
    counts = by_source(corpus_flags).groupBy("source", "category", length.alias("length")).agg(F.count(F.lit(1)).alias("n"))
    profile = counts.groupBy("source", "category").agg(
        F.sum("n").alias("n_rows"), (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("length").alias("min"), F.percentile("length", list(LENGTH_QUANTILES.values()), F.col("n")).alias("q"),
        F.max("length").alias("max"), F.sum(F.when(F.col("length") > window, F.col("n")).otherwise(0)).alias("n_over_window"),
        F.max_by("n", "length").alias("n_at_max"),
    )
    quantiles = [F.col("q")[i].alias(name) for i, name in enumerate(LENGTH_QUANTILES)]
    return profile.select("source", "category", "n_rows", "mean", "min", *quantiles, "max", "n_over_window", "n_at_max")


def class_balance(valid: DataFrame, corpus_flags: DataFrame) -> DataFrame:
    """Rows per (source, category) before (n_valid) and after (n_corpus) dedup and cleaning."""
    n_valid = valid.groupBy("source", "category").agg(F.count(F.lit(1)).alias("n_valid"))
    n_corpus = by_source(corpus_flags).groupBy("source", "category").agg(F.count(F.lit(1)).alias("n_corpus"))
    return n_valid.join(n_corpus, ["source", "category"], "left").select(
        "source", "category", "n_valid", F.coalesce("n_corpus", F.lit(0)).alias("n_corpus")
    )


def conflicting_labels(corpus: DataFrame) -> DataFrame:
    """Cleaned texts that appear with two or more distinct categories."""
    return (
        corpus.groupBy("clean")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("categories") >= 2)
    )


def cleaned_duplicates(corpus: DataFrame) -> DataFrame:
    """Cleaned texts shared by two or more distinct raw texts."""
    return (
        corpus.groupBy("clean")
        .agg(
            F.count_distinct("clean_text").alias("n_raw_texts"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_raw_texts") >= 2)
    )


def _first_occurrence_marks(sorted_tokens):
    """Each token of a sorted array marked true on its first occurrence within the row."""
    s = sorted_tokens
    return F.transform(
        s,
        lambda x, i: F.struct(
            x.alias("token"),
            F.when(i == 0, F.lit(True)).otherwise(x != F.get(s, i - 1)).alias("first"),
        ),
    )


def vocabulary(corpus: DataFrame) -> DataFrame:
    """Per token: all occurrences, rows containing it, and rank by occurrences then token.

    Each row's tokens are sorted once to mark first occurrences, so one aggregation
    (combined map-side) gives both counts without a per-row regrouping.
    """
    sorted_tokens = corpus.select(F.array_sort(T.split_clean("clean")).alias("s"))
    marked = sorted_tokens.select(F.explode(_first_occurrence_marks(F.col("s"))).alias("m"))
    counts = marked.groupBy(F.col("m.token").alias("token")).agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_if(F.col("m.first")).alias("n_rows"),
    )
    return global_rank(counts, [F.col("n_occurrences").desc(), F.col("token").asc()], "rank")


def distinctive_terms(corpus: DataFrame) -> DataFrame:
    """How much more often each token occurs in rows of one class than in those of the others.

    Rows are counted once per class and token; a null token counts the rows of the class, so the
    corpus is read once. ``lift`` compares the shares of rows with the token, both smoothed by one
    row with and one without it; above 1 the token is typical of the class.
    """
    tokens = F.array_append(F.array_distinct(T.split_clean("clean")), F.lit(None).cast("string"))
    counts = materialize(
        corpus.select("category", F.explode(tokens).alias("token")).groupBy("category", "token").agg(F.count("*").alias("n_class")), "class-terms")
    of_all = lambda keys: F.sum("n_class").over(Window.partitionBy(keys)) - F.col("n_class")
    sizes = counts.where("token is null").select("category", F.col("n_class").alias("_in"), of_all([]).alias("_out"))
    terms = counts.where("token is not null").withColumn("n_other", of_all(["token"])).join(F.broadcast(sizes), "category")
    lift = ((F.col("n_class") + 1) / (F.col("_in") + 2)) / ((F.col("n_other") + 1) / (F.col("_out") + 2))
    return terms.select("category", "token", "n_class", "n_other", lift.alias("lift"))


def split_bucket(clean):
    """Deterministic bucket in [0, 10000) from the cleaned text and the seed."""
    digest = F.md5(F.concat(F.lit(f"{SPLIT_SEED}:"), clean))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(SPLIT_BUCKETS)


def assign_split(corpus: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split``: train or test as a function of ``clean`` alone."""
    cut = int(round(train_share * SPLIT_BUCKETS))
    return corpus.withColumn(
        "split", F.when(split_bucket(F.col("clean")) < cut, F.lit("train")).otherwise(F.lit("test"))
    )


def label_index(corpus: DataFrame) -> DataFrame:
    """Classes numbered by descending row count, ties by the category's decimal text.

    At most three rows (one per class), so the final ordering is over a bounded table.
    """
    counts = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("category").cast("string").asc())
    return counts.select(
        "category",
        L.category_name(F.col("category")).alias("name"),
        "n",
        (F.row_number().over(order) - 1).cast("double").alias("label"),
    )
