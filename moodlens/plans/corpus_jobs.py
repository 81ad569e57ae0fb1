"""Jobs over the labelled sources: review cleaning stages, the corpus and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import labels as L
from moodlens.functions import text as T
from moodlens.operators import corpus as C
from moodlens.operators import profiling
from moodlens.operators.cleaning import TextCleaner
from moodlens.operators.models import WINDOW
from moodlens.session import run_path
from moodlens.sources.tables import read_table


_CLEANERS: dict[tuple[str, str], TextCleaner] = {}


def cleaner_for(spark: SparkSession, root: str) -> TextCleaner:
    """The cleaning rule with the stop words and lexicon of ``root``.

    Built once per session and folder: building checks both tables' sizes and
    broadcasts the lexicon, which later jobs of the same session reuse.
    """
    key = (spark.sparkContext.applicationId, root)
    if key not in _CLEANERS:
        _CLEANERS[key] = TextCleaner(
            read_table(spark, root, "stop_words"), read_table(spark, root, "lemma_lexicon")
        )
    return _CLEANERS[key]


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "business_reviews")


# ---- review cleaning, one stage at a time -------------------------------------------


def stars_to_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Star rating to polarity -1/0/1 for every review; a missing rating stays unlabelled."""
    r = _reviews(spark, root)
    return r.select("review_id", "stars", L.stars_to_polarity(F.col("stars")).alias("polarity"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    r = _reviews(spark, root)
    return r.select("review_id", T.normalize("text").alias("normalized"))


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    r = _reviews(spark, root)
    return r.select("review_id", T.tokenize(T.normalize("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    cleaner = cleaner_for(spark, root)
    return _reviews(spark, root).select("review_id", cleaner.kept("text").alias("kept"))


def lemmatize_tokens(spark: SparkSession, root: str) -> DataFrame:
    cleaner = cleaner_for(spark, root)
    return _reviews(spark, root).select("review_id", cleaner.lemmas("text").alias("lemmas"))


def remove_junk_terms(spark: SparkSession, root: str) -> DataFrame:
    cleaner = cleaner_for(spark, root)
    return _reviews(spark, root).select("review_id", cleaner.terms("text").alias("terms"))


def join_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    cleaner = cleaner_for(spark, root)
    return _reviews(spark, root).select("review_id", cleaner.clean("text").alias("clean"))


def clean_corpus_text(spark: SparkSession, root: str) -> DataFrame:
    """The full cleaning rule applied to every review text."""
    return join_clean_tokens(spark, root)


def split_clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_corpus_text(spark, root)
    tokens = T.split_clean("clean")
    return cleaned.select(
        "review_id",
        tokens.alias("tokens"),
        F.when(F.col("clean").isNotNull(), F.size(tokens)).cast("int").alias("n_tokens"),
    )


# ---- the labelled corpus ------------------------------------------------------------


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "tweet_posts"),
        read_table(spark, root, "forum_comments"),
        read_table(spark, root, "business_reviews"),
    )


def union_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Union of the three labelled sources; unusable rows are written to a quarantine table."""
    union = C.union_corpora(*_sources(spark, root))
    C.write_quarantine(union, run_path(spark, root, "corpus_quarantine"))
    return union


def valid_union(spark: SparkSession, root: str) -> DataFrame:
    return C.valid_rows(C.union_corpora(*_sources(spark, root)))


def deduplicate_corpus(spark: SparkSession, root: str) -> DataFrame:
    return C.deduplicate(valid_union(spark, root))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned corpus as a lazy plan (no tables written)."""
    return C.build_corpus(valid_union(spark, root), cleaner_for(spark, root))


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Build the cleaned corpus and write it, plus the (clean, category) training table."""
    built = corpus(spark, root)
    path = run_path(spark, root, "corpus")
    built.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.select("clean", "category").write.mode("overwrite").parquet(
        run_path(spark, root, "training_text")
    )
    return stored


def corpus_null_counts(spark: SparkSession, root: str) -> DataFrame:
    tweets, comments, reviews = _sources(spark, root)
    return profiling.null_counts(
        {"tweet_posts": tweets, "forum_comments": comments, "business_reviews": reviews}
    )


PROFILED_TABLES = (
    "tweet_posts", "forum_comments", "business_reviews",
    "short_videos", "video_captions", "summary_annotations",
)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile({name: read_table(spark, root, name) for name in PROFILED_TABLES})


def corpus_class_balance(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_union(spark, root)
    flags = C.corpus_with_sources(valid, cleaner_for(spark, root))
    return C.class_balance(valid, flags)


def corpus_length_profile(spark: SparkSession, root: str, window: int = WINDOW) -> DataFrame:
    """How long cleaned corpus rows are, to size embedding windows and catch cut texts."""
    flags = C.corpus_with_sources(valid_union(spark, root), cleaner_for(spark, root))
    return C.length_profile(flags, window)


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.conflicting_labels(corpus(spark, root))


def cleaned_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaned_duplicates(corpus(spark, root))


def corpus_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return C.vocabulary(corpus(spark, root))


def class_distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    """The words that set each sentiment class apart, to explain what classifiers can learn."""
    return C.distinctive_terms(corpus(spark, root))


def review_polarity_by_business(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per business by star polarity; the hottest business is merged map-side."""
    r = _reviews(spark, root).select("business_id", L.stars_to_polarity(F.col("stars")).alias("p"))
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("p") == -1).alias("n_negative"),
        F.count_if(F.col("p") == 0).alias("n_neutral"),
        F.count_if(F.col("p") == 1).alias("n_positive"),
        F.count_if(F.col("p").isNull()).alias("n_unrated"),
    )


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.label_index(corpus(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return C.assign_split(corpus(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned tokens per source from a HyperLogLog sketch (about 2% error)."""
    valid = valid_union(spark, root)
    cleaner = cleaner_for(spark, root)
    cleaned = valid.select("source", cleaner.clean("clean_text").alias("clean"))
    per_row = cleaned.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    tokens = cleaned.select("source", F.explode(T.split_clean("clean")).alias("token"))
    sizes = tokens.groupBy("source").agg(
        F.approx_count_distinct("token", 0.02).alias("n_distinct_tokens")
    )
    return per_row.join(sizes, "source", "left").select(
        "source", "n_rows", F.coalesce("n_distinct_tokens", F.lit(0)).cast("long").alias("n_distinct_tokens")
    )


# ---- reference SQL (DuckDB dialect) over the raw tables, registered under their names --

STARS_TO_POLARITY_SQL = """
SELECT review_id, stars,
       CASE WHEN stars IS NULL OR isnan(stars) THEN NULL
            WHEN stars <= 2 THEN -1 WHEN stars = 3 THEN 0 ELSE 1 END::INTEGER AS polarity
FROM business_reviews
"""

NORMALIZE_TEXT_SQL = """
SELECT review_id, lower(regexp_replace(text, '[^A-Za-z'']+', ' ', 'g')) AS normalized
FROM business_reviews
"""

# Tokens: split on spaces, then detach one final clitic from a non-empty stem.
TOKENIZE_TEXT_SQL = """
WITH n AS (
  SELECT review_id, lower(regexp_replace(text, '[^A-Za-z'']+', ' ', 'g')) AS t FROM business_reviews
)
SELECT review_id,
  CASE WHEN t IS NULL THEN NULL ELSE flatten(list_transform(
    list_filter(string_split(t, ' '), lambda x: x <> ''),
    lambda x: CASE
      WHEN regexp_matches(x, '^.+n''t$') THEN [left(x, length(x) - 3), 'n''t']
      WHEN regexp_matches(x, '^.+''(s|m|re|ve|ll|d)$')
        THEN [regexp_extract(x, '^(.+)(''(s|m|re|ve|ll|d))$', 1), regexp_extract(x, '^(.+)(''(s|m|re|ve|ll|d))$', 2)]
      ELSE [x] END)) END AS tokens
FROM n
"""

# The whole cleaning rule, with the lexicon applied through a join on token positions.
CLEAN_CORPUS_TEXT_SQL = """
WITH tok AS (""" + TOKENIZE_TEXT_SQL + """),
pos AS (
  SELECT review_id, u.i AS i, u.t AS t
  FROM tok, LATERAL (SELECT unnest(tokens) AS t, generate_subscripts(tokens, 1) AS i) u
),
kept AS (
  SELECT p.review_id, p.i, coalesce(l.lemma, p.t) AS lemma
  FROM pos p LEFT JOIN lemma_lexicon l ON l.form = p.t
  WHERE p.t NOT IN (SELECT word FROM stop_words)
    AND p.t NOT IN ('n''t', '''s', '''m', '''re', '''ve', '''ll', '''d')
),
terms AS (
  SELECT review_id, list(lemma ORDER BY i) AS terms FROM kept
  WHERE lemma NOT IN ('cq', 'rg', 'bb') GROUP BY review_id
)
SELECT r.review_id,
  CASE WHEN len(t.terms) >= 3 THEN array_to_string(t.terms, ' ') END AS clean
FROM business_reviews r LEFT JOIN terms t USING (review_id)
"""

REVIEW_POLARITY_BY_BUSINESS_SQL = """
WITH p AS (
  SELECT business_id,
         CASE WHEN stars IS NULL OR isnan(stars) THEN NULL
              WHEN stars <= 2 THEN -1 WHEN stars = 3 THEN 0 ELSE 1 END AS polarity
  FROM business_reviews
)
SELECT business_id, count(*)::BIGINT AS n_reviews,
       count(*) FILTER (WHERE polarity = -1)::BIGINT AS n_negative,
       count(*) FILTER (WHERE polarity = 0)::BIGINT AS n_neutral,
       count(*) FILTER (WHERE polarity = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE polarity IS NULL)::BIGINT AS n_unrated
FROM p GROUP BY business_id
"""

UNION_CORPORA_SQL = """
SELECT 'tweet' AS source, CAST(tweet_id AS VARCHAR) AS source_key, clean_text,
       CASE WHEN category IN (-1, 0, 1) AND NOT isnan(category) THEN category::INTEGER END AS category
FROM tweet_posts
UNION ALL
SELECT 'comment', CAST(comment_id AS VARCHAR), clean_comment,
       CASE WHEN category IN (-1, 0, 1) THEN category::INTEGER END
FROM forum_comments
UNION ALL
SELECT 'review', review_id, text,
       CASE WHEN stars IS NULL OR isnan(stars) THEN NULL
            WHEN stars <= 2 THEN -1 WHEN stars = 3 THEN 0 ELSE 1 END::INTEGER
FROM business_reviews
"""

UNION_CORPORA_VALID_SQL = (
    "SELECT *, (clean_text IS NOT NULL AND category IS NOT NULL) AS valid FROM (" + UNION_CORPORA_SQL + ")"
)

DEDUPLICATE_CORPUS_SQL = (
    "SELECT clean_text, category, count(*)::BIGINT AS n FROM (" + UNION_CORPORA_SQL + ") "
    "WHERE clean_text IS NOT NULL AND category IS NOT NULL GROUP BY clean_text, category"
)
