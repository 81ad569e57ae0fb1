"""Corpus semantics on small made-up sources, and audits on the sf0.01 tables."""

from pyspark.sql import functions as F

from moodlens.operators import corpus as C
from moodlens.operators.cleaning import TextCleaner
from moodlens.plans import corpus_jobs


def _sources(spark):
    tweets = spark.createDataFrame(
        [(1, "good good food here", 1.0), (2, "good good food here", 1.0), (3, "good good food here", -1.0),
         (4, None, 1.0), (5, "nan label row", float("nan")), (6, "Good good FOOD here!", 1.0)],
        "tweet_id long, clean_text string, category double")
    comments = spark.createDataFrame([(10, "", 0), (11, "bad bad service", 7)],
                                     "comment_id long, clean_comment string, category int")
    reviews = spark.createDataFrame([("r1", "fine fine place", None), ("r2", "fine fine place", 3.0)],
                                    "review_id string, text string, stars double")
    return tweets, comments, reviews


def test_union_and_dedup(spark):
    union = C.union_corpora(*_sources(spark))
    assert union.count() == 10
    assert union.where(~F.col("valid")).count() == 4  # null text, NaN, label 7, null stars
    dedup = C.deduplicate(C.valid_rows(union))
    pairs = {(r.clean_text, r.category): r.n for r in dedup.collect()}
    assert pairs[("good good food here", 1)] == 2
    assert pairs[("good good food here", -1)] == 1
    assert ("", 0) in pairs  # empty text is valid


def test_build_corpus_keeps_texts_equal_only_after_cleaning(spark):
    stop = spark.createDataFrame([("here",)], "word string")
    lex = spark.createDataFrame([("x", "y")], "form string, lemma string")
    corpus = C.build_corpus(C.valid_rows(C.union_corpora(*_sources(spark))), TextCleaner(stop, lex))
    rows = corpus.collect()
    cleans = sorted((r.clean_text, r.category, r.clean) for r in rows)
    assert ("Good good FOOD here!", 1, "good good food") in cleans
    assert ("good good food here", 1, "good good food") in cleans
    assert ("good good food here", -1, "good good food") in cleans
    assert all(r.clean is not None for r in rows)
    conflicts = C.conflicting_labels(corpus).collect()
    assert [(r.clean, r.categories, r.n_rows) for r in conflicts] == [("good good food", [-1, 1], 3)]
    dups = C.cleaned_duplicates(corpus).collect()
    assert [(r.clean, r.n_raw_texts, r.n_rows) for r in dups] == [("good good food", 2, 3)]


def test_vocabulary_counts(spark):
    corpus = spark.createDataFrame([("a", 1, "x y x z"), ("b", 1, "x q q")], "clean_text string, category int, clean string")
    got = {r.token: (r.n_occurrences, r.n_rows, r.rank) for r in C.vocabulary(corpus).collect()}
    assert got == {"x": (3, 2, 1), "q": (2, 1, 2), "y": (1, 1, 3), "z": (1, 1, 4)}


def test_label_index_ties(spark):
    corpus = spark.createDataFrame([(1,), (1,), (0,), (-1,)], "category int")
    got = {r.category: (r.name, r.label) for r in C.label_index(corpus).collect()}
    assert got == {1: ("positive", 0.0), -1: ("negative", 1.0), 0: ("normal", 2.0)}


def test_split_depends_on_clean_only(spark, sf001):
    split = corpus_jobs.train_test_split(spark, sf001)
    again = C.assign_split(corpus_jobs.corpus(spark, sf001).repartition(3))
    a = {(r.clean_text, r.category): r.split for r in split.collect()}
    b = {(r.clean_text, r.category): r.split for r in again.collect()}
    assert a == b
    per_clean = split.groupBy("clean").agg(F.count_distinct("split").alias("k"))
    assert per_clean.where("k > 1").count() == 0
    share = split.select("clean", "split").distinct().agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.6 < share < 0.8


def test_profile_and_null_counts(spark, sf001):
    prof = corpus_jobs.table_profile(spark, sf001)
    types = {(r.table_name, r.column_name): r.data_type for r in prof.collect()}
    assert types[("video_captions", "result")] == "struct<object:string,summary:string>"
    assert types[("tweet_posts", "tweet_id")] == "bigint"
    assert prof.where("n_non_null > n_rows").count() == 0
    nulls = corpus_jobs.corpus_null_counts(spark, sf001)
    assert nulls.select("table_name").distinct().count() == 3


def test_class_balance_counts_each_source(spark, sf001):
    bal = corpus_jobs.corpus_class_balance(spark, sf001)
    total_valid = corpus_jobs.valid_union(spark, sf001).count()
    assert bal.agg(F.sum("n_valid")).first()[0] == total_valid
    assert bal.where("n_corpus > n_valid").count() == 0
