"""Hand-written edge cases of the cleaning rule and label mapping (inputs made up here)."""

import math

from pyspark.sql import functions as F

from moodlens.functions import labels as L
from moodlens.functions import text as T
from moodlens.operators.cleaning import TextCleaner


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize(spark):
    assert _one(spark, T.normalize("v"), "It's 5 STARS!!") == "it's stars "
    assert _one(spark, T.normalize("v"), "café") == "caf "
    assert _one(spark, T.normalize("v"), "") == ""
    assert _one(spark, T.normalize("v"), None) is None
    assert _one(spark, T.normalize("v"), "a\tb\nc  😀 d") == "a b c d"


def test_tokenize_detaches_one_final_clitic(spark):
    tok = T.tokenize(T.normalize("v"))
    assert _one(spark, tok, " don't stop ") == ["do", "n't", "stop"]
    assert _one(spark, tok, "it's") == ["it", "'s"]
    assert _one(spark, tok, "we've they'll i'm you're he'd") == [
        "we", "'ve", "they", "'ll", "i", "'m", "you", "'re", "he", "'d"]
    assert _one(spark, tok, "n't 's rock'n'roll") == ["n't", "'s", "rock'n'roll"]
    assert _one(spark, tok, "isn't's") == ["isn't", "'s"]
    assert _one(spark, tok, "   ") == []
    assert _one(spark, tok, None) is None


def test_strip_phrase_is_exact(spark):
    s = T.strip_phrase(F.col("v"), T.SUMMARY_OPENING)
    assert _one(spark, s, "In the video, a cat. in the video, a dog") == " a cat. in the video, a dog"
    assert _one(spark, s, None) is None


def test_junk_and_min_tokens(spark):
    schema = "v array<string>"
    joined = T.join_min_tokens(T.drop_tokens(F.col("v"), T.JUNK_TERMS))
    assert _one(spark, joined, ["cq", "good", "good", "food"], schema) == "good good food"
    assert _one(spark, joined, ["bb", "good", "food"], schema) is None
    assert _one(spark, joined, [], schema) is None


def test_cleaner_stages(spark):
    stop = spark.createDataFrame([("the",), ("don't",), ("not",)], "word string")
    lex = spark.createDataFrame([("cats", "cat"), ("ran", "run"), ("run", "sprint")], "form string, lemma string")
    c = TextCleaner(stop, lex)
    df = spark.createDataFrame([("The cats ran, didn't they? Not the CQ!",), ("",), (None,)], "v string")
    rows = df.select(c.kept("v").alias("k"), c.lemmas("v").alias("l"), c.clean("v").alias("c")).collect()
    assert rows[0].k == ["cats", "ran", "did", "they", "cq"]
    assert rows[0].l == ["cat", "run", "did", "they", "cq"]  # lemmas are not looked up again
    assert rows[0].c == "cat run did they"
    assert rows[1].k == [] and rows[1].l == [] and rows[1].c is None
    assert rows[2].k is None and rows[2].l is None and rows[2].c is None


def test_clean_takes_all_stages_in_one(spark):
    stop = spark.createDataFrame([("the",), ("isn't",), (None,)], "word string")
    lex = spark.createDataFrame([("cats", "cat"), ("bbs", "bb"), ("lost", None), ("the", "article"), ("odd", "two words")], "form string, lemma string")
    c = TextCleaner(stop, lex)
    texts = ["The CATS'll isn't's one two three", "bbs lost one two", "bbs lost odd one two", "n't 's rock'n'roll ''s café x😀y\nz", "'s's a'd've b c",
             "Kelvin one two", "", "   ", None, "one two", " one  two\tthree ", "'' ' '''", "İstanbul'dan gelen I'm"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, v string").coalesce(1)
    rows = df.select("k", c.clean("v").alias("one"), T.join_min_tokens(c.terms("v")).alias("staged")).orderBy("k").collect()
    assert [r.one for r in rows] == [r.staged for r in rows]
    assert rows[0].one == "cat one two three" and rows[10].one == "one two three"
    plan = df.select(c.clean("v"))._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" not in plan and "filter(" not in plan


def test_stars_to_polarity(spark):
    values = [(1.0,), (2.0,), (2.5,), (3.0,), (4.0,), (5.0,), (0.5,), (None,), (float("nan"),)]
    df = spark.createDataFrame(values, "s double")
    got = [r[0] for r in df.select(L.stars_to_polarity(F.col("s"))).collect()]
    assert got == [-1, -1, 1, 0, 1, 1, -1, None, None]


def test_exact_category(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (2.0,), (0.5,), (None,), (math.nan,)], "c double")
    got = [r[0] for r in df.select(L.exact_category(F.col("c"))).collect()]
    assert got == [-1, 0, 1, None, None, None, None]


def test_term_set(spark):
    got = _one(spark, T.term_set(F.col("v")), "cat video cat  dog show")
    assert got == ["cat", "dog"]
