"""Mistyped URLs, agreement of annotators, describer models, calibration and class terms, on small
made-up rows with known answers."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from moodlens.functions.urls import normal_url
from moodlens.operators import corpus as C
from moodlens.operators import summaries as S
from moodlens.operators import videos as V
from moodlens.operators.cleaning import TextCleaner


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def cleaner(spark):
    return TextCleaner(spark.createDataFrame([("the",)], "word string"), spark.createDataFrame([("dogs", "dog")], "form string, lemma string"))


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([("dog", [1.0, 0.0]), ("cat", [0.0, 1.0]), ("runs", [0.0, 0.0])], "word string, vector array<float>")


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [(1, 1, 44, "https://a.b/x/1"), (1, 2, 45, "https://a.b/x/1"), (2, 1, 14, "https://a.b/X/1"), (3, 1, 50, "https://a.b/3/"),
            (3, 2, 59, "https://A.b/3"), (4, 1, 3, "https://a.b/4"), (5, 1, 3, "https://a.b/4?t=1"), (6, 1, None, None), (7, 1, 9, " ")]
    made = spark.createDataFrame(rows, "video_id long, day int, duration_s int, webVideoUrl string")
    rest = {c: F.lit(None).cast("long") for c in V.SNAPSHOT_COLUMNS if c not in made.columns}
    return made.withColumns(rest | {"scraped_at": F.timestamp_seconds("day")})


def _annotations(spark, rows):
    return spark.createDataFrame(rows, "annotation_id long, webVideoUrl string, annotator string, summary_from_human string")


@pytest.mark.parametrize("url, form", [
    (" \t\r\nHTTPS://Clips.Example/@Me/Video/1//?a=/b#c \n", "https://clips.example/@Me/Video/1"), ("Clips.Example/A", "Clips.Example/A"),
    ("HTTP://HOST", "http://host"), ("HTTP://", "HTTP:"), ("http://ÄB.c/Ä", "http://Äb.c/Ä"), ("#x", ""), ("/?", ""), ("", ""), (None, None),
    ("a\nB://C/D", "a\nb://c/D"), ("HTTP://A/b://C", "http://a/b://C"),
])
def test_normal_form(spark, url, form):
    assert spark.range(1).select(normal_url(F.lit(url).cast("string"))).first()[0] == form


def test_mistyped_urls_find_their_video(spark, snapshots):
    urls = ["https://a.b/x/1", "HTTPS://a.b/x/1/", "https://a.b/X/1#", "https://a.b/3/", "https://a.b/4", "https://a.b/5", " ", None, None]
    found = S.resolve_urls(_annotations(spark, [(k, u, "ann", "x") for k, u in enumerate(urls)]), snapshots)
    assert _rows(found.select("annotation_id", "video_id", "n_candidates", "match")) == [
        (0, 1, 1, "exact"), (1, 1, 1, "repaired"), (2, 2, 1, "repaired"), (3, 3, 1, "exact"), (4, None, 2, "ambiguous"),
        (5, None, 0, "none"), (6, None, 0, "none"), (7, None, 0, "none"), (8, None, 0, "none")]


def test_pairs_of_annotators(spark, cleaner, vectors):
    notes = [(1, 1, "a", "The video shows the dogs, a b"), (2, 1, "b", "dog a b"), (3, 1, "c", "cat a b"), (4, 1, "a", "dog cat b"),
             (5, 2, "a", "dog a b"), (6, 2, "b", "short"), (7, 3, "a", "dog a b"), (8, None, "b", "dog a b"), (9, None, "c", "dog a b"), (10, 2, "c", "runs a b")]
    resolved = spark.createDataFrame(notes, "annotation_id long, video_id long, annotator string, summary_from_human string")
    half = pytest.approx(0.5**0.5)
    assert sorted(map(tuple, S.agreement(resolved, cleaner, vectors).collect())) == [
        (1, 2, 1, 1.0), (1, 3, 1, 0.0), (2, 3, 1, 0.0), (2, 4, 1, half), (3, 4, 1, half), (5, 6, 2, None), (5, 10, 2, 0.0), (6, 10, 2, None)]


def test_models_by_video_length(spark, cleaner, vectors, snapshots):
    captions = [(1, 1, "m", "In the video, dogs a b"), (2, 1, "m", "cat a b"), (3, 1, "n", None), (4, 3, "m", "dog a b"), (5, 3, "m", "short"), (6, 99, "n", "dog a b"), (7, 6, "n", "dog a b")]
    captions = spark.createDataFrame(captions, "caption_id long, video_id long, model_name string, said string").withColumn(
        "result", F.when(F.col("said").isNotNull(), F.struct(F.lit("x").alias("object"), F.col("said").alias("summary"))))
    urls = ["https://a.b/x/1", "https://a.b/x/1", "https://a.b/3/", "https://A.b/3", "https://a.b/3", None]
    notes = _annotations(spark, [(k, u, "ann", "The video shows dogs a b") for k, u in enumerate(urls)])
    assert _rows(S.describer_quality(snapshots, captions, notes, cleaner, vectors)) == sorted([
        ("m", 45, 4, 4, 6, pytest.approx(4 / 6)), ("n", 45, 1, 0, 0, None), ("n", None, 2, 2, 0, None)], key=repr)


def test_terms_of_each_class(spark):
    r = random.Random(3)
    rows = [(f"t{k}", r.choice([-1, 0, 1, 1]), " ".join(r.choices("ab cd ef gh ij".split(), k=r.randint(3, 6)))) for k in range(90)]
    got = {(x.category, x.token): tuple(x)[2:] for x in C.distinctive_terms(spark.createDataFrame(rows, "clean_text string, category int, clean string")).collect()}
    for c, t in itertools.product((-1, 0, 1), "ab cd ef gh ij".split()):
        inside, outside = ([t in clean.split() for _, k, clean in rows if (k == c) == same] for same in (True, False))
        lift = (sum(inside) + 1) / (len(inside) + 2) / ((sum(outside) + 1) / (len(outside) + 2))
        assert got.pop((c, t)) == (sum(inside), sum(outside), pytest.approx(lift))
    assert not got
