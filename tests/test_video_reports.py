"""Reports over videos, captions and summaries, on small made-up rows with known answers."""

import pytest
from pyspark.sql import functions as F

from moodlens.operators import engagement as EG
from moodlens.operators import summaries as S
from moodlens.operators import terms as TM
from moodlens.operators import videos as V
from moodlens.plans import model_jobs, streaming_jobs, video_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def captions(spark):
    """Video 1 fails and is described later, 2 only fails, 3 is described twice."""
    rows = [(1, 1, "m", 1, None, "timeout"), (2, 1, "n", 2, "a dog", None), (3, 2, "m", 1, None, "timeout"),
            (4, 2, "m", 2, None, "corrupt"), (5, 3, "m", 1, "a cat", None), (6, 3, "m", 2, "a bird", None)]
    made = spark.createDataFrame(rows, "caption_id long, video_id long, model_name string, day int, said string, error string")
    result = F.when(F.col("said").isNotNull(), F.struct(F.col("said").alias("object"), F.col("said").alias("summary")))
    return made.select("caption_id", "video_id", "model_name", F.timestamp_seconds("day").alias("described_at"), result.alias("result"), "error")


@pytest.fixture(scope="module")
def snapshots(spark):
    """Video 3 has two addresses, 4 was never tried."""
    made = spark.createDataFrame([(1, 1, "u1"), (2, 1, "u2"), (3, 1, "u3"), (3, 2, "u3b"), (4, 1, None)], "video_id long, day int, webVideoUrl string")
    rest = {c: F.lit(None).cast("long") for c in V.SNAPSHOT_COLUMNS if c not in made.columns}
    return made.withColumns(rest | {"scraped_at": F.timestamp_seconds("day"), "file_name": F.concat("video_id", F.lit(".mp4"))})


def test_pending_descriptions(captions, snapshots):
    assert _rows(V.pending_descriptions(snapshots, captions)) == [(2, "2.mp4", 2, "corrupt"), (4, "4.mp4", 0, None)]


def test_failures_and_recoveries(captions):
    assert _rows(V.failure_report(captions)) == [("m", "corrupt", 1, 1, 0), ("m", "timeout", 2, 2, 1)]


def test_summaries_attach_by_exact_address(spark, captions, snapshots):
    notes = [(1, "u1", "ann"), (2, "u2", "ann"), (3, "u3", "bo"), (4, "U3", "bo"), (5, None, "bo"), (6, "u3b", "bo")]
    notes = spark.createDataFrame(notes, "annotation_id long, webVideoUrl string, annotator string").withColumn("summary_from_human", F.lit("x"))
    attached = S.attach_generated(notes, S.generated_by_url(snapshots, captions))
    assert _rows(attached.select("annotation_id", "video_id", "summary")) == [
        (1, 1, "a dog"), (2, 2, None), (3, 3, "a bird"), (4, None, None), (5, None, None), (6, 3, "a bird")]
    assert _rows(S.match_coverage(attached)) == [("ann", 2, 2, 1, 0), ("bo", 4, 2, 2, 1)]


def test_similarity_by_annotator(spark):
    scored = spark.createDataFrame([("ann", 0.5), ("ann", 1.0), ("ann", None), ("bo", None)], "annotator string, similarity double")
    assert _rows(S.similarity_by_annotator(scored)) == [("ann", 2, 0.75, 0.5, 1.0), ("bo", 0, None, None, None)]
    sketched = S.approx_similarity_quantiles(scored).first()
    assert (sketched.n, sketched.q25, sketched.q75) == (2, 0.5, 1.0)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, "ann", 0.0, 10, ["cat", "dog"]), (2, "ann", 0.0, 30, ["dog"]), (3, "bo", 1.0, 5, []), (4, "bo", 7.0, 1, ["cat"])]
    made = spark.createDataFrame(rows, "video_id long, author_handle string, prediction double, playCount long, object_terms array<string>")
    index = spark.createDataFrame([(0.0, "positive"), (1.0, "negative")], "label double, name string")
    return EG.decode_with_index(made.withColumn("diggCount", F.lit(1)), index)


def test_predictions_decode_by_the_fitted_index(scored):
    assert _rows(scored.select("video_id", "sentiment")) == [(1, "positive"), (2, "positive"), (3, "negative"), (4, None)]


def test_reports_by_sentiment(scored):
    assert _rows(EG.sentiment_distribution(scored)) == [("negative", 1, 1 / 3), ("positive", 2, 2 / 3)]
    authors = scored.select("video_id", "author_handle")
    assert _rows(EG.by_author(scored.drop("author_handle"), authors)) == [
        ("ann", "positive", 2, 40, 2), ("bo", "negative", 1, 5, 1), ("bo", None, 1, 1, 1)]
    known = scored.where(F.col("sentiment").isNotNull())
    assert _rows(TM.frequencies_by_class(known)) == [("positive", "cat", 1, 0.5), ("positive", "dog", 2, 1.0)]
    assert _rows(EG.approx_engagement_quantiles(scored, measures=["playCount"])) == [
        ("negative", "playCount", 1, 5.0, 5.0, 5.0), ("positive", "playCount", 2, 10.0, 10.0, 30.0)]


def test_models_train_evaluate_and_score_the_same_in_batch_and_stream(spark, sf001):
    trained = model_jobs.train_sentiment_models(spark, sf001, layer_sets=[(100, 4, 3), (100, 3)], max_iter=15).collect()
    saved = {r.model_name: r for r in model_jobs.list_saved_models(spark, sf001).collect()}
    assert {r.model_name for r in trained} == set(saved)
    for r in model_jobs.evaluate_models(spark, sf001).collect():
        assert r.hamming_loss == pytest.approx(1 - saved[r.model_name].accuracy)
    batch = {r.video_id: (r.prediction, r.sentiment) for r in model_jobs.score_videos(spark, sf001).collect()}
    stream = {r.video_id: (r.prediction, r.sentiment) for r in streaming_jobs.streaming_video_scoring(spark, sf001).collect()}
    assert batch == stream
    assert set(batch) == {r.video_id for r in video_jobs.prepared_videos(spark, sf001).select("video_id").collect()}
