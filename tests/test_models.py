"""Model invariants on a small separable corpus built here (made-up texts)."""

import random

import pytest
from moodlens.plans import model_jobs
from moodlens.session import materialize
from moodlens.sources.tables import read_table


def test_calibration_and_validation_use_one_saved_training(spark, sf001):
    before = model_jobs.saved_models(spark, sf001)
    if before is None:
        model_jobs.train_sentiment_models(spark, sf001, layer_sets=[(100, 200, 3), (100, 5, 3)], max_iter=5)
    manifest = model_jobs.saved_models(spark, sf001).first()
    report = {r.model_name: r for r in model_jobs.evaluate_models(spark, sf001).collect()}
    deciles = model_jobs.model_calibration(spark, sf001).collect()
    assert {r.model_name for r in deciles} == report.keys()
    for name, r in report.items():
        own = sorted((d for d in deciles if d.model_name == name), key=lambda d: d.decile)
        assert sum(d.n_rows for d in own) == r.n_test
        assert sum(d.accuracy * d.n_rows for d in own) / r.n_test == pytest.approx(1 - r.hamming_loss)
        assert all(a.max_p < b.min_p for a, b in zip(own, own[1:])) and 1 / 3 - 1e-9 <= own[0].min_p <= own[-1].max_p <= 1 + 1e-9
    rows = model_jobs.validate_video_sentiment(spark, sf001).collect()
    assert sorted(rows) == sorted(model_jobs.validate_video_sentiment(spark, sf001).collect()) and len(rows) == read_table(spark, sf001, "summary_annotations").count()
    for r in rows:
        assert (r.human_sentiment is None, r.generated_sentiment is None) == (r.human_clean is None, r.summary_clean is None)
        assert r.agree == (None if None in (r.human_sentiment, r.generated_sentiment) else r.human_sentiment == r.generated_sentiment)
    assert model_jobs.saved_models(spark, sf001).first() == manifest


def test_a_class_without_training_rows_fails_loudly(spark, tmp_path, monkeypatch):
    rows = [("x", 1, "good food here", "train"), ("y", -1, "bad food here", "test")]
    split = spark.createDataFrame(rows, "clean_text string, category int, clean string, split string")
    monkeypatch.setattr(model_jobs, "_split_corpus", lambda *_: split)
    with pytest.raises(ValueError, match="class -1"):
        model_jobs.write_feature_table(spark, str(tmp_path))
