"""Training, evaluation and scoring jobs.

Artifacts (word vectors, label index, feature table, classifiers, manifest, metrics) are
written under the output folder, in a namespace derived from the input folder, so that
later jobs (evaluation, scoring) load what training saved instead of refitting. Each training run has a
new folder and publishes a manifest of it last; readers take all parts from one manifest.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from moodlens.functions import text as T
from moodlens.functions.vectors import scale
from moodlens.operators import corpus as C
from moodlens.operators import engagement as EG
from moodlens.operators import metrics as M
from moodlens.operators import models as MD
from moodlens.operators import videos as V
from moodlens.operators.embeddings import add_vector_sum, numbered
from moodlens.plans import corpus_jobs, video_jobs
from moodlens.session import input_path, run_path
from moodlens.sources.files import read_csv, write_csv, write_json, write_table
from moodlens.sources.tables import read_table


MANIFEST = ("model_name string, layers array<int>, accuracy double, path string, n_train bigint, n_test bigint, "
            "run string, published string")
_training = threading.Lock()


# ---- document vectors from the pretrained table -----------------------------------

def document_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Mean pretrained vector per corpus row; unknown tokens count in the divisor."""
    corpus = numbered(corpus_jobs.corpus(spark, root), "corpus").withColumn("_size", F.size(T.split_clean("clean")))
    summed = add_vector_sum(corpus, F.col("clean"), read_table(spark, root, "pretrained_vectors"), "_s", spent=["clean"])
    return summed.select(
        "clean_text", "category",
        scale(F.col("_s.sum"), F.col("_size")).alias("vector"),
        F.col("_s.n_known").alias("n_known"),
    )


def export_document_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Write document vectors as headed, quoted CSV with the vector as a JSON array.

    Numbers have the digits of a float, as the word vectors do: more would be noise, and most of the file.
    """
    out = document_vectors(spark, root).select(
        "clean_text", "category", F.to_json(F.col("vector").cast("array<float>")).alias("vector_json")
    )
    path = run_path(spark, root, "document_vectors_csv")
    write_csv(out, path)
    return read_csv(spark, path, out.schema)


# ---- training ----------------------------------------------------------------------

def _split_corpus(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The corpus with its split, written once so every later step reads the same rows."""
    path = f"{run}/split_corpus"
    write_table(C.assign_split(corpus_jobs.corpus(spark, root)), path)
    return spark.read.parquet(path)


def _fit_vectors(run: str, split: DataFrame, vocabulary_size: int | None):
    train_tokens = split.where(F.col("split") == "train").select(T.split_clean("clean").alias("tokens"))
    model = MD.fit_word_vectors(train_tokens, vocabulary_size=vocabulary_size)
    model.write().save(f"{run}/word_vectors")
    return model


def _write_features(spark: SparkSession, root: str, run: str, vocabulary_size: int | None) -> DataFrame:
    """Split, word vectors, label index and feature table of one run."""
    split = _split_corpus(spark, root, run)
    w2v = _fit_vectors(run, split, vocabulary_size)
    write_table(C.label_index(split.where(F.col("split") == "train")), f"{run}/label_index")
    index = spark.read.parquet(f"{run}/label_index")
    unseen = split.select("category").distinct().join(index, "category", "left_anti").collect()
    if unseen:
        raise ValueError(f"no training rows of class {', '.join(str(r.category) for r in unseen)}")
    embedded = MD.embed(split.withColumn("_tokens", T.split_clean("clean")), w2v, "_tokens", "_vec")
    labelled = embedded.join(F.broadcast(index.select("category", "label")), "category")
    features = labelled.select("clean_text", "category", vector_to_array("_vec").alias("features"), "label", "split")
    write_table(features, f"{run}/features")
    return spark.read.parquet(f"{run}/features")


def write_feature_table(spark: SparkSession, root: str, vocabulary_size: int | None = None) -> DataFrame:
    return _write_features(spark, root, run_path(spark, root, "models"), vocabulary_size)


def fit_word_vectors(spark: SparkSession, root: str, vocabulary_size: int | None = None) -> DataFrame:
    """Vectors of the training words, of all of them or of at most the ``vocabulary_size`` most frequent."""
    run = run_path(spark, root, "models")
    return MD.vector_table(_fit_vectors(run, _split_corpus(spark, root, run), vocabulary_size))


def train_sentiment_models(spark: SparkSession, root: str,
                           layer_sets: Sequence[Sequence[int]] = MD.LAYER_SETS,
                           max_iter: int = MD.MLP_MAX_ITER, vocabulary_size: int | None = None) -> DataFrame:
    """Embed, split, index, train one classifier per layer set, save all artifacts.

    Give ``vocabulary_size`` for a large corpus, as the word vectors pass through Spark's driver.
    """
    run = run_path(spark, root, "models")
    features = _write_features(spark, root, run, vocabulary_size)
    train = features.where(F.col("split") == "train")
    test = features.where(F.col("split") == "test")
    counts = features.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    models = MD.fit_classifiers(train, layer_sets, max_iter=max_iter)

    def save(layers: Sequence[int], model: MultilayerPerceptronClassificationModel) -> tuple:
        acc = MD.accuracy_of(MD.predict(model, test))
        name = MD.model_name(layers, acc)
        path = f"{run}/classifiers/{name}"
        model.write().save(path)
        return name, [int(x) for x in layers], float(acc), path, int(counts.n_train), int(counts.n_test)

    export = features.select("clean_text", "category", F.to_json("features").alias("features_json"), "label", "split")
    # These jobs don't need each other; side by side they leave no core idle.
    own = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        saved = [pool.submit(own(save), *pair) for pair in zip(layer_sets, models, strict=True)]
        pool.submit(own(write_csv), export, f"{run}/features_csv").result()
        records = [s.result() for s in saved]
    published = run_path(spark, root, "manifests")
    fields = StructType.fromDDL(MANIFEST)
    rows = [dict(zip(fields.names, (*r, run, published), strict=True)) for r in records]
    manifest = spark.createDataFrame(pa.Table.from_pylist(rows), fields).coalesce(1)
    write_json(manifest.select("model_name", "layers", "accuracy"), f"{run}/accuracy")
    write_table(manifest, published)
    return manifest.select("model_name", "layers", "accuracy", "n_train", "n_test")


def saved_models(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest published last for this input; None before the first one."""
    try:
        every = spark.read.schema(MANIFEST).parquet(input_path(spark, root, "manifests", "*"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = every.agg(F.max("published")).first()[0]
    return None if last is None else every.where(F.col("published") == last)


def ensure_trained(spark: SparkSession, root: str) -> DataFrame:
    """The saved manifest, training first when nothing has been saved for this input.

    Jobs of one process that start together wait for a single training."""
    with _training:
        manifest = saved_models(spark, root)
        if manifest is None:
            train_sentiment_models(spark, root)
            manifest = saved_models(spark, root)
    return manifest


def _part(manifest: DataFrame, name: str) -> str:
    """Path of a table or model of the manifest's training run."""
    return f"{manifest.first().run}/{name}"


def list_saved_models(spark: SparkSession, root: str) -> DataFrame:
    return ensure_trained(spark, root).select("model_name", "layers", "accuracy", "path")


def fit_classifier(spark: SparkSession, root: str, layers: Sequence[int] = MD.LAYER_SETS[0]) -> DataFrame:
    """Train one classifier on the training features; returns its test predictions.

    Reuses the feature table saved by an earlier run for this input, else writes it.
    """
    manifest = saved_models(spark, root)
    features = write_feature_table(spark, root) if manifest is None else spark.read.parquet(_part(manifest, "features"))
    model = MD.fit_classifier(features.where(F.col("split") == "train"), layers)
    return MD.predict(model, features.where(F.col("split") == "test")).select(
        "clean_text", "category", "label", "probability", "prediction"
    )


def _names(index: DataFrame) -> dict[int, str]:
    return {int(r.label): r.name for r in index.select("label", "name").collect()}


def _best_model(manifest: DataFrame, model_name: str | None):
    rows = manifest.select("model_name", "path", "accuracy").collect()
    if model_name:
        rows = [r for r in rows if r.model_name == model_name]
    return max(rows, key=lambda r: r.accuracy)


def predict_sentiment(spark: SparkSession, root: str, model_name: str | None = None) -> DataFrame:
    manifest = ensure_trained(spark, root)
    best = _best_model(manifest, model_name)
    test = spark.read.parquet(_part(manifest, "features")).where(F.col("split") == "test")
    return MD.predict(MD.load_classifier(best.path), test).select(
        "clean_text", "category", "label", "probability", "prediction"
    )


def _test_predictions(spark: SparkSession, manifest: DataFrame) -> list[DataFrame]:
    """Predictions of every saved classifier for the stored test split."""
    test = spark.read.parquet(_part(manifest, "features")).where(F.col("split") == "test")
    models = manifest.select("model_name", "path").collect()
    return [MD.predict(MD.load_classifier(r.path), test).withColumn("model_name", F.lit(r.model_name)) for r in models]


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per saved classifier on the stored test split, written as JSON records."""
    manifest = ensure_trained(spark, root)
    names = _names(spark.read.parquet(_part(manifest, "label_index")))
    cells = reduce(DataFrame.unionByName, [M.cells(pred, "model_name") for pred in _test_predictions(spark, manifest)])
    report = M.report_from_cells(cells, names).withColumnRenamed("n", "n_test")
    report = report.join(F.broadcast(manifest.select("model_name", "layers")), "model_name")
    cols = ["model_name", "layers", "n_test", "confusion", "hamming_loss", "log_loss"] + [
        f"{m}_{c}" for c in M.CLASS_ORDER for m in ("precision", "recall", "f1")
    ]
    out = report.select(*cols)
    path = run_path(spark, root, "evaluation")
    write_json(out, path)
    return spark.read.schema(out.schema).json(path)


def model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted probability against accuracy by decile, per saved classifier."""
    columns = ["model_name", "label", "prediction", "probability"]
    every = [pred.select(*columns) for pred in _test_predictions(spark, ensure_trained(spark, root))]
    return M.calibration(reduce(DataFrame.unionByName, every))


def score_text(spark: SparkSession, manifest: DataFrame, df: DataFrame, text_col: str, model_name: str | None = None) -> DataFrame:
    """Add ``prediction``, ``probability`` and ``sentiment`` of a cleaned text column.

    Word vectors, label index and classifier (the best one unless named) all come from the
    training run of ``manifest``. Null texts are scored like texts without a known word.
    """
    best = _best_model(manifest, model_name)
    w2v = MD.load_word_vectors(_part(manifest, "word_vectors"))
    index = spark.read.parquet(_part(manifest, "label_index"))
    tokens = F.coalesce(T.split_clean(text_col), F.array().cast("array<string>"))
    embedded = MD.embed(df.withColumn("_tokens", tokens), w2v, "_tokens", "features")
    pred = MD.predict(MD.load_classifier(best.path), embedded)
    return EG.decode_with_index(pred, index)


def score_prepared(spark: SparkSession, root: str, prepared: DataFrame, model_name: str | None = None) -> DataFrame:
    """Sentiment of prepared videos from the saved word vectors and a saved classifier."""
    return score_text(spark, ensure_trained(spark, root), prepared, "clean", model_name)


def first_network(manifest: DataFrame) -> str | None:
    """Name of the saved classifier with the first layer set."""
    layers = F.array(*[F.lit(n) for n in MD.LAYER_SETS[0]])
    model = manifest.where(F.col("layers") == layers).first()
    return model.model_name if model else None


def validate_video_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each human summary and of the generated one of the same video, by the first
    network; the share of summaries where they agree is written as a JSON record."""
    manifest = ensure_trained(spark, root)
    scored = video_jobs.cleaned_summaries(spark, root).select("annotation_id", "human_clean", "summary_clean")
    for text, name in (("human_clean", "human_sentiment"), ("summary_clean", "generated_sentiment")):
        found = score_text(spark, manifest, scored, text, first_network(manifest))
        scored = found.select(*scored.columns, F.when(F.col(text).isNotNull(), F.col("sentiment")).alias(name))
    path = run_path(spark, root, "video_sentiment_validation")
    write_table(scored.withColumn("agree", F.col("human_sentiment") == F.col("generated_sentiment")), path)
    out = spark.read.parquet(path)
    share = out.agg(F.count("agree").alias("n_compared"), F.avg(F.col("agree").cast("int")).alias("share_agreeing"))
    write_json(share, f"{path}-share")
    return out


def score_videos(spark: SparkSession, root: str, model_name: str | None = None) -> DataFrame:
    prepared = video_jobs.prepared_videos(spark, root)
    scored = score_prepared(spark, root, prepared, model_name).select(
        "video_id", "prediction", "sentiment", "probability"
    )
    path = run_path(spark, root, "scored_videos")
    write_table(scored, path)
    return spark.read.parquet(path)


def scored_video_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of videos per predicted sentiment and month of upload, by the first network."""
    scored = score_videos(spark, root, first_network(ensure_trained(spark, root)))
    # Days since 1970 are counted in UTC, whatever the session's time zone is.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("createTime") / 86_400).cast("int"))
    uploads = V.latest_snapshots(read_table(spark, root, "short_videos")).select("video_id", F.trunc(day, "month").alias("month"))
    return EG.drift(scored.join(uploads, "video_id"))


def corpus_to_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Raw labelled sources to metrics records in one run."""
    corpus_jobs.build_corpus(spark, root)
    train_sentiment_models(spark, root)
    return evaluate_models(spark, root)
