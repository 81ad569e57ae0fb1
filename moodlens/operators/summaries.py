"""Human reference summaries against generated summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.functions.stats import approx_quartiles, finish_quartiles
from moodlens.functions.urls import normal_url
from moodlens.functions.vectors import cosine
from moodlens.operators.cleaning import TextCleaner
from moodlens.operators.embeddings import add_vector_sum, numbered
from moodlens.operators.statistics import describe
from moodlens.operators.videos import latest_snapshots, latest_success
from moodlens.session import materialize


def generated_by_url(snapshots: DataFrame, captions: DataFrame) -> DataFrame:
    """(webVideoUrl, video_id) for every distinct non-null URL of the snapshots, with the
    summary of the video's latest successful caption (null when it has none)."""
    urls = snapshots.where(F.col("webVideoUrl").isNotNull()).select("webVideoUrl", "video_id").distinct()
    summaries = latest_success(captions).select("video_id", "summary")
    return urls.join(summaries, "video_id", "left")


def attach_generated(annotations: DataFrame, generated: DataFrame) -> DataFrame:
    """Left join on the exact URL; unmatched or null URLs keep the annotation with nulls.

    Rows without a URL match nothing, so they stay out of the join, where one task would get
    them all.
    """
    columns = ["annotation_id", "webVideoUrl", "annotator", "summary_from_human", "video_id", "summary"]
    has_url = F.col("webVideoUrl").isNotNull()
    matched = annotations.where(has_url).join(generated, "webVideoUrl", "left").select(columns)
    missing = {c: F.lit(None).cast(generated.schema[c].dataType) for c in ("video_id", "summary")}
    return matched.unionByName(annotations.where(~has_url).withColumns(missing).select(columns))


def clean_generated(cleaner: TextCleaner, summary: str = "summary") -> Column:
    return cleaner.clean(T.strip_phrase(F.col(summary), T.SUMMARY_OPENING))


def clean_human(cleaner: TextCleaner) -> Column:
    return cleaner.clean(T.strip_phrase(F.col("summary_from_human"), T.HUMAN_OPENING))


def clean_both(attached: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Annotations with ``summary_clean`` and ``human_clean``, the generated and the human text."""
    return attached.select(
        "annotation_id", "webVideoUrl", "video_id", "annotator",
        clean_generated(cleaner).alias("summary_clean"), clean_human(cleaner).alias("human_clean"),
    )


def validate(attached: DataFrame, cleaner: TextCleaner, vectors: DataFrame) -> DataFrame:
    """Cosine similarity of summed pretrained vectors of both cleaned texts.

    0.0 when either sum is all zeros; null when either cleaned text is null.
    """
    cleaned = clean_both(attached, cleaner)
    summed = numbered(cleaned, "cleaned-summaries")
    for text in ("summary_clean", "human_clean"):
        summed = add_vector_sum(summed, F.col(text), vectors, f"_{text}")
    similarity = cosine(F.col("_summary_clean.sum"), F.col("_human_clean.sum"))
    return summed.select(*cleaned.columns, similarity.alias("similarity"))


def resolve_urls(annotations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find the video of each annotation by the normal form of its URL (see ``normal_url``).

    Adds ``n_candidates``, the videos that have such a URL in any snapshot; ``video_id``, if there is one;
    and ``match``: ``exact`` if that video has the very URL, ``repaired`` if not, ``ambiguous`` or
    ``none``. URLs that are null or empty in normal form match nothing; they stay out of the
    joins, where one task would get them all.
    """
    form = normal_url(F.col("webVideoUrl"))
    known = snapshots.where(F.col("webVideoUrl").isNotNull()).select("webVideoUrl", form.alias("_form"), "video_id").where("_form != ''")
    candidates = known.select("_form", "video_id").distinct().groupBy("_form").agg(
        F.count("*").alias("n_candidates"), F.min("video_id").alias("video_id"))
    exact = known.select("webVideoUrl").distinct().withColumn("_exact", F.lit(True))
    forms = annotations.drop("video_id").withColumn("_form", form)
    usable = F.coalesce(F.col("_form") != "", F.lit(False))
    joined = forms.where(usable).join(candidates, "_form", "left").join(exact, "webVideoUrl", "left")
    nothing = {c: F.lit(None).cast(joined.schema[c].dataType) for c in ("n_candidates", "video_id", "_exact")}
    found = joined.unionByName(forms.where(~usable).withColumns(nothing))
    n = F.coalesce("n_candidates", F.lit(0).cast("bigint"))
    match = F.when(n == 0, "none").when(n > 1, "ambiguous").when(F.col("_exact"), "exact").otherwise("repaired")
    return found.withColumns({"n_candidates": n, "match": match, "video_id": F.when(n == 1, F.col("video_id"))}).drop("_form", "_exact")


def agreement(resolved: DataFrame, cleaner: TextCleaner, vectors: DataFrame) -> DataFrame:
    """Similarity of the summaries that two annotators wrote of one video, for every such pair.

    ``resolved`` are annotations with their ``video_id``. Each text is cleaned and its vectors are
    added up once, however many pairs it is in; similarity is that of ``validate``.
    """
    texts = resolved.where(F.col("video_id").isNotNull()).select("annotation_id", "video_id", "annotator", clean_human(cleaner).alias("clean"))
    summed = add_vector_sum(numbered(texts, "cleaned-annotations"), F.col("clean"), vectors, "_added")
    rows = materialize(summed.select("annotation_id", "video_id", "annotator", F.col("_added.sum").alias("sum")), "annotation-vectors")
    pairs = rows.alias("a").join(rows.alias("b"), F.expr("a.video_id = b.video_id and a.annotation_id < b.annotation_id and a.annotator != b.annotator"))
    return pairs.select(
        F.col("a.annotation_id").alias("annotation_id_1"), F.col("b.annotation_id").alias("annotation_id_2"), "a.video_id",
        cosine(F.col("a.sum"), F.col("b.sum")).alias("similarity"))


def describer_quality(snapshots: DataFrame, captions: DataFrame, annotations: DataFrame, cleaner: TextCleaner, vectors: DataFrame, step: int = 15) -> DataFrame:
    """Attempts, successes and similarity to human summaries per describer model and video length.

    Every successful caption meets every annotation with exactly a URL of its video; both texts
    are prepared once, before they meet. ``seconds_from`` is the length rounded down to a multiple of
    ``step`` seconds, null for videos without a snapshot.
    """
    ok = F.col("result").isNotNull()
    urls = snapshots.where(F.col("webVideoUrl").isNotNull()).select("webVideoUrl", "video_id").distinct()
    compared = urls.join(annotations, "webVideoUrl", "left_semi").select("video_id").distinct()

    def vectors_of(texts: DataFrame, name: str) -> DataFrame:
        known = numbered(texts.where(F.col("clean").isNotNull()), name)
        summed = add_vector_sum(known, F.col("clean"), vectors, "_added")
        return summed.select(*[c for c in texts.columns if c != "clean"], F.col("_added.sum").alias(name))

    described = captions.where(ok).join(compared, "video_id", "left_semi")
    generated = vectors_of(described.select("model_name", "video_id", clean_generated(cleaner, "result.summary").alias("clean")), "generated")
    human = vectors_of(annotations.where(F.col("webVideoUrl").isNotNull()).select("webVideoUrl", clean_human(cleaner).alias("clean")), "human")
    met = generated.join(urls, "video_id").join(human, "webVideoUrl")
    none = F.lit(0).cast("bigint")
    pairs = met.select("model_name", "video_id", none.alias("n_attempts"), none.alias("n_success"), cosine(F.col("generated"), F.col("human")).alias("similarity"))
    attempts = captions.select(
        "model_name", "video_id", F.lit(1).cast("bigint").alias("n_attempts"), ok.cast("bigint").alias("n_success"), F.lit(None).cast("double").alias("similarity"))
    lengths = latest_snapshots(snapshots).select("video_id", (F.floor(F.col("duration_s") / step) * step).cast("int").alias("seconds_from"))
    return attempts.unionByName(pairs).join(lengths, "video_id", "left").groupBy("model_name", "seconds_from").agg(
        F.sum("n_attempts").alias("n_attempts"), F.sum("n_success").alias("n_success"),
        F.count("similarity").alias("n_compared"), F.avg("similarity").alias("mean_similarity"))


def similarity_stats(validated: DataFrame) -> DataFrame:
    return describe(validated, "similarity").select(
        "n", (F.col("n_rows") - F.col("n")).alias("n_null"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_similarity_quantiles(validated: DataFrame) -> DataFrame:
    s = F.col("similarity")
    stats = validated.agg(F.count(s).alias("n"), approx_quartiles(s).alias("_quartiles"))
    return finish_quartiles(stats).select("n", "q25", "q50", "q75")


def match_coverage(attached: DataFrame) -> DataFrame:
    a = F.col("annotation_id")
    return attached.groupBy("annotator").agg(
        F.count_distinct(a).alias("n_annotations"),
        F.count_distinct(F.when(F.col("video_id").isNotNull(), a)).alias("n_matched"),
        F.count_distinct(F.when(F.col("summary").isNotNull(), a)).alias("n_with_summary"),
        F.count_distinct(F.when(F.col("webVideoUrl").isNull(), a)).alias("n_null_url"),
    )


def similarity_by_annotator(validated: DataFrame) -> DataFrame:
    s = F.col("similarity")
    return validated.groupBy("annotator").agg(
        F.count(s).alias("n"),
        F.avg(s).alias("mean_similarity"),
        F.min(s).alias("min_similarity"),
        F.max(s).alias("max_similarity"),
    )
