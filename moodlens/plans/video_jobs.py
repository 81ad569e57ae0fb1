"""Jobs over video snapshots, describer attempts and human summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from moodlens.operators import engagement as EG
from moodlens.operators import summaries as S
from moodlens.operators import terms as TM
from moodlens.operators import videos as V
from moodlens.plans.corpus_jobs import cleaner_for
from moodlens.session import input_name, input_path, materialize, new_run, run_path
from moodlens.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "short_videos")


def _captions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_captions")


def _merge(state: DataFrame, root: str, table: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the state of the batch in ``root`` to ``table``; return the state of all its batches.

    Each run writes a folder of its own. Where a batch was merged before, its newest run
    replaces the earlier ones, so a repeated or restarted job counts nothing twice.
    """
    run = new_run()
    marked = state.withColumns({"batch": F.lit(input_name(root)), "run": F.lit(run)})
    marked.write.parquet(f"{table}/{run}")
    every = state.sparkSession.read.schema(marked.schema).parquet(f"{table}/*")
    newest = every.groupBy("batch").agg(F.max("run").alias("run"))
    return combine(every.join(newest, ["batch", "run"], "left_semi"))


def latest_video_snapshots(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the snapshots in ``root`` into ``table`` (by default a new one); one row per video."""
    state = V.snapshot_state(_snapshots(spark, root))
    table = table or run_path(spark, root, "current_videos")
    return V.snapshot_rows(_merge(state, root, table, V.combine_snapshot_states))


def caption_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the attempts in ``root`` into ``table`` (by default a new one); one row per video."""
    state = V.caption_state(_captions(spark, root))
    table = table or run_path(spark, root, "current_captions")
    return V.caption_rows(_merge(state, root, table, V.combine_caption_states))


def videos_pending_description(spark: SparkSession, root: str) -> DataFrame:
    return V.pending_descriptions(_snapshots(spark, root), _captions(spark, root))


def unpack_caption_result(spark: SparkSession, root: str) -> DataFrame:
    return V.unpack_result(_captions(spark, root))


def media_paths(spark: SparkSession, root: str, media_root: str = "") -> DataFrame:
    s = _snapshots(spark, root)
    return s.select("video_id", "file_name", V.media_path(F.col("file_name"), media_root).alias("media_path"))


def engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Plays, likes, comments and shares gained from one snapshot of a video to the next."""
    return EG.growth(_snapshots(spark, root))


def caption_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return V.failure_report(_captions(spark, root))


def strip_caption_phrases(spark: SparkSession, root: str) -> DataFrame:
    return V.strip_openings(_captions(spark, root))


def prepared_videos(spark: SparkSession, root: str) -> DataFrame:
    """Prepared video text as a lazy plan."""
    return V.prepare_text(_snapshots(spark, root), _captions(spark, root), cleaner_for(spark, root))


def prepare_video_text(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the video texts and write the prepared table keyed by video_id."""
    path = run_path(spark, root, "prepared_videos")
    prepared_videos(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_object_terms(spark: SparkSession, root: str) -> DataFrame:
    return TM.distinct_terms(prepared_videos(spark, root))


def object_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return TM.object_frequencies(prepared_videos(spark, root))


def top_object_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return TM.top_terms(prepared_videos(spark, root), k)


def approx_top_object_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return TM.approx_top_terms(prepared_videos(spark, root), k)


def _attached(spark: SparkSession, root: str) -> DataFrame:
    generated = S.generated_by_url(_snapshots(spark, root), _captions(spark, root))
    return S.attach_generated(read_table(spark, root, "summary_annotations"), generated)


def attach_generated_summaries(spark: SparkSession, root: str) -> DataFrame:
    return _attached(spark, root)


def cleaned_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Each human summary with the generated one of the same video, both cleaned."""
    return S.clean_both(_attached(spark, root), cleaner_for(spark, root))


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return S.validate(_attached(spark, root), cleaner_for(spark, root), read_table(spark, root, "pretrained_vectors"))


def validate_summaries(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).select(
        "annotation_id", "webVideoUrl", "video_id", "summary_clean", "human_clean", "similarity"
    )


def similarity_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.similarity_stats(_validated(spark, root))


def approx_similarity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_similarity_quantiles(_validated(spark, root))


def summary_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    return S.match_coverage(_attached(spark, root))


def summary_similarity_by_annotator(spark: SparkSession, root: str) -> DataFrame:
    return S.similarity_by_annotator(_validated(spark, root))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return S.resolve_urls(read_table(spark, root, "summary_annotations"), _snapshots(spark, root))


def resolve_annotation_urls(spark: SparkSession, root: str) -> DataFrame:
    """The video behind each human summary, also where its URL was mistyped."""
    return _resolved(spark, root).select("annotation_id", "webVideoUrl", "video_id", "n_candidates", "match")


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How similar two people's summaries of one video are, as the yardstick for generated ones."""
    return S.agreement(_resolved(spark, root), cleaner_for(spark, root), read_table(spark, root, "pretrained_vectors"))


def describer_quality(spark: SparkSession, root: str) -> DataFrame:
    """Failures of each describer model and its similarity to human summaries, by video length."""
    return S.describer_quality(
        _snapshots(spark, root), _captions(spark, root), read_table(spark, root, "summary_annotations"),
        cleaner_for(spark, root), read_table(spark, root, "pretrained_vectors"))


# ---- describing videos with a caller-supplied model --------------------------------

ATTEMPTS = "video_id bigint, object string, summary string, error string, run string"


def _attempts(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(ATTEMPTS).parquet(f"{table}/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ATTEMPTS)


def _describe_in_parts(pending: DataFrame, load_describer: Callable, keep: Callable[[DataFrame, str, int], None],
                       partitions: int | None, parts: int) -> None:
    """Describe the ``pending`` videos in ``parts`` steps; ``keep`` saves what each found, given a run
    of its own and the step's number, so a stop loses one step at most."""
    from moodlens.operators.describe import describe_media

    n = partitions or pending.sparkSession.sparkContext.defaultParallelism
    for part in range(parts):
        some = pending.where(F.pmod(F.xxhash64("video_id"), F.lit(parts)) == part)
        keep(describe_media(some.repartition(n, "video_id"), load_describer), new_run(), part)


def describe_videos(spark: SparkSession, root: str, load_describer: Callable, media_root: str = "",
                    table: str | None = None, partitions: int | None = None, parts: int = 8) -> DataFrame:
    """Describe every video lacking a successful description and keep the results.

    ``load_describer`` returns the describer and runs once per Python worker. Attempts are saved
    in ``parts`` steps under ``table``, each in a folder of its own, so a rerun after a stop only
    describes videos that still lack a success.
    Returns one row per video of ``root``: the metadata of its newest snapshot with its
    latest successful description if any, else its latest failure.
    """
    table = table or input_path(spark, root, "described_videos")
    latest = V.latest_snapshots(_snapshots(spark, root)).select(
        "video_id", "webVideoUrl", "file_name",
        V.media_path(F.col("file_name"), media_root).alias("media_path"),
        "playCount", "commentCount", "diggCount", "shareCount",
    )
    done = _attempts(spark, table).where(F.col("error").isNull()).select("video_id").distinct()
    pending = materialize(latest.join(done, "video_id", "left_anti"), "pending-videos")

    def keep(described: DataFrame, run: str, part: int) -> None:
        described.select("video_id", "object", "summary", "error", F.lit(run).alias("run")).write.parquet(f"{table}/{run}")

    _describe_in_parts(pending, load_describer, keep, partitions, parts)
    best = _attempts(spark, table).groupBy("video_id").agg(
        F.max(F.struct(F.col("error").isNull().alias("ok"), "run", "object", "summary", "error")).alias("best")
    )
    return latest.join(best, "video_id").select(latest["*"], "best.object", "best.summary", "best.error")


def all_captions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The captions of ``root`` with those that ``redescribe_videos`` has added in ``table``."""
    table = table or input_path(spark, root, "new_captions")
    captions = _captions(spark, root)
    try:
        return captions.unionByName(spark.read.schema(captions.schema).parquet(f"{table}/*"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return captions


def redescribe_videos(spark: SparkSession, root: str, load_describer: Callable, model_name: str, media_root: str = "",
                      table: str | None = None, partitions: int | None = None, parts: int = 8) -> DataFrame:
    """Describe again, by the model ``model_name``, all videos that only other models have described.

    ``load_describer`` returns the describer and runs once per Python worker. Successes and
    failures are added as captions in ``table`` (see ``all_captions``), in ``parts`` steps; a rerun
    leaves out what has succeeded, whether the last run ended or was stopped.
    Returns a row per video that was due: whether it was ``redescribed``, and its description, the
    new one or else the latest old one.
    """
    table = table or input_path(spark, root, "new_captions")
    captions = all_captions(spark, root, table)
    due = V.due_for_model(_snapshots(spark, root), captions, model_name)
    due = materialize(due.withColumn("media_path", V.media_path(F.col("file_name"), media_root)), "due-videos")
    last_id = captions.agg(F.max("caption_id")).first()[0] or 0

    def keep(described: DataFrame, run: str, part: int) -> None:
        result = F.when(F.col("error").isNull(), F.struct("object", "summary"))
        new = described.select(
            "video_id", "file_name", F.lit(model_name).alias("model_name"), F.current_timestamp().alias("described_at"), result.alias("result"), "error")
        new_id = F.monotonically_increasing_id() * parts + (last_id + 1 + part)
        new.withColumn("caption_id", new_id).write.parquet(f"{table}/{run}")

    _describe_in_parts(due.select("video_id", "file_name", "media_path"), load_describer, keep, partitions, parts)
    added = all_captions(spark, root, table).where((F.col("caption_id") > last_id) & F.col("result").isNotNull())
    new = V.latest_success(added).select("video_id", F.col("object").alias("new_object"), F.col("summary").alias("new_summary"), F.lit(True).alias("ok"))
    chosen = lambda new, old: F.when(F.col("ok"), new).otherwise(F.col(old)).alias(old)
    return due.join(new, "video_id", "left").select(
        "video_id", "media_path", F.coalesce("ok", F.lit(False)).alias("redescribed"), chosen(F.lit(model_name), "model_name"),
        chosen(F.col("new_object"), "object"), chosen(F.col("new_summary"), "summary"))


def prepare_described_videos(spark: SparkSession, root: str, described: DataFrame) -> DataFrame:
    ok = described.where(F.col("error").isNull())
    return V.prepare_described(ok, cleaner_for(spark, root))


# ---- reference SQL (DuckDB dialect) over the raw tables, registered under their names --

LATEST_VIDEO_SNAPSHOTS_SQL = """
SELECT s.video_id, s.author_handle, s.file_name, s.webVideoUrl, s.createTime, s.scraped_at,
       s.playCount, s.diggCount, s.commentCount, s.shareCount, s.duration_s, c.n_snapshots
FROM (SELECT DISTINCT ON (video_id) * FROM short_videos ORDER BY video_id, scraped_at DESC) s
JOIN (SELECT video_id, count(DISTINCT scraped_at)::BIGINT AS n_snapshots FROM short_videos GROUP BY video_id) c
USING (video_id)
"""

CAPTION_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id
              ORDER BY (result IS NOT NULL) DESC, described_at DESC, caption_id DESC) AS rn,
         count(*) OVER (PARTITION BY video_id) AS n_attempts
  FROM video_captions
)
SELECT video_id, caption_id, model_name, described_at, result.object AS object, result.summary AS summary,
       CASE WHEN result IS NULL THEN error END AS error, n_attempts::BIGINT AS n_attempts
FROM ranked WHERE rn = 1
"""

VIDEOS_PENDING_DESCRIPTION_SQL = """
WITH latest AS (SELECT DISTINCT ON (video_id) video_id, file_name FROM short_videos ORDER BY video_id, scraped_at DESC),
failed AS (
  SELECT video_id, count(*)::BIGINT AS n_failed,
         arg_max(error, (described_at, caption_id)) AS last_error
  FROM video_captions WHERE result IS NULL GROUP BY video_id
)
SELECT l.video_id, l.file_name, coalesce(f.n_failed, 0)::BIGINT AS n_failed, f.last_error
FROM latest l LEFT JOIN failed f USING (video_id)
WHERE l.video_id NOT IN (SELECT video_id FROM video_captions WHERE result IS NOT NULL)
"""

UNPACK_CAPTION_RESULT_SQL = """
SELECT caption_id, video_id, result.object AS object, result.summary AS summary, error FROM video_captions
"""

MEDIA_PATHS_SQL = "SELECT video_id, file_name, '' || file_name AS media_path FROM short_videos"

CAPTION_FAILURE_REPORT_SQL = """
WITH ok AS (SELECT DISTINCT video_id FROM video_captions WHERE result IS NOT NULL)
SELECT model_name, error, count(*)::BIGINT AS n_attempts, count(DISTINCT c.video_id)::BIGINT AS n_videos,
       count(DISTINCT ok.video_id)::BIGINT AS n_recovered
FROM video_captions c LEFT JOIN ok USING (video_id)
WHERE error IS NOT NULL GROUP BY model_name, error
"""

STRIP_CAPTION_PHRASES_SQL = """
SELECT caption_id, video_id, replace(result.summary, 'In the video,', '') AS summary_stripped,
       replace(result.object, 'The video', '') AS object_stripped
FROM video_captions
"""

ATTACH_GENERATED_SUMMARIES_SQL = """
WITH best AS (
  SELECT DISTINCT ON (video_id) video_id, result.summary AS summary FROM video_captions
  WHERE result IS NOT NULL ORDER BY video_id, described_at DESC, caption_id DESC
),
gen AS (
  SELECT u.webVideoUrl, u.video_id, b.summary
  FROM (SELECT DISTINCT webVideoUrl, video_id FROM short_videos WHERE webVideoUrl IS NOT NULL) u
  LEFT JOIN best b USING (video_id)
)
SELECT a.annotation_id, a.webVideoUrl, a.annotator, a.summary_from_human, g.video_id, g.summary
FROM summary_annotations a LEFT JOIN gen g ON a.webVideoUrl = g.webVideoUrl
"""

RESOLVE_ANNOTATION_URLS_SQL = """
WITH forms AS (
  SELECT url, rtrim(regexp_replace(trim(url, e' \\t\\r\\n'), '[?#].*$', '', 's'), '/') AS bare
  FROM (SELECT webVideoUrl AS url FROM short_videos UNION SELECT webVideoUrl FROM summary_annotations) WHERE url IS NOT NULL
),
normal AS (
  SELECT url, lower(regexp_extract(bare, '^(.*?://[^/]*)', 1)) || substr(bare, length(regexp_extract(bare, '^(.*?://[^/]*)', 1)) + 1) AS form
  FROM forms WHERE bare <> ''
),
candidates AS (
  SELECT n.form, count(DISTINCT v.video_id)::BIGINT AS n, min(v.video_id) AS video_id
  FROM short_videos v JOIN normal n ON n.url = v.webVideoUrl GROUP BY n.form
)
SELECT a.annotation_id, a.webVideoUrl, CASE WHEN c.n = 1 THEN c.video_id END AS video_id, coalesce(c.n, 0)::BIGINT AS n_candidates,
       CASE WHEN c.n IS NULL THEN 'none' WHEN c.n > 1 THEN 'ambiguous'
            WHEN a.webVideoUrl IN (SELECT webVideoUrl FROM short_videos WHERE webVideoUrl IS NOT NULL) THEN 'exact' ELSE 'repaired' END AS match
FROM summary_annotations a LEFT JOIN normal n ON n.url = a.webVideoUrl LEFT JOIN candidates c ON c.form = n.form
"""

SUMMARY_MATCH_COVERAGE_SQL = """
WITH att AS (""" + ATTACH_GENERATED_SUMMARIES_SQL + """)
SELECT annotator, count(DISTINCT annotation_id)::BIGINT AS n_annotations,
       count(DISTINCT annotation_id) FILTER (WHERE video_id IS NOT NULL)::BIGINT AS n_matched,
       count(DISTINCT annotation_id) FILTER (WHERE summary IS NOT NULL)::BIGINT AS n_with_summary,
       count(DISTINCT annotation_id) FILTER (WHERE webVideoUrl IS NULL)::BIGINT AS n_null_url
FROM att GROUP BY annotator
"""
