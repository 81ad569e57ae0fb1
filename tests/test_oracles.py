"""Queries compared with reference SQL run in DuckDB over the same tables (sf0.01)."""

import pytest

from sql_comparison import assert_same, duck_rows
from moodlens.plans import corpus_jobs, video_jobs

CASES = [
    ("stars_to_polarity", corpus_jobs.stars_to_polarity, corpus_jobs.STARS_TO_POLARITY_SQL, ["review_id"]),
    ("normalize_text", corpus_jobs.normalize_text, corpus_jobs.NORMALIZE_TEXT_SQL, ["review_id"]),
    ("tokenize_text", corpus_jobs.tokenize_text, corpus_jobs.TOKENIZE_TEXT_SQL, ["review_id"]),
    ("clean_corpus_text", corpus_jobs.clean_corpus_text, corpus_jobs.CLEAN_CORPUS_TEXT_SQL, ["review_id"]),
    ("review_polarity_by_business", corpus_jobs.review_polarity_by_business,
     corpus_jobs.REVIEW_POLARITY_BY_BUSINESS_SQL, ["business_id"]),
    ("union_corpora", corpus_jobs.union_corpora, corpus_jobs.UNION_CORPORA_VALID_SQL, ["source", "source_key"]),
    ("deduplicate_corpus", corpus_jobs.deduplicate_corpus, corpus_jobs.DEDUPLICATE_CORPUS_SQL,
     ["clean_text", "category"]),
    ("latest_video_snapshots", video_jobs.latest_video_snapshots, video_jobs.LATEST_VIDEO_SNAPSHOTS_SQL, ["video_id"]),
    ("caption_upsert", video_jobs.caption_upsert, video_jobs.CAPTION_UPSERT_SQL, ["video_id"]),
    ("videos_pending_description", video_jobs.videos_pending_description,
     video_jobs.VIDEOS_PENDING_DESCRIPTION_SQL, ["video_id"]),
    ("unpack_caption_result", video_jobs.unpack_caption_result, video_jobs.UNPACK_CAPTION_RESULT_SQL, ["caption_id"]),
    ("media_paths", video_jobs.media_paths, video_jobs.MEDIA_PATHS_SQL, ["video_id", "file_name"]),
    ("caption_failure_report", video_jobs.caption_failure_report, video_jobs.CAPTION_FAILURE_REPORT_SQL,
     ["model_name", "error"]),
    ("strip_caption_phrases", video_jobs.strip_caption_phrases, video_jobs.STRIP_CAPTION_PHRASES_SQL, ["caption_id"]),
    ("attach_generated_summaries", video_jobs.attach_generated_summaries,
     video_jobs.ATTACH_GENERATED_SUMMARIES_SQL, ["annotation_id", "video_id"]),
    ("resolve_annotation_urls", video_jobs.resolve_annotation_urls, video_jobs.RESOLVE_ANNOTATION_URLS_SQL, ["annotation_id"]),
    ("summary_match_coverage", video_jobs.summary_match_coverage, video_jobs.SUMMARY_MATCH_COVERAGE_SQL,
     ["annotator"]),
]

TABLES = ["business_reviews", "tweet_posts", "forum_comments", "short_videos", "video_captions",
          "summary_annotations", "stop_words", "lemma_lexicon"]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, keys):
    assert_same(job(spark, sf001), duck_rows(sf001, sql, TABLES), keys)
