"""Per-video merges, vector lookups, and streaming jobs against their batch definitions."""

import pytest
from pyspark.sql import functions as F

from moodlens.functions.vectors import cosine, scale
from moodlens.operators import videos as V
from moodlens.operators.embeddings import ROW, add_vector_sum, numbered
from moodlens.plans import video_jobs
from moodlens.sources.tables import read_table, stream_table
from moodlens.streaming import jobs as J


def _sorted(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0] if key == 0 else t)


def test_caption_state_merges_in_any_batches(spark, sf001):
    caps = read_table(spark, sf001, "video_captions")
    whole = V.caption_upsert(caps)
    a, b, c = caps.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = V.merge_caption_state(V.merge_caption_state(V.caption_state(c), V.caption_state(a)), V.caption_state(b))
    assert _sorted(V.caption_rows(merged), 0) == _sorted(whole, 0)


def test_snapshot_state_merges_with_repeated_deliveries(spark, sf001):
    snaps = read_table(spark, sf001, "short_videos")
    whole = V.latest_snapshots(snaps)
    a, b = snaps.randomSplit([0.5, 0.5], seed=3)
    merged = V.merge_snapshot_state(V.snapshot_state(a.unionByName(b.limit(50))), V.snapshot_state(b))
    assert _sorted(V.snapshot_rows(merged), 0) == _sorted(whole, 0)


def test_summed_vectors_count_unknown_tokens(spark):
    vectors = spark.createDataFrame([("a", [2.0, 4.0]), ("b", [1.0, 0.0]), ("a", [2.0, 4.0]), (None, [9.0, 9.0]), ("c", None)],
                                    "word string, vector array<float>")
    docs = spark.createDataFrame([(["a", "zz"],), (["zz"],), ([],), (None,), (["a", "b", "a"],)], "t array<string>")
    summed = add_vector_sum(numbered(docs.coalesce(1), "docs"), F.col("t"), vectors, "s").orderBy(ROW)
    out = summed.withColumn("n", F.size("t")).select(
        scale(F.col("s.sum"), F.col("n")).alias("mean"), F.col("s.n_known").alias("k")).collect()
    assert out[0].mean == [1.0, 2.0] and out[0].k == 1  # half of the vector of "a"
    assert out[1].mean == [0.0, 0.0] and out[1].k == 0
    assert out[2].mean == [0.0, 0.0] and out[2].k == 0
    assert out[3].mean is None
    assert out[4].mean == pytest.approx([5.0 / 3, 8.0 / 3]) and out[4].k == 3


def test_vectors_are_not_shuffled_for_each_token(spark):
    vectors = spark.createDataFrame([("a", [1.0] * 50), ("b", [2.0] * 50)], "word string, vector array<float>")
    docs = spark.range(40_000).select(F.array(*[F.lit(x) for x in "abba"]).alias("t"), "id")
    summed = add_vector_sum(numbered(docs.coalesce(1), "many-docs"), F.col("t"), vectors, "s")
    assert "Summarizer" not in (plan := summed._jdf.queryExecution().toString()) and "FlatMapCoGroupsInArrow" in plan
    assert summed.where("s.n_known = 4 and s.sum[49] = 6").count() == 40_000


def test_texts_travel_once_with_their_vectors(spark):
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([("x", "a b a"), ("y", None), ("z", "c")], "name string, t string")
    summed = add_vector_sum(numbered(docs, "texts"), F.col("t"), vectors, "s", spent=["t"])
    assert summed.columns == ["name", ROW, "s"]
    assert _sorted(summed.select("name", "s.sum", "s.n_known"), 0) == [("x", [4.0], 3), ("y", None, None), ("z", [0.0], 0)]


def test_cosine_edges(spark):
    df = spark.createDataFrame([([1.0, 0.0], [2.0, 0.0]), ([0.0, 0.0], [1.0, 1.0]), (None, [1.0, 1.0])],
                               "a array<double>, b array<double>")
    got = [r[0] for r in df.select(cosine(F.col("a"), F.col("b"))).collect()]
    assert got == [1.0, 0.0, None]


def test_validated_similarity_nulls(spark, sf001):
    v = video_jobs.validate_summaries(spark, sf001)
    bad = v.where((F.col("summary_clean").isNull() | F.col("human_clean").isNull()) & F.col("similarity").isNotNull())
    assert bad.count() == 0
    assert v.count() == read_table(spark, sf001, "summary_annotations").count()


def _split_table(spark, root, name, parts, folder):
    """Write a table as several files in order, so a stream sees several micro-batches."""
    df = read_table(spark, root, name)
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        piece.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_streaming_caption_upsert_restarts_without_loss(spark, sf001, tmp_path):
    src = tmp_path / "src"
    dirs = _split_table(spark, sf001, "video_captions", 3, str(tmp_path / "pieces"))
    import shutil
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, d in enumerate(dirs):
        for f in sorted((p for p in __import__("pathlib").Path(d).glob("*.parquet"))):
            shutil.copy(f, src / f"batch{i}.parquet")
        stream = stream_table(spark, str(src), "video_captions", file_glob="*.parquet")
        J.upsert_captions(stream, sink, ckpt)  # one run per arriving file: a restart each time
    got = J.current_captions(spark, sink).select(*V.CAPTION_COLUMNS)
    want = V.caption_upsert(read_table(spark, sf001, "video_captions")).select(*V.CAPTION_COLUMNS)
    assert _sorted(got, 0) == _sorted(want, 0)


def test_streaming_ingest_has_each_pair_once(spark, sf001, tmp_path):
    from moodlens.plans import streaming_jobs, corpus_jobs
    from moodlens.operators import corpus as C

    first = streaming_jobs.streaming_corpus_ingest(spark, sf001)
    again = streaming_jobs.streaming_corpus_ingest(spark, sf001)  # resumes: nothing new
    tweets = read_table(spark, sf001, "tweet_posts")
    comments = spark.createDataFrame([], "comment_id long, clean_comment string, category int")
    reviews = spark.createDataFrame([], "review_id string, text string, stars double")
    batch = C.build_corpus(C.valid_rows(C.union_corpora(tweets, comments, reviews)), corpus_jobs.cleaner_for(spark, sf001))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))
    assert first.count() == again.count()


def test_top_terms_and_sketch_bounds(spark, sf001):
    from moodlens.operators import terms as TM

    prepared = video_jobs.prepared_videos(spark, sf001)
    v = prepared.count()
    exact = {r.term: r.n_videos for r in TM.term_counts(prepared).collect()}
    top = TM.top_terms(prepared, 20).collect()
    ordered = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.term, r.n_videos, r.rank) for r in top] == [(t, n, i + 1) for i, (t, n) in enumerate(ordered)]
    est = {r.term: r.n_videos_est for r in TM.approx_top_terms(prepared, 20).collect()}
    assert len(est) <= 20
    assert all(abs(n - exact[t]) <= 0.001 * v for t, n in est.items())
    cut = ordered[-1][1]
    assert all(t in est for t, n in exact.items() if n > cut + 0.002 * v)
