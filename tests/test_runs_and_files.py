"""Jobs keep inputs and runs apart, resume after a stop, and keep texts intact in files."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from moodlens.operators import describe
from moodlens.plans import model_jobs, streaming_jobs, video_jobs
from moodlens.session import input_path
from moodlens.sources.files import read_csv, write_csv
from moodlens.sources.tables import SCHEMAS, stream_table


def _videos(spark, root, rows):
    """Made-up snapshots (video_id, day, plays) as the only table of ``root``."""
    made = spark.createDataFrame(rows, "video_id long, day int, playCount long").select(
        "*", F.lit("a").alias("author_handle"), F.concat("video_id", F.lit(".mp4")).alias("file_name"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.col("day")).cast("timestamp").alias("scraped_at"),
    )
    columns = [(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["short_videos"]]
    made.select(columns).write.mode("overwrite").parquet(f"{root}/short_videos.parquet")
    return str(root)


def _describer(seen=None):
    """Loads a describer of any path, which leaves a file named like it in ``seen``."""

    def describe_path(path):
        if seen:
            open(f"{seen}/{path}", "w").close()
        return {"object": f"The video {path}", "summary": "In the video, a dog runs."}

    return lambda: describe_path


def test_csv_keeps_texts(spark, tmp_path):
    texts = [" lead", "trail ", 'a "quote", comma', "two\nlines\n", "tab\tend\t"]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), str(tmp_path / "t"))
    assert [r.text for r in read_csv(spark, str(tmp_path / "t"), "n int, text string").orderBy("n").collect()] == texts


def test_inputs_with_the_same_name_stay_apart(spark, tmp_path):
    one = _videos(spark, tmp_path / "a" / "data", [(1, 0, 5), (2, 0, 5)])
    two = _videos(spark, tmp_path / "b" / "data", [(3, 0, 5)])
    assert input_path(spark, one) != input_path(spark, two)
    ids = lambda root: sorted(r.video_id for r in video_jobs.describe_videos(spark, root, _describer(), parts=2).collect())
    assert (ids(one), ids(two), ids(one)) == ([1, 2], [3], [1, 2])


def test_describing_resumes_and_uses_the_newest_snapshot(spark, tmp_path):
    root, seen = _videos(spark, tmp_path / "v", [(k, 0, 5) for k in range(20)]), tmp_path / "seen"
    seen.mkdir()

    whole, calls = describe.describe_media, []

    def stops_halfway(videos, describer):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return whole(videos, describer)

    describe.describe_media = stops_halfway
    try:
        with pytest.raises(KeyboardInterrupt):
            video_jobs.describe_videos(spark, root, _describer(str(seen)), parts=4)
    finally:
        describe.describe_media = whole
    done = {p.name for p in seen.iterdir()}
    assert 0 < len(done) < 20
    seen = tmp_path / "seen-again"
    seen.mkdir()
    _videos(spark, root, [(k, 0, 5) for k in range(20)] + [(7, 1, 99)])
    rows = video_jobs.describe_videos(spark, root, _describer(str(seen)), parts=4).collect()
    assert len(rows) == 20 and {r.playCount for r in rows if r.video_id == 7} == {99}
    assert not done & {p.name for p in seen.iterdir()}


def test_training_jobs_can_run_together(spark, sf001):
    jobs = (model_jobs.fit_word_vectors, model_jobs.write_feature_table)
    with ThreadPoolExecutor(2) as pool:
        vectors, features = pool.map(lambda job: job(spark, sf001).count(), jobs)
    assert vectors and features


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    root = _videos(spark, tmp_path / "s", [(1, 0, 5), (2, 0, 5)])
    query = stream_table(spark, root, "short_videos").writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("streamed").count() == 2


def test_small_files_share_a_micro_batch(spark, tmp_path):
    root = _videos(spark, tmp_path / "s", [(k, 0, 5) for k in range(3)])  # in a file each
    query = stream_table(spark, root, "short_videos").writeStream.format("memory").queryName("shared").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [3]


def _captions(spark, root, rows):
    """Made-up attempts (caption_id, video_id, object; none when it failed) as a table of ``root``."""
    made = spark.createDataFrame(rows, "caption_id long, video_id long, object string").select(
        "caption_id", "video_id", F.date_add(F.lit("2023-01-01").cast("date"), F.col("caption_id").cast("int")).cast("timestamp").alias("described_at"),
        F.when(F.col("object").isNotNull(), F.struct("object", F.lit("A brown dog runs home").alias("summary"))).alias("result"),
        F.when(F.col("object").isNull(), F.lit("timeout")).alias("error"),
    )
    columns = [(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["video_captions"]]
    made.select(columns).write.mode("append").parquet(f"{root}/video_captions.parquet")
    return str(root)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("job, write, first, second", [
    (video_jobs.latest_video_snapshots, _videos, [(1, 0, 5), (2, 3, 5)], [(1, 1, 9), (2, 1, 1), (3, 0, 2)]),
    (video_jobs.caption_upsert, _captions, [(1, 1, "old dog"), (5, 2, None)], [(2, 1, None), (3, 1, "new dog"), (4, 2, "cat")]),
])
def test_batches_merge_to_one_run_over_both(spark, tmp_path, job, write, first, second):
    one, two = write(spark, tmp_path / "one", first), write(spark, tmp_path / "two", second)
    both, table = write(spark, tmp_path / "both", first + second), str(tmp_path / "table")
    want = _rows(job(spark, both))
    assert _rows(job(spark, one, table)) == _rows(job(spark, one))
    assert _rows(job(spark, two, table)) == want
    assert _rows(job(spark, one, table)) == want  # a repeated batch counts nothing twice


def test_streamed_terms_follow_late_metadata_and_new_captions(spark, tmp_path):
    root = _videos(spark, tmp_path / "v", [(1, 0, 5)])
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{root}/stop_words.parquet")
    spark.createDataFrame([("dogs", "dog")], "form string, lemma string").write.parquet(f"{root}/lemma_lexicon.parquet")
    _captions(spark, root, [(1, 1, "dogs near water"), (2, 2, "cats near trees")])

    def streamed():
        return {r.term: r.n_videos for r in streaming_jobs.streaming_object_frequencies(spark, root).collect()}

    assert streamed() == {}  # no engagement counts are known yet but plays
    full = spark.read.schema(SCHEMAS["short_videos"]).parquet(f"{_videos(spark, tmp_path / 'late', [(1, 1, 5), (2, 1, 5)])}/short_videos.parquet")
    full = full.fillna(0, ["diggCount", "commentCount", "shareCount"])
    full.write.mode("append").parquet(f"{root}/short_videos.parquet")
    assert streamed() == {"dog": 1, "near": 2, "water": 1, "cats": 1, "trees": 1}
    _captions(spark, root, [(3, 2, "birds near rocks")])
    assert streamed() == {"dog": 1, "near": 2, "water": 1, "birds": 1, "rocks": 1}
    assert streamed() == {r.term: r.n_videos for r in video_jobs.object_frequencies(spark, root).collect()}
