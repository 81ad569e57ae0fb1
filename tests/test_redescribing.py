"""Describing videos again after a describer upgrade; all videos and texts are made up for the test."""

import collections
import os
import uuid

import pytest
from pyspark.sql import functions as F

from moodlens.operators import describe
from moodlens.operators import videos as V
from moodlens.plans import video_jobs
from moodlens.sources.tables import SCHEMAS, read_table

DAY = "timestamp'2023-01-01' + make_dt_interval(day)"


@pytest.fixture
def root(spark, tmp_path):
    """Videos 0-39; 0-29 described by an old model, 0-4 by the new one too; 40 is no known video."""
    def write(name, rows, schema, **columns):
        made = spark.createDataFrame(rows, schema).withColumns({c: F.expr(e) for c, e in columns.items()})
        fields = [(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
        made.select(fields).write.parquet(f"{tmp_path}/{name}.parquet")

    snapshots = [(k, day, f"{k}-{day}.mp4" if k != 9 else None) for k in range(40) for day in (0, 1)]
    write("short_videos", snapshots, "video_id long, day int, file_name string", scraped_at=DAY)
    captions = [(k, k % 41, "old", k // 41, "a") for k in range(30)] + [(100 + k, k, "new", 2, "b") for k in range(5)]
    captions += [(200 + k, k, "old", 3, "c") for k in (7, 8)] + [(300, 40, "old", 1, "d"), (301, 6, "new", 5, None)]
    write("video_captions", captions, "caption_id long, video_id long, model_name string, day int, word string",
          described_at=DAY, result="if(word is null, null, named_struct('object', word, 'summary', word || word))")
    return str(tmp_path)


def _loader(seen, failing="7-1.mp4"):
    def load():
        open(f"{seen}/load {os.getpid()} {uuid.uuid4().hex}", "w").close()

        def describe_path(path):
            open(f"{seen}/call {path} {uuid.uuid4().hex}", "w").close()
            if path.endswith(failing):
                raise ValueError("no frames")
            return {"summary": "new summary", "object": path}

        return describe_path

    return load


def _calls(seen):
    return collections.Counter(p.name.split()[1] for p in seen.iterdir() if p.name.startswith("call"))


def test_only_old_descriptions_are_renewed(spark, root, tmp_path):
    seen = tmp_path / "seen"
    seen.mkdir()
    rows = {r.video_id: r for r in video_jobs.redescribe_videos(spark, root, _loader(seen), "new", parts=3).collect()}
    assert rows.keys() == set(range(5, 30))
    failed = {7, 9, 17, 27}
    for k, r in rows.items():
        assert r.media_path == (None if k == 9 else f"{k}-1.mp4") and r.redescribed == (k not in failed)
        old = ("old", "c", "cc") if k == 7 else ("old", "a", "aa")
        assert (r.model_name, r.object, r.summary) == (old if k in failed else ("new", f"{k}-1.mp4", "new summary"))
    assert _calls(seen) == {f"{k}-1.mp4": 1 for k in range(5, 30) if k != 9}
    loads = collections.Counter(p.name.split()[1] for p in seen.iterdir() if p.name.startswith("load"))
    assert set(loads.values()) == {1}  # once per worker process, for all its tasks

    captions = video_jobs.all_captions(spark, root)
    assert captions.count() == captions.select("caption_id").distinct().count() == read_table(spark, root, "video_captions").count() + 25
    current = {r.video_id: r.model_name for r in V.latest_success(captions).collect()}
    assert current == {k: "old" if k in failed | {40} else "new" for k in [*range(30), 40]}
    again = video_jobs.redescribe_videos(spark, root, _loader(seen, "none"), "new").collect()
    assert {r.video_id: r.redescribed for r in again} == {7: True, 9: False, 17: True, 27: True}


def test_a_stopped_run_goes_on(spark, root, tmp_path, monkeypatch):
    seen, whole, steps = tmp_path / "seen", describe.describe_media, []
    seen.mkdir()

    def stops(videos, load):
        steps.append(1)
        if len(steps) == 3:
            raise KeyboardInterrupt
        return whole(videos, load)

    monkeypatch.setattr(describe, "describe_media", stops)
    with pytest.raises(KeyboardInterrupt):
        video_jobs.redescribe_videos(spark, root, _loader(seen, "none"), "new", parts=4)
    assert 0 < len(_calls(seen)) < 24
    video_jobs.redescribe_videos(spark, root, _loader(seen, "none"), "new", parts=4)
    assert _calls(seen) == {f"{k}-1.mp4": 1 for k in range(5, 30) if k != 9}


def test_a_loader_that_fails_stops_the_job(spark, root):
    def load():
        raise OSError("no weights")

    with pytest.raises(Exception, match="no weights"):
        video_jobs.redescribe_videos(spark, root, load, "new")
