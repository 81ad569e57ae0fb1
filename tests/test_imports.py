"""CSV exports become typed tables; the odd texts are made up for the test."""

import datetime

import pytest
from pyspark.errors import AnalysisException

from moodlens.plans import corpus_jobs, import_jobs
from moodlens.sources.files import NULL_MARKERS, write_csv
from moodlens.sources.tables import read_table

TEXTS = [" lead", "trail \t", " ", 'say "hi", then\r\nleave', "C:\\new\\", '"', "\\", 'a\\"b', "Null", "NAN", "nan.", "naïve ☕", ",", "'", "a\rb", "\n", "\ufeffx", "#x"]


def _field(text):
    return '"' + text.replace('"', '""') + '"'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    top = tmp_path_factory.mktemp("exports")
    posts = [f"{n},2021-03-04T05:06:07.000008Z,{_field(t)},-1.0" for n, t in enumerate(TEXTS)]
    posts += [f"{n},,{m if n % 2 else _field(m)},{m}" for n, m in enumerate(["", *NULL_MARKERS], 100)] + ["100,,,"]
    (top / "posts.csv").write_text("tweet_id,created_at,clean_text,category\n" + "\n".join(posts) + "\n", encoding="utf-8", newline="")
    (top / "comments").mkdir()
    for k in range(2):
        (top / "comments" / f"{k}.csv").write_text(f"category,extra,clean_comment,created_at,comment_id\n1,x,so good,,{k}\n", newline="")
    reviews = "review_id,user_id,business_id,stars,useful,funny,cool,text,date\n"
    (top / "reviews.csv").write_text(reviews + "r1,u,b,4.5,1,2,3,fine,2021-01-01 00:00:00\nr2,u,b,four,1,2,3,good,\nr3,u,b,,NA,2,3,bad,\n", newline="")
    exports = {"tweet_posts": str(top / "posts.csv"), "forum_comments": str(top / "comments"), "business_reviews": str(top / "reviews.csv")}
    return top, exports


def test_records_keep_their_texts(spark, folder):
    top, exports = folder
    rows = import_jobs.import_csv_sources(spark, exports, str(top / "tables")).collect()
    posts = {(r.source_key, r.text, r.label) for r in rows if r.source == "tweet"}
    assert posts == {(str(n), t, -1.0) for n, t in enumerate(TEXTS)} | {(str(n), None, None) for n in range(100, 101 + len(NULL_MARKERS))}
    assert sum(r.source_key == "100" for r in rows) == 2
    assert sorted(tuple(r) for r in rows if r.source != "tweet") == [
        ("comment", "0", "so good", 1.0), ("comment", "1", "so good", 1.0), ("review", "r1", "fine", 4.5), ("review", "r3", "bad", None)]
    tables = str(top / "tables")
    assert read_table(spark, tables, "business_reviews").where("review_id = 'r3'").first().useful is None
    assert spark.read.parquet(f"{tables}/business_reviews_rejected.parquet").first().stars == "four"
    assert read_table(spark, tables, "tweet_posts").where("tweet_id = 1").first().created_at == datetime.datetime(2021, 3, 4, 5, 6, 7, 8)
    assert corpus_jobs.union_corpora(spark, tables).count() == len(rows)


def test_wrong_exports_fail_loudly(spark, folder):
    top, exports = folder
    with pytest.raises(AnalysisException):
        import_jobs.import_tables(spark, {"business_reviews": exports["tweet_posts"]}, str(top / "wrong"))
    import_jobs.import_tables(spark, {"forum_comments": exports["forum_comments"]}, str(top / "twice"))
    with pytest.raises(AnalysisException):
        import_jobs.import_tables(spark, {"forum_comments": exports["forum_comments"]}, str(top / "twice"))


def test_video_tables_import_likewise(spark, tmp_path, sf001):
    exports = {}
    for name in ("short_videos", "summary_annotations"):
        table = read_table(spark, sf001, name)
        exports[name] = str(tmp_path / name)
        write_csv(table.select([table[c].cast("string").alias(c) for c in table.columns]), exports[name])
    assert import_jobs.import_tables(spark, exports, str(tmp_path / "tables")) == {"short_videos": 0, "summary_annotations": 0}
    for name in exports:
        want, got = read_table(spark, sf001, name), read_table(spark, str(tmp_path / "tables"), name)
        assert got.schema == want.schema and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
