"""Stages of the corpus pipeline on rows with null and repeated ids."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string"
STONE = "the river runs past the old stone bridge and the winter garden by the silver market"
PAPER = "every window of the paper mill was lit when she came home late from the evening train"
LIGHT = "a quiet light fell on seven boats that nobody had taken out since the end of summer"


def test_one_row_of_each_group_stays(spark):
    rows = [(None, STONE), (None, PAPER), (None, PAPER), (3, LIGHT), (3, LIGHT), (None, LIGHT), (5, LIGHT)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, STONE), (None, PAPER), (3, LIGHT)], key=str)


def test_benchmark_passages_go_by_row(spark, tmp_path):
    spark.createDataFrame([(1, STONE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, STONE), (None, PAPER), (3, STONE), (3, LIGHT)]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, PAPER), (3, LIGHT)], key=str)


WORDS = """the river and stone light of garden in winter paper market to silver window a bridge that it for was
on with as be by this are at from old letter summer train city road water field night morning hand door""".split()


def _prose(r, n_lines=6):
    return "\n".join(" ".join(r.choices(WORDS[:19], k=6) + r.choices(WORDS, k=8)) + "." for _ in range(n_lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents without n_chars, with null and repeated ids and columns named like internal ones."""
    r, top = random.Random(7), tmp_path_factory.mktemp("pipeline")
    good = [_prose(r) for _ in range(8)]
    repeated = "\n".join(good[1].split("\n")[:2])
    texts = good + [good[2], good[3] + " end", good[4] + "\n" + _prose(r, 1), None, "", "\n\n", "#$%& " * 80, repeated * 2 + "\n \n"]
    ids = [0, 1, 2, 3, 4, 5, None, None, 8, 8, 10, 11, 12, None, 14, 15]
    rows = [(i, t, f"key{k}", k, "q") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    spark.createDataFrame(rows, "doc_id long, text string, row_key string, n_lines int, quality string").write.parquet(f"{top}/documents.parquet")
    spark.createDataFrame([(1, " ".join(good[5].split()[3:40]))], "item_id long, text string").write.parquet(f"{top}/benchmark.parquet")
    return str(top), texts


def test_stages_keep_columns_and_clean_documents(spark, folder):
    root, texts = folder
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.materialize(kept, "stage")
        rows = docs.collect()
        assert all(r.row_key == f"key{r.n_lines}" and r.quality == "q" for r in rows)
        left.append({r.n_lines for r in rows})
    assert left[0] == set(range(11))  # blank, short and garbled texts have gone
    assert {0, 1, 2, 3, 4, 5, 6, 7} <= left[1]
    assert {0, 1, 3, 5, 6, 7} <= left[2] and len(left[2] & {2, 8}) == 1 and len(left[2]) < len(left[0])
    assert left[3] == left[2] - {5}
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed if r.piece == 0} == {r.doc_id for r in rows}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0


def test_other_languages_by_their_references(spark):
    # Russian words in random order, made up for the test.
    r, common = random.Random(3), "и в не на что он с как это по но из у за то все так его от к".split()
    rest = "река камень мост сад зима рынок окно город вода поле ночь утро рука дверь письмо поезд".split()
    text = ". ".join(" ".join(r.choices(common, k=5) + r.choices(rest, k=7)) for _ in range(12))
    docs = spark.createDataFrame([(1, text)], COLUMNS)
    assert corpus_pipeline.keep_good_documents(spark, docs, "").count() == 0
    russian = {"common_words": {"ru": " ".join(common)}, "prose": {"ru": (0.165, 0.0, 0.0, 0.0, 0.015, 0.0, 0.82)}}
    assert corpus_pipeline.keep_good_documents(spark, docs, "", **russian).count() == 1
