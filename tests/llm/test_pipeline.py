"""The stages of the corpus pipeline on small made-up documents, odd rows and column names included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, Spans string, passages string, rows string"


def words(seed, count=120):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghiklmnoprstu", k=6)) for _ in range(count))


@pytest.fixture()
def documents(spark):
    def build(texts):
        return spark.createDataFrame([(doc_id, text, "own", "mine", "too") for doc_id, text in texts], SCHEMA)
    return build


def texts(stage, spark, docs, folder=""):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {tuple(r)[2:] for r in rows} <= {("own", "mine", "too")}
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_one_of_near_copies_stays(spark, documents):
    given = [(1, words(1)), (2, words(1) + " end"), (3, words(3)), (3, words(3)), (4, words(4)), (4, words(5)),
             (None, words(1)), (6, None), (7, ""), (7, "")]
    expected = [(1, words(1)), (3, words(3)), (4, words(4)), (4, words(5)), (None, words(1)), (6, None), (7, "")]
    assert texts(pipeline.keep_one_of_near_copies, spark, documents(given)) == sorted(expected, key=str)


def test_repeated_passages_are_cut_and_emptied_documents_go(spark, documents):
    shared = words(9, 60)
    given = [(1, words(1) + shared), (2, shared), (3, "\u00e9 " * 20 + shared), (4, None), (None, shared), (5, "")]
    expected = [(1, words(1) + shared), (3, "\u00e9 " * 20), (4, None), (None, shared), (5, "")]
    assert texts(pipeline.cut_repeated_passages, spark, documents(given)) == sorted(expected, key=str)


def test_the_number_of_characters_follows_a_cut(spark):
    shared = words(9, 60)
    docs = spark.createDataFrame([(1, shared, 0), (2, "new " + shared, 0)], "doc_id long, text string, n_chars int")
    assert {r.doc_id: r.n_chars for r in pipeline.cut_repeated_passages(spark, docs, "").collect()} == {
        1: len(shared), 2: len("new ")}


def test_documents_with_benchmark_passages_go(spark, documents, scratch):
    spark.createDataFrame([("q1", words(20, 30))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leak = " ".join(words(20, 30).split()[5:16])
    given = [(1, words(1)), (2, f"{words(2)} {leak} {words(3)}"), (3, " ".join(leak.split()[:9])), (None, None), (3, "")]
    expected = [(1, words(1)), (3, " ".join(leak.split()[:9])), (None, None), (3, "")]
    assert texts(pipeline.drop_benchmark_leaks, spark, documents(given), scratch) == sorted(expected, key=str)


@pytest.mark.parametrize("stage", [pipeline.keep_one_of_near_copies, pipeline.cut_repeated_passages])
def test_no_documents_stay_none(spark, documents, stage):
    assert stage(spark, documents([(1, "a")]).limit(0), "").count() == 0


def test_bad_documents_go_and_the_rest_is_packed(spark, scratch):
    # Made-up texts: good ones are words, bad ones repeat one phrase.
    good = {i: words(i) for i in range(0, 120, 2)}
    bad = {i: f"buy now {i} cheap $$$ click here !!! " * 12 for i in range(1, 120, 2)}
    spark.createDataFrame(sorted((good | bad).items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in good)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", good[4])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == good.keys() - {4}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
