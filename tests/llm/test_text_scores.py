"""Learned scores hold up on documents that were held out; rule counts equal a plain count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from trailmart.llm import compression_quality, quality_rules, toxicity
from trailmart.session import materialize


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up prose; bad documents shout, toxic ones hold one sentence with a word from a made-up list of insults."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    documents, labels = [], []
    for doc_id in range(900):
        sentences = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 14))) for _ in range(rng.randint(8, 14))]
        bad, toxic = doc_id % 5 == 0, doc_id % 4 == 1
        if toxic:
            sentences[rng.randrange(len(sentences))] += rng.choice([" zounk", " vlorp", " vlorps"])
        text = ". ".join(sentences) + "."
        documents.append((doc_id, text.upper().replace(" ", "!! ") if bad else text, "mine"))
        labels.append((doc_id, int(not bad), int(toxic)))
    # Odd rows: null and empty texts, repeated rows, labels that are null or belong to no document.
    documents += [(1000, None, None), (1001, "", None), (1002, "?", None), (1, documents[1][1], "mine")]
    labels += [(1000, None, None), (5000, 1, 0)]
    return (spark.createDataFrame(documents, "doc_id long, text string, label string").repartition(3).cache(),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache())


def test_compression_quality_on_held_out_documents(spark, tables):
    documents, labels = tables
    model = compression_quality.train(documents, labels.where("doc_id % 3 <> 1"))
    scored = documents.withColumn("score", compression_quality.quality_score(F.col("text"), model))
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == 903 and all(0 <= s <= 1 for s in rows.values()) and rows[1000] == rows[1001]
    held_out = [(rows[d] >= 0.5) == (d % 5 != 0) for d in range(900) if d % 3 == 1]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_models_without_labels_still_score(spark, tables):
    documents, labels = tables
    none = labels.where("false")
    model = compression_quality.train(documents, none)
    few = documents.where("doc_id >= 1000")
    assert {r.s for r in few.select(compression_quality.quality_score(F.col("text"), model).alias("s")).collect()} == {0.5}
    model = toxicity.train(documents, none)
    assert all(r.t.score < 0.01 for r in few.select(toxicity.toxicity(F.col("text"), model).alias("t")).collect())
    empty = documents.where("false")
    assert empty.select(quality_rules.quality_rules(F.col("text"), quality_rules.train(empty, none))).count() == 0


def test_every_trusted_document_counts(spark):
    # If all documents are trusted, trusted text is the raw corpus.
    documents = spark.range(20_500).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    model = quality_rules.train(documents, documents.select("doc_id", F.lit(1).alias("quality")))
    assert not any(np.frombuffer(model.ratios, dtype=np.float32))


def test_labels_of_any_number_are_joined_in_one_way(spark):
    documents = materialize(spark.range(30).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")), "test-documents")
    labels = materialize(documents.where("doc_id < 4").select("doc_id", F.lit(1).alias("quality")), "test-labels")
    joined = quality_rules._with_trust(documents, labels, "quality")
    assert "Broadcast" not in plan_text(joined)
    assert joined.count() == 30 and joined.where("trusted").count() == 4


def test_toxicity_finds_documents_and_their_sentences(spark, tables):
    documents, labels = tables
    model = toxicity.train(documents, labels.where("doc_id % 3 <> 1"))
    found = documents.withColumn("found", toxicity.toxicity(F.col("text"), model)).collect()
    held_out = [r for r in found if r.doc_id < 900 and r.doc_id % 3 == 1]
    right = [(r.found.score >= 0.5) == (r.doc_id % 4 == 1) for r in held_out]
    assert sum(right) >= 0.97 * len(right)
    for r in held_out:
        for span in r.found.spans:
            assert re.search("zounk|vlorp", r.text[span.start:span.end].lower())
    assert all(r.found.score == 0 and not r.found.spans for r in found if r.doc_id in (1000, 1001))


def test_rule_counts_equal_a_plain_count(spark, tables):
    documents, labels = tables
    # Made-up texts with repeated lines, symbols and white space of several kinds.
    odd = ["a b c a b c", "a b a b a", "x\nx\n \n \nx \nx", "é#\xa0|\x0b<>\r\n$", "w " * 60, " ".join(map(str, range(80))), None, ""]
    frame = spark.createDataFrame(list(enumerate(odd)), "id long, text string")
    model = quality_rules.train(documents, labels)
    for row in frame.select("id", "text", quality_rules.quality_rules(F.col("text"), model).alias("r")).collect():
        text, rules = row.text or "", row.r
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert (rules.n_words, rules.word_chars, rules.n_symbols, rules.n_dup_lines, rules.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert rules.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = documents.where("doc_id < 900").select("doc_id", quality_rules.quality_rules(F.col("text"), model).kept.alias("kept"))
    assert all(r.kept == (r.doc_id % 5 != 0) for r in kept.collect())
