"""The corpus operators applied to a folder of tables with production parameters.

Each function takes the session and the folder, reads whole tables
(``documents``, ``labels``, ``pages``, ``benchmark``) and returns one row per
document, page or piece. Texts and files that the operators produce are reduced
to digests, so that results can be compared between runs.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import (chat_format, compression_quality, decontaminate, link_trust, near_duplicates, packing,
                           pattern_packing, quality_rules, repeated_passages, tokens, toxicity, vector_codes)
from trailmart.llm.link_trust import UrlRule
from trailmart.llm.samples import fold, read_table
from trailmart.operators.skew import attach_per_key

URL_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
             UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))
MAX_TOKENS = 2048
END_OF_TEXT_ID = 1
# Marks the end of a document where documents stay whole.
END_OF_DOCUMENT_ID = 0


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability that each document is of good quality; the third of the labels with fold 1 is held out."""
    documents, labels = (read_table(spark, table_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = compression_quality.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              compression_quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule counts of each document, and whether it is kept."""
    documents, labels = (read_table(spark, table_dir, t) for t in ("documents", "labels"))
    model = quality_rules.train(documents, labels)
    ruled = documents.select("doc_id", quality_rules.quality_rules(F.col("text"), model).alias("rules")).select("doc_id", "rules.*")
    return ruled.select(*[c for c in ruled.columns if c != "ratio"], "ratio")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, table_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                                    END_OF_TEXT_ID, sequence_tokens=MAX_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the links of its host."""
    return link_trust.filter_urls(read_table(spark, table_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether they exceed one sequence."""
    documents, definition = read_table(spark, table_dir, "documents"), tokenizer_definition("word_bpe_49k.json")
    frequent = tokens.frequent_lengths(documents, definition)
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               tokens.count_tokens(F.col("text"), definition, frequent).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability that each document is toxic, and its offending sentences; fold 0 of 5 is held out."""
    documents, labels = (read_table(spark, table_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.spans")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier in the corpus are cut out."""
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts = zip(*map(repeated_passages.without_spans, texts.to_pylist(), spans.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())],
                                          names=["kept", "n_spans"])

    rows = documents.join(repeated_passages.repeated_passages(documents), "doc_id", "left")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select("doc_id", n_bytes.alias("n_bytes"), cut("text", "spans").alias("rest")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest.kept")).alias("n_removed"), "rest.n_spans",
        F.sha2("rest.kept", 256).alias("kept_sha256"))


def document_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their word pairs; the first of each group is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, table_dir, "documents"), shingle_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    documents, items = (read_table(spark, table_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_passages(documents.select("doc_id", "text"), items).select("doc_id", "passages.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from the formatted conversations."""
    rows = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]),
                                       lambda s: chat_format.unescape(s["text"])), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def vector_code_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four-byte code of each vector, its error and that of all vectors with its label."""
    vectors = read_table(spark, table_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors)
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, distance: total + distance)
    # A missing label is a group of its own.
    rows = coded.select("vec_id", code.alias("code"), error.alias("error"), F.coalesce("label", F.lit(0)).alias("group"),
                        F.col("label").isNull().alias("no_label"))
    entries = ",".join(map(str, codebooks.ravel().tolist()))
    return attach_per_key(rows, ["group", "no_label"], [F.sum("error").alias("label_error")]).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def whole_document_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each document lies in the fewest sequences that hold all documents uncut."""
    pieces = pattern_packing.pack_whole_documents(
        read_table(spark, table_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), END_OF_DOCUMENT_ID,
        sequence_tokens=MAX_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
