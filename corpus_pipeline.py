"""A training corpus from raw documents: five stages, each applied to what the one before kept.

Run it with ``run(spark, table_dir)``, or call the stages of ``STAGES`` yourself.
Every stage takes the session, the documents and the folder of the other tables.
Documents need a ``doc_id`` and a ``text``; all further columns are carried along,
whatever their names. Null texts count as empty, and an empty table stays empty.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import compression_quality, decontaminate, near_duplicates, packing, repeated_passages
from trailmart.llm.queries import END_OF_TEXT_ID, MAX_TOKENS, tokenizer_definition
from trailmart.llm.samples import read_table
from trailmart.session import materialize


def _unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds more likely bad than good."""
    model = compression_quality.train(docs, read_table(spark, table_dir, "labels"))
    return docs.where(compression_quality.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most of its five-word runs.

    A row that is there several times stays once. Of rows that share an id but
    not a text, all stay if one does. Rows without an id are not compared and stay.
    """
    found = near_duplicates.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    # Only ids are counted, so texts are compared for repeated ids alone.
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    kept = docs.join(found, "doc_id", "left_semi").select(docs.columns)
    repeated = materialize(repeated, "repeated-ids")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
        kept = kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has too; documents of which nothing is left go.

    ``n_chars``, where there is such a column, follows the new text. A character
    that is cut in two is dropped. Rows that share an id are taken for one
    document, and rows without one are left as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = map(repeated_passages.without_spans, texts.to_pylist(), spans.to_pylist())
        return pa.array([kept.decode("utf-8", "ignore") for kept, _ in rest], pa.string())

    spans = _unused_name(docs, "spans")
    rows = docs.join(repeated_passages.repeated_passages(docs).withColumnRenamed("spans", spans), "doc_id", "left")
    # Marked so that Spark doesn't cut every text a second time to filter the rows.
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut.asNondeterministic()("text", spans))
    rows = rows.withColumn("text", text).where(F.col(spans).isNull() | (F.length("text") > 0))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    # The search adds a column ``passages``; one that the documents have is set aside.
    own = _unused_name(docs, "passages")
    found = decontaminate.find_passages(docs.withColumnRenamed("passages", own), read_table(spark, table_dir, "benchmark"))
    found = found.where(F.size("passages.spans") == 0).drop("passages")
    return found.withColumnRenamed(own, "passages").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The token ids of the training sequences, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), END_OF_TEXT_ID,
                                  sequence_tokens=MAX_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, table_dir)
