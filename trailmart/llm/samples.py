"""Reading corpus tables and drawing bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Bytes of rows that a Python worker is handed at once.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<table_dir>/<name>.parquet``.

    From then on, the session hands rows to Python workers in batches of about
    ``BATCH_BYTES``: texts are held several times over on their way.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, label, rank, text)`` of at most ``per_class`` documents of each label 0 and 1.

    The rows are the first in the order of a hash of their id, so the sample
    is random, repeatable and of the same size on any corpus; rows without a
    label or id are never drawn. Only the sampled ids are broadcast.
    """
    order = F.xxhash64("doc_id", F.lit(label))
    drawn = None
    for value in (0, 1):
        part = (labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("label"), order.alias("rank"))
                .orderBy("rank", "doc_id").limit(per_class))
        drawn = part if drawn is None else drawn.unionByName(part)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "rank", "text")
