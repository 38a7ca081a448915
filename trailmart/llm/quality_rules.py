"""Quality rules: simple text counts, and a likelihood ratio between trusted text and the raw corpus.

Overlapping character n-grams are hashed into buckets. Counting the buckets
over trusted documents and over the whole corpus gives two multinomials; the
mean log ratio of a document's n-grams says whether it is more like the trusted
text than like the average of everything collected. Every document is judged by
the same fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.samples import small_batches

# Bytes in an n-gram, and buckets that n-grams are hashed into.
NGRAM_BYTES = 4
BUCKET_BITS = 16
# Documents whose mean log ratio is lower are dropped. Trusted languages that are rare lie a little below 0.
MIN_RATIO = -0.5
# The base rules: fewer words fail, and so does a larger share (in percent) of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
# Words whose hashes are remembered by each Python worker.
CACHED_WORDS = 500_000


def ngram_buckets(data: bytes) -> np.ndarray:
    """The bucket of each n-gram of ``data``; empty for shorter data."""
    if len(data) < NGRAM_BYTES:
        return np.zeros(0, dtype=np.uint32)
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class RatioModel:
    """The log ratio of trusted to raw probability of each bucket, as float32 bytes."""

    ratios: bytes

    def score(self, data: bytes) -> float:
        """Mean log ratio per n-gram; 0 for text without n-grams."""
        buckets = ngram_buckets(data)
        return float(np.frombuffer(self.ratios, dtype=np.float32)[buckets].mean()) if len(buckets) else 0.0


def _with_trust(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, trusted`` of all documents; ``trusted`` is null for those that are not labelled 1.

    The labels grow with the corpus, so both sides are shuffled at any size and none is gathered for a broadcast.
    """
    names = labels.where(F.col(label) == 1).select("doc_id").distinct().withColumn("trusted", F.lit(True))
    return documents.select("doc_id", "text").join(names.hint("merge"), "doc_id", "left").select("text", "trusted")


def train(documents: DataFrame, labels: DataFrame, label: str = "quality") -> RatioModel:
    """Count the n-grams of all documents, and of all documents labelled 1, in one pass.

    The texts are shuffled once, to meet their labels. Tasks then add up their
    own counts, of at most one row per bucket.
    """
    rows = _with_trust(documents, labels, label)

    def count(batches):
        size = 1 << BUCKET_BITS
        raw, good = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in small_batches(batches):
            for text, is_trusted in zip(batch["text"].to_pylist(), batch["trusted"].to_pylist()):
                counts = np.bincount(ngram_buckets((text or "").encode("utf-8", "replace")), minlength=size)
                raw += counts
                if is_trusted:
                    good += counts
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(raw[used]), pa.array(good[used])],
                                         names=["bucket", "raw", "good"])

    totals = (rows.mapInArrow(count, "bucket int, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow())
    size = 1 << BUCKET_BITS
    # Half a count in every bucket keeps the ratio of unseen n-grams finite.
    raw, good = np.full(size, 0.5), np.full(size, 0.5)
    bucket = totals["bucket"].to_numpy()
    raw[bucket] += totals["raw"].to_numpy()
    good[bucket] += totals["good"].to_numpy()
    ratios = np.log(good / good.sum()) - np.log(raw / raw.sum())
    return RatioModel(ratios.astype(np.float32).tobytes())


class _WordHashes(dict):
    """64-bit hash of each word, worked out when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a 3-word window that occurs twice or more, first occurrences included."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= again
    return int(covered.sum())


def quality_rules(text: Column, model: RatioModel, min_ratio: float = MIN_RATIO) -> Column:
    """A struct of rule results for each text.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their code points, ``n_symbols`` the characters of ``SYMBOLS``,
    ``n_dup_lines`` the lines with a word that equal an earlier line. ``kept``
    is false if ``base_failed``, else whether ``ratio`` reaches ``min_ratio``.
    A null text is treated as an empty one, which fails the base rules.
    """

    @F.arrow_udf("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
                 "base_failed: boolean, ratio: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        word_hash, rows = _WordHashes().__getitem__, []
        for text in texts.to_pylist():
            text = text or ""
            data = text.encode("utf-8", "replace")
            words = data.split()
            repeated = repeated_words(np.fromiter(map(word_hash, words), dtype=np.uint64, count=len(words)))
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
            ratio = model.score(data)
            rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated, failed, ratio, not failed and ratio >= min_ratio))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
        types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 8, types)], names=names)

    return judge(text)
