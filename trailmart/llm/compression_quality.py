"""Text quality from compression: which of two dictionaries explains a document better?

A Zstandard dictionary is built from good text and another from bad text. A
document is compressed with each, block by block; the normalised difference of
the two compressed sizes says which kind of text it resembles, and a logistic
calibration, which also sees how far the text compresses at all, turns it into
a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm import logistic
from trailmart.llm.samples import labelled_sample

# Documents of each label that are drawn for the dictionaries and, apart from them, for the calibration.
SAMPLE_PER_CLASS = 3000
# Blocks of each label that build a dictionary, their length in characters and the dictionary's size in bytes.
DICTIONARY_BLOCKS = 4000
DICTIONARY_BLOCK_CHARS = 2000
DICTIONARY_BYTES = 112_640
# A document is compressed in blocks, so that its own repetitions do not hide what the dictionary knows.
BLOCK_BYTES = 1000


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the calibration weights (features first, intercept last)."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    made = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        if dictionary:
            dictionary.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False,
                                             write_dict_id=False))
    return tuple(made)


def _dictionary(texts: Sequence[bytes]) -> bytes:
    """A Zstandard dictionary of what is frequent in ``texts``; the texts themselves if they are too few for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 8), list(texts)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def features(good: bytes, bad: bytes, texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: size difference, worst block's difference, compressed share of the text and its square.

    A null text counts as an empty one.
    """
    by_good, by_bad = _compressors(good, bad)
    rows = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        sizes = np.array([(len(by_good.compress(data[k:k + BLOCK_BYTES])), len(by_bad.compress(data[k:k + BLOCK_BYTES])))
                          for k in range(0, max(len(data), 1), BLOCK_BYTES)], dtype=float)
        total_good, total_bad = sizes.sum(axis=0)
        # Short last blocks are all header; only blocks of some size may be called the worst.
        long = sizes[sizes.sum(axis=1) >= 100] if len(sizes) > 1 else sizes
        worst = ((long[:, 1] - long[:, 0]) / long.sum(axis=1)).min() if len(long) else 0.0
        share = (total_good + total_bad) / 2 / max(len(data), 20)
        rows[i] = (total_bad - total_good) / (total_good + total_bad), worst, share, share * share
    return rows


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Learn from at most ``2 * per_class`` documents of each label in ``labels`` (``doc_id``, ``label``).

    One half of the sampled documents builds the dictionaries, from at most
    ``DICTIONARY_BLOCKS`` blocks each; the other calibrates. The calibration
    is weighted back to the labels' true shares. Without any labels every text
    scores 0.5.
    """
    sample = labelled_sample(documents, labels, label, 2 * per_class)
    builds = F.col("rank") % 2 == 0
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(DICTIONARY_BLOCK_CHARS))
    blocks = (sample.where(builds).select("label", "doc_id", "text", F.explode(starts).alias("start"))
              .select("label", F.xxhash64("doc_id", "start").alias("order"),
                      F.substring("text", F.col("start"), F.lit(DICTIONARY_BLOCK_CHARS)).alias("block")))
    content = {}
    for value in (0, 1):
        rows = blocks.where(F.col("label") == value).orderBy("order").limit(DICTIONARY_BLOCKS).toArrow()
        content[value] = _dictionary([b.encode("utf-8", "replace") for b in rows["block"].to_pylist() if b])
    good, bad = content[1], content[0]

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(features(good, bad, texts.to_pylist())), pa.list_(pa.float64()))

    rows = sample.where(~builds).select("label", measured("text").alias("x")).toArrow()
    y = np.array(rows["label"].to_pylist(), dtype=float)
    x = np.array(rows["x"].to_pylist(), dtype=float).reshape(-1, 4)
    shares = {r.label: r.n for r in labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label"))
              .agg(F.count("*").alias("n")).collect()}
    weights = logistic.fit(x, y, ridge=1e-6)
    # The sample holds the labels in other shares than the table: move the intercept by the difference.
    drawn = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    weights[-1] += np.log((shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)) - drawn
    return CompressionModel(good, bad, tuple(weights))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The probability that ``text`` is good, from 0 to 1; null and empty texts get the score of an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = features(model.good, model.bad, texts.to_pylist())
        return pa.array(logistic.sigmoid(x @ np.array(model.weights[:-1]) + model.weights[-1]))

    return score(text)
