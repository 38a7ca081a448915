"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

Each sentence gets a probability from the words in it; a document is toxic when
at least one sentence is (noisy-or). The word weights are learned from document
labels alone, and the sentence scores then show where the offending text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.logistic import sigmoid
from trailmart.llm.samples import labelled_sample

# Documents of each label that are learned from, whatever their length.
SAMPLE_PER_CLASS = 4000
# A feature must occur in this many sampled documents; only so many, the most telling ones, are kept.
MIN_DOCUMENTS = 4
MAX_FEATURES = 4000
# Words whose weights are remembered by each Python worker.
CACHED_WORDS = 500_000

SENTENCE = re.compile(r"[^.!?\n]*[^.!?\n\s][^.!?\n]*[.!?]*")
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> set[str]:
    """A lower-cased word and its stems of 4 to 6 letters (marked by a dash), so that inflected forms share a weight."""
    return {word} | {f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features and the bias of every sentence."""

    weights: dict[str, float]
    bias: float


class _WordWeights(dict):
    """Weight of each word, worked out when it is first seen."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value


def sentence_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence: runs up to full stops, exclamation or question marks, or line ends."""
    return (m.span() for m in SENTENCE.finditer(text))


def _noisy_or(z: np.ndarray) -> float:
    """Probability that one sentence at least is toxic, from the sentences' log-odds."""
    return float(-np.expm1(-np.logaddexp(0.0, z).sum()))


def fit(bags: Sequence[Sequence[Sequence[int]]], labels: np.ndarray, size: int, rounds: int = 300,
        ridge: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and a bias that maximise the noisy-or likelihood.

    ``bags`` holds for each document its sentences, each a list of feature numbers.
    """
    doc = np.array([d for d, bag in enumerate(bags) for _ in bag], dtype=np.int64)
    sentence = np.array([s for s, f in enumerate(f for bag in bags for f in bag) for _ in f], dtype=np.int64)
    feature = np.array([x for bag in bags for f in bag for x in f], dtype=np.int64)
    weights = np.append(np.zeros(size), -6.0)
    speed = np.full(size + 1, 1e-8)
    for _ in range(rounds):
        z = weights[-1] + np.bincount(sentence, weights[feature], minlength=len(doc))
        p = sigmoid(z)
        clean = np.exp(-np.bincount(doc, np.logaddexp(0.0, z), minlength=len(bags)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[doc] * p / max(len(bags), 1)
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=size), slope.sum()) + ridge * weights
        gradient[-1] -= ridge * weights[-1]
        speed += gradient * gradient
        weights -= 3.0 * gradient / np.sqrt(speed)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic",
          per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each label in ``labels`` (``doc_id``, ``label``).

    Features are counted in Spark; only the most telling ones and the sampled
    sentences that hold them reach the driver. Without toxic
    documents every text gets a score near 0.
    """
    sample = labelled_sample(documents, labels, label, per_class)

    @F.arrow_udf("array<string>")
    def document_features(texts: pa.Array) -> pa.Array:
        return pa.array([list(set().union(*map(word_features, set(WORD.findall(t.lower()))))) for t in texts.to_pylist()],
                        pa.list_(pa.string()))

    toxic = F.col("label") == 1
    totals = sample.agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")).first()
    counts = (sample.select("label", F.explode(document_features("text")).alias("feature")).groupBy("feature")
              .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS))
    odds = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    telling = F.abs(odds) * F.sqrt(F.col("toxic") + F.col("clean"))
    names = [r.feature for r in counts.orderBy(telling.desc(), "feature").limit(MAX_FEATURES).select("feature").collect()]
    number = {f: i for i, f in enumerate(names)}

    @F.arrow_udf("array<array<int>>")
    def sentence_features(texts: pa.Array) -> pa.Array:
        return pa.array([[sorted({number[f] for w in set(WORD.findall(t[a:b].lower())) for f in word_features(w)
                                  if f in number}) for a, b in sentence_spans(t)] for t in texts.to_pylist()],
                        pa.list_(pa.list_(pa.int32())))

    rows = sample.select("label", sentence_features("text").alias("bag")).toArrow()
    weights, bias = fit(rows["bag"].to_pylist(), np.array(rows["label"].to_pylist()), len(names))
    if not totals.toxic:
        return ToxicityModel({}, -35.0)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct for each text: ``score`` from 0 to 1 and ``spans``, the sentences scored 0.5 or more.

    A span has ``start`` and ``end`` (in code points) and ``score``. A null or
    empty text has no sentences and scores 0.
    """

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int, score: double>>>")
    def score(texts: pa.Array) -> pa.Array:
        weight = _WordWeights(model.weights).__getitem__
        scores, spans = [], []
        for text in texts.to_pylist():
            # Lower-casing may change a text's length, so it is done sentence by sentence.
            where = list(sentence_spans(text or ""))
            z = np.array([model.bias + sum(map(weight, set(WORD.findall(text[a:b].lower())))) for a, b in where])
            scores.append(_noisy_or(z))
            spans.append([{"start": where[i][0], "end": where[i][1], "score": float(sigmoid(z[i]))}
                          for i in np.flatnonzero(z >= 0)])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                                          names=["score", "spans"])

    return score(text)
