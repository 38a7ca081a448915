"""Compressing vectors to a few bytes: every part of a vector becomes the index of a similar codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors. Later rounds skip
most of the work: a part whose entry has not moved keeps its stored distance
and is compared with the moved entries only. All figures are integers, so any
split of the rows over tasks gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.session import discard, materialize

# Scaled components beyond this count as this; distances of up to 2,048 components then fit 64 bits.
LARGEST = 1 << 25
# Vectors whose distances to all entries are held at a time.
BATCH_VECTORS = 4096


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each entry; both are integers."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if points.shape[1] * (2 * int(largest)) ** 2 < 1 << 53:
        # Products of floats are fast, and exact up to 2**53.
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(1) for entry in entries], axis=1)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, chosen: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry and its squared distance, the lower index on ties.

    ``chosen`` and ``distances`` are those before the entries marked in
    ``moved`` changed. A point whose entry stayed needs a look at the moved ones only.
    """
    chosen, distances = chosen.copy(), distances.copy()
    rescan = moved[chosen]
    if rescan.any():
        found = squared_distances(points[rescan], entries)
        chosen[rescan] = found.argmin(1)
        distances[rescan] = found.min(1)
    active, stay = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(stay):
        found = squared_distances(points[stay], entries[active])
        nearest, distance = active[found.argmin(1)], found.min(1)
        better = (distance < distances[stay]) | ((distance == distances[stay]) & (nearest < chosen[stay]))
        chosen[stay[better]], distances[stay[better]] = nearest[better], distance[better]
    return chosen, distances


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()).cast(kind))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_VECTORS):
            yield batch.slice(start, BATCH_VECTORS)


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with the nearest entry of each part and its distance brought up to date."""
    parts, _, width = codebooks.shape

    def assign(batches):
        for batch in _slices(batches):
            vectors, codes, distances = (_matrix(batch, c) for c in ("vector", "codes", "distances"))
            for part in range(parts):
                points = vectors[:, part * width:(part + 1) * width]
                codes[:, part], distances[:, part] = reassign(points, codebooks[part], moved[part], codes[:, part],
                                                              distances[:, part])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], _lists(codes, pa.int32()), _lists(distances, pa.int64())],
                names=["vec_id", "label", "vector", "codes", "distances"])

    return state.mapInArrow(assign, state.schema)


def _next_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of its parts; an entry without parts stays."""
    parts, size, width = codebooks.shape

    def add_up(batches):
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in _slices(batches):
            vectors, codes = _matrix(batch, "vector"), _matrix(batch, "codes")
            for part in range(parts):
                counts[part] += np.bincount(codes[:, part], minlength=size)
                np.add.at(sums[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             _lists(sums[part, entry], pa.int64())], names=["part", "entry", "members", "sums"])

    added = state.mapInArrow(add_up, "part int, entry int, members long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("members").alias("members"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    changed = codebooks.copy()
    # One row per codebook entry.
    for row in added.collect():
        changed[row.part, row.entry] = np.array(row.sums, dtype=np.int64) // row.members
    return changed


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``(vec_id, embedding, label)`` rows, and the codebooks as ``[part, entry, position]``.

    A component x becomes the integer floor(scale * x). The result has
    ``vec_id, label, vector, codes, distances``: the integers, the entry index
    of each part and its squared distance. Left out are vectors that are null,
    hold a null, NaN or infinite component, or differ in length from the
    first one kept. A length that ``parts`` does not divide is an error.

    Codebooks start from the vectors with the smallest ids (a null id comes
    last, equal ids go by their values), so fewer vectors than ``entries`` give
    shorter codebooks. Repeated rows count each time.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        x.cast("double") * scale))).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole).select(
        "vec_id", "label", scaled.alias("vector"))
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).first()
    length = len(first.vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    start = np.array([r.vector for r in kept.orderBy(*order).limit(entries).collect()], dtype=np.int64)
    codebooks = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2)

    state = kept.select("*", F.array_repeat(F.lit(0), parts).alias("codes"),
                        F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"))
    moved, stored = np.ones(codebooks.shape[:2], dtype=bool), None
    for number in range(rounds + 1):
        state = materialize(_assigned(state, codebooks, moved), "vector-codes")
        if stored is not None:
            discard(stored)
        stored = state
        if number < rounds:
            changed = _next_codebooks(state, codebooks)
            moved, codebooks = (changed != codebooks).any(axis=2), changed
    return state, codebooks
