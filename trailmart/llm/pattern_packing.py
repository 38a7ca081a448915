"""Packing whole documents into as few training sequences as possible.

Only how many pieces there are of each length matters for a plan, and that
histogram is small for any corpus. All ways to fill a sequence exactly with two
or three pieces are listed, and a non-negative least-squares fit says how often
to use each. What the rounded counts leave over is packed best-fit. Spark then
numbers the pieces of each length, and the plan turns a number into a place.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.llm.samples import small_batches
from trailmart.llm.tokens import token_ids
from trailmart.session import materialize

SEQUENCE_TOKENS = 2048
FIT_STEPS = 100
# Shares of the fitted repeat counts to try: where long pieces abound, more of them should be left to choose from.
FIT_SHARES = (1.0, 0.7, 0.4)
# Bits of a lookup key that hold a piece's number among those of its length.
NUMBER_BITS = 44


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All rows of two or three of the given lengths, largest first, that add up to ``capacity``; 0 for no third."""
    known = np.zeros(capacity + 1, dtype=bool)
    known[lengths] = known[0] = True
    first, second = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    third = capacity - first - second
    fits = (first >= second) & (third >= 0) & (third <= second)
    fits[fits] = known[third[fits]]
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern so that together they hold the histogram's pieces, in the least-squares sense.

    Multiplicative updates keep every repeat count at 0 or more.
    """
    def pieces(repeats: np.ndarray) -> np.ndarray:
        held = sum(np.bincount(column, repeats, len(histogram)) for column in patterns.T)
        held[0] = 0
        return held

    wanted = histogram.astype(np.float64)
    wanted[0] = 0
    target = wanted[patterns].sum(axis=1)
    repeats = target * (wanted.sum() / max(3 * target.sum(), 1))
    for _ in range(steps):
        repeats *= target / np.maximum(pieces(repeats)[patterns].sum(axis=1), 1e-12)
    return repeats


def _best_fit(left: list[int], capacity: int) -> Counter[tuple[int, ...]]:
    """Sequences for the pieces counted in ``left``, longest first, each where it leaves the least room.

    Equal sequences are handled together, so the work follows the number of
    lengths and not of pieces.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    rooms = 0  # Bit r is set if some sequence has room r.

    def add(content: tuple[int, ...], room: int, sequences: int) -> None:
        nonlocal rooms
        by_room[room][content] = by_room[room].get(content, 0) + sequences
        rooms |= 1 << room

    for length in range(capacity, 0, -1):
        count = left[length]
        while count:
            enough = rooms >> length
            if not enough:
                per_sequence = min(capacity // length, count)
                opened = count // per_sequence
                add((length,) * per_sequence, capacity - per_sequence * length, opened)
                count -= opened * per_sequence
                continue
            room = length + (enough & -enough).bit_length() - 1
            content, sequences = by_room[room].popitem()
            if not by_room[room]:
                rooms ^= 1 << room
            taken = min(count, sequences)
            if taken < sequences:
                add(content, room, sequences - taken)
            add((*content, length), room - length, taken)
            count -= taken
    plan = Counter()
    for sequences in by_room.values():
        plan.update(sequences)
    return plan


def plan_sequences(histogram: np.ndarray) -> Counter[tuple[int, ...]]:
    """How many sequences to fill with which piece lengths.

    ``histogram[n]`` counts the pieces of n tokens; its last index is the capacity.
    """
    capacity = len(histogram) - 1
    patterns = full_patterns(np.flatnonzero(histogram[:capacity]), capacity)
    repeats = fit_repeats(patterns, histogram)
    plans = (_filled_plan(histogram, patterns, share * repeats) for share in FIT_SHARES)
    return min(plans, key=lambda plan: sum(plan.values()))


def _filled_plan(histogram: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> Counter[tuple[int, ...]]:
    """The patterns with their repeat counts rounded, and sequences for all pieces that they leave over."""
    # Rounding the running total keeps the sum right even where most counts are below 1.
    total = np.concatenate([[0.0], np.cumsum(repeats)])
    repeats = np.diff(np.floor(total + 0.5)).astype(np.int64)
    left, plan = histogram.tolist(), Counter()
    used = repeats > 0
    for pattern, repeat in zip(patterns[used].tolist(), repeats[used].tolist()):
        lengths = tuple(n for n in pattern if n)
        repeat = min([repeat, *(left[n] // lengths.count(n) for n in lengths)])
        if repeat:
            plan[lengths] = repeat
            for n in lengths:
                left[n] -= repeat
    return plan + _best_fit(left, len(histogram) - 1)


def place_table(plan: Counter[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan by piece: sorted keys (length, first number), the sequence of that number, and the offset.

    Pieces of one length with consecutive numbers go to consecutive sequences.
    """
    rows, numbers, sequence = [], Counter(), 0
    for lengths, repeat in sorted(plan.items()):
        offset = 0
        for length in lengths:
            rows.append((length << NUMBER_BITS | numbers[length], sequence, offset))
            numbers[length] += repeat
            offset += length
        sequence += repeat
    keys, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
    return keys, sequences, offsets


def pack_whole_documents(documents: DataFrame, definition: str, end_id: int, vocabulary: int = 1 << 16,
                         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``definition`` is a byte-level tokenizer's JSON; every document ends with
    ``end_id``, so an empty or null text is one token. A document that fits a
    sequence is one piece. A longer one is cut so that all pieces but the first
    fill a sequence. ``ids`` are packed little-endian 32-bit integers, and
    ``vocabulary`` is an upper bound of them. Rows are documents of their own
    even where they repeat a doc_id; an empty table gives no rows.
    """
    width = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"

    def cut(batches):
        known, task, numbers = sys.intern(definition), TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = token_ids(known, text, end_id, width)
                first = (len(ids) - 1) % sequence_tokens + 1
                starts = [0, *range(first, len(ids), sequence_tokens)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    length = end - start
                    rows.append((doc_id, piece, start, length, ids[start:end].tobytes(), task, numbers[length]))
                    numbers[length] += 1
            columns = list(zip(*rows)) or [[]] * 7
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids", "task", "number"])

    pieces = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, task int, number long"), "document-pieces")
    # Numbers start anew in every task; the pieces of that length in earlier tasks come before.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = materialize(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces")).withColumn(
        "before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))), "piece-numbers")
    histogram = np.zeros(sequence_tokens + 1, dtype=np.int64)
    # At most one row per token count of a sequence.
    for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    keys, sequences, offsets = place_table(plan_sequences(histogram))

    @F.arrow_udf("struct<ids: binary, sequence_id: long, offset: long>")
    def place(ids: pa.Array, lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        wanted = lengths.to_numpy() << NUMBER_BITS | numbers.to_numpy()
        row = np.searchsorted(keys, wanted, side="right") - 1
        widened = [np.frombuffer(x, dtype=width).astype("<u4").tobytes() for x in ids.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(widened, pa.binary()), pa.array(sequences[row] + wanted - keys[row]), pa.array(offsets[row])],
            names=["ids", "sequence_id", "offset"])

    placed = pieces.join(per_task.select("length", "task", "before"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", place("ids", "length", F.col("before") + F.col("number")).alias("place"))
    return placed.select("doc_id", "piece", "start", "length", "place.*")
