"""Packing documents into training sequences of a fixed length.

Documents are tokenized where they are read and cut into pieces that fit a
sequence. Pieces are dealt at random into groups of bounded size, and each group
is packed on its own by first-fit decreasing, with a tournament tree that finds
the first sequence with enough room. What room is left is filled by cutting the
pieces of the emptiest sequences, so no sequence needs padding.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.samples import small_batches
from trailmart.llm.tokens import token_ids

SEQUENCE_TOKENS = 2048
# Documents whose last pieces are packed together, on average.
GROUP_DOCUMENTS = 4096


class FirstFit:
    """Bins of equal capacity; a tournament tree of their free room finds the first that takes an item."""

    def __init__(self, capacity: int, bins: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """The first bin with room for ``size``, which is taken from it."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack(lengths: Sequence[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, start, length)`` that hold all items, each item of 1 to ``capacity`` tokens.

    All sequences are full, but for a few last ones whose lengths are
    different powers of two.
    """
    fit = FirstFit(capacity, len(lengths))
    bins: dict[int, list[tuple[int, int, int]]] = {}
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        bins.setdefault(fit.place(lengths[item]), []).append((item, 0, lengths[item]))
    used = lambda pieces: sum(length for _, _, length in pieces)
    rows = sorted(bins.values(), key=used, reverse=True)
    first = 0
    while first < len(rows):
        room = capacity - used(rows[first])
        while room and first < len(rows) - 1:
            item, start, length = rows[-1].pop()
            moved = min(length, room)
            if moved < length:
                rows[-1].append((item, start, length - moved))
            rows[first].append((item, start + length - moved, moved))
            room -= moved
            if not rows[-1]:
                rows.pop()
        first += 1
    if rows and used(rows[-1]) < capacity:
        rest, rows = rows[-1], rows[:-1]
        total = used(rest)
        for bit in reversed(range(total.bit_length())):
            if total >> bit & 1:
                room, row = 1 << bit, []
                while room:
                    item, start, length = rest.pop()
                    moved = min(length, room)
                    if moved < length:
                        rest.append((item, start + moved, length - moved))
                    row.append((item, start, moved))
                    room -= moved
                rows.append(row)
    return rows


def pack_documents(documents: DataFrame, definition: str, end_id: int, vocabulary: int = 1 << 16,
                   sequence_tokens: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``definition`` is a byte-level tokenizer's JSON; every document ends with
    ``end_id``, so an empty or null text is one token. ``start`` counts the
    document's tokens before the piece, ``offset`` the sequence's; ``ids`` are
    packed little-endian 32-bit integers. ``vocabulary`` is an upper bound of
    the ids. Rows are documents of their own even where they repeat a doc_id.
    """
    width = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    groups = max(1, -(-documents.count() // group_documents))

    def cut(batches):
        # One object for equal strings, which the tokenizer's caches find at once.
        known = sys.intern(definition)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = token_ids(known, text, end_id, width)
                rows += [(doc_id, start, ids[start:start + sequence_tokens].tobytes(), len(ids))
                         for start in range(0, len(ids), sequence_tokens)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                names=["doc_id", "start", "ids", "doc_tokens"])

    def pack_group(key, table):
        # In a fixed order, so that a task that runs again gives the same sequences.
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        doc_ids, starts, sizes = (table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        ids = [np.frombuffer(x, dtype=width) for x in table["ids"].to_pylist()]
        rows = []
        for number, pieces in enumerate(pack([len(x) for x in ids], sequence_tokens)):
            offset = 0
            for item, start, length in pieces:
                rows.append((doc_ids[item], starts[item] + start, length,
                             ids[item][start:start + length].astype("<u4").tobytes(), sizes[item],
                             key[0].as_py() << 32 | number, offset))
                offset += length
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    pieces = (documents.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(cut, "doc_id long, start long, ids binary, doc_tokens long"))
    # The start is part of the hash: the pieces of a very long document spread over all groups.
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInArrow(
        pack_group, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
