"""Exact repeated passages, found by a distributed merge sort of text suffixes.

A passage is a string of ``size`` bytes that also starts earlier in the corpus.
Each document is sampled at anchors: the position with the smallest hash of its
next 32 bytes, for every window of ``size`` bytes. Equal windows have the same
anchor, so only suffixes that start at anchors need sorting, and only those whose
32 bytes occur more than once.

Tasks sort their suffixes and send them as front-coded runs (the length shared
with the suffix before, and the rest). The runs of a bucket are merged by a loser
tree that uses these lengths and never compares a known prefix again. The merged
order and the lengths shared between neighbours, together with the same for the
text left of each anchor, tell exactly which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.samples import small_batches

PASSAGE_BYTES = 100
ANCHOR_BYTES = 32
# Window starts handled at once in a long document.
BLOCK_BYTES = 1 << 22
# Bytes of text per bucket of anchors and of suffixes; anchors or suffixes in a sorted run, at most.
BUCKET_TEXT_BYTES = 1 << 25
RUN_ANCHORS = 1_000_000
RUN_SUFFIXES = 200_000

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _anchor_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR_BYTES`` bytes from each position."""
    values, width = _BYTE_VALUES[codes], 1
    while width < ANCHOR_BYTES:
        values = (values[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)) ^ values[width:]
        values ^= values >> np.uint64(32)
        width *= 2
    return values * np.uint64(0xC2B2AE3D27D4EB4F)


def anchors(data: bytes, size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors, their hashes, and the first and last start of the windows of ``size`` bytes they stand for."""
    found = []
    grams = size - ANCHOR_BYTES + 1
    for block in range(0, max(len(data) - size + 1, 0), BLOCK_BYTES):
        hashes = _anchor_hashes(np.frombuffer(data, dtype=np.uint8)[block:block + BLOCK_BYTES + size - 1])
        # The smallest hash of each window; its position in the low bits settles ties.
        low = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= grams:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < grams:
            low = np.minimum(low[:-(grams - width)], low[grams - width:])
        places = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        found.append((places[first] + block, hashes[places[first]], first + block, last + block))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _expand(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=dtype)


def _deltas(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values.dtype.type(0))


def repeated_anchors(documents: DataFrame, buckets: int, size: int) -> DataFrame:
    """``doc_id, anchor``: the numbers (from 0) of each document's anchors whose hash occurs elsewhere too.

    One row per anchor, so the rows follow the repeated text. An anchor that repeats inside a task is
    settled there and sent only once, so a very frequent one does not fill a bucket.
    """

    def send(batches):
        docs, numbers, hashes, count = [], [], [], 0

        def run():
            doc, number, value = np.concatenate(docs), np.concatenate(numbers), np.concatenate(hashes)
            order = np.argsort(value, kind="stable")
            new = np.append(True, np.diff(value[order]) != 0)
            again = np.zeros(len(value), dtype=bool)
            again[order] = ~new | np.append(~new[1:], False)
            asks = np.ones(len(value), dtype=bool)
            asks[order] = new
            # Known repeats go to a bucket by document; one of each stands in the hash's bucket for the others to find.
            by_hash = ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            shown = again & asks
            nobody = np.full(shown.sum(), -1)
            bucket = np.concatenate([np.where(again, doc % buckets, by_hash), by_hash[shown]])
            doc, number = np.concatenate([doc, nobody]), np.concatenate([number, nobody])
            value, known = np.concatenate([value, value[shown]]), np.concatenate([again, nobody == 0])
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            rows = []
            for part in np.split(order, cuts[1:]):
                settled, open_ = part[known[part]], part[~known[part]]
                rows.append((int(bucket[part[0]]), _squeeze(_deltas(doc[settled])), _squeeze(_deltas(number[settled])),
                             _squeeze(_deltas(doc[open_])), _squeeze(_deltas(number[open_])),
                             _squeeze(value[open_].astype(np.uint32))))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                names=["bucket", "known_docs", "known_numbers", "docs", "numbers", "hashes"])

        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                _, value, _, _ = anchors((text or "").encode("utf-8", "replace"), size)
                if len(value):
                    docs.append(np.full(len(value), doc_id, dtype=np.int64))
                    numbers.append(np.arange(len(value), dtype=np.int64))
                    hashes.append(value)
                    count += len(value)
                if count >= RUN_ANCHORS:
                    yield run()
                    docs, numbers, hashes, count = [], [], [], 0
        if count:
            yield run()

    def answer(key, table):
        read = lambda name: np.concatenate([np.cumsum(_expand(x, "<i8")) for x in table[name].to_pylist()])
        doc, number = read("docs"), read("numbers")
        value = np.concatenate([_expand(x, "<u4") for x in table["hashes"].to_pylist()])
        order = np.argsort(value, kind="stable")
        same = np.diff(value[order]) == 0
        again = np.zeros(len(value), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again &= number >= 0
        doc = np.concatenate([read("known_docs"), doc[again]])
        number = np.concatenate([read("known_numbers"), number[again]])
        return pa.table({"doc_id": pa.array(doc, pa.int64()), "anchor": pa.array(number, pa.int64()).cast(pa.int32())})

    sent = documents.mapInArrow(send, "bucket int, known_docs binary, known_numbers binary, docs binary, numbers binary, "
                                      "hashes binary")
    return sent.groupBy("bucket").applyInArrow(answer, "doc_id long, anchor int")


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes need no look."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differs.bit_length() + 7) // 8


def front_code(texts: Sequence[bytes]) -> tuple[np.ndarray, bytes]:
    """Of sorted texts: the length that each shares with the one before, and all that remains of them, joined."""
    shared = [0] + [shared_length(a, b) for a, b in zip(texts, texts[1:])]
    return np.array(shared[:len(texts)], dtype=np.uint8), b"".join(t[n:] for t, n in zip(texts, shared))


def front_decode(shared: np.ndarray, sizes: np.ndarray, rest: bytes) -> list[bytes]:
    texts, at, text = [], 0, b""
    for known, size in zip(shared.tolist(), sizes.tolist()):
        text = text[:known] + rest[at:at + size - known]
        at += size - known
        texts.append(text)
    return texts


def merge_runs(runs: Sequence[tuple[Sequence[bytes], Sequence[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of ``(texts, lengths shared with the text before)`` with a loser tree.

    Yields ``(run, place, shared)`` in order, with the length shared with the
    text yielded before. Every run remembers how much of its next text agrees
    with the last one yielded; the one that agrees more comes first, and only
    where two agree equally are they compared, from that length on.
    """
    count = 1 << max(len(runs) - 1, 0).bit_length()
    place, agrees = [0] * count, [0] * count
    head: list[bytes | None] = [runs[i][0][0] if i < len(runs) and runs[i][0] else None for i in range(count)]
    losers = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if agrees[a] != agrees[b]:
            return (a, b) if agrees[a] > agrees[b] else (b, a)
        common = shared_length(x, y, agrees[a])
        if x[common:common + 1] <= y[common:common + 1]:
            agrees[b] = common
            return a, b
        agrees[a] = common
        return b, a

    winners = list(range(count))
    for level in (count >> k for k in range(1, count.bit_length())):
        for i in range(level):
            winners[i], losers[level + i] = play(winners[2 * i], winners[2 * i + 1])
    best = winners[0]
    while head[best] is not None:
        yield best, place[best], agrees[best]
        place[best] += 1
        texts, shared = runs[best]
        if place[best] < len(texts):
            head[best], agrees[best] = texts[place[best]], int(shared[place[best]])
        else:
            head[best] = None
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(right_shared: np.ndarray, rights: Sequence[bytes], lefts: Sequence[bytes], docs: np.ndarray,
                     places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, end`` of bytes in windows that also start earlier, from suffixes in sorted order.

    ``rights`` run from each anchor to the end of its last window, ``lefts``
    from the anchor back to the start of its first. Two windows that begin
    ``n`` bytes before their anchors are equal if the right texts agree in
    ``size - n`` bytes and the left texts in ``n``: in sorted order, if no
    neighbours between them share less.
    """
    count = len(rights)
    right_size = np.fromiter(map(len, rights), dtype=np.int64, count=count)
    left_size = np.fromiter(map(len, lefts), dtype=np.int64, count=count)
    by_left = np.array(sorted(range(count), key=lefts.__getitem__), dtype=np.int64)
    ordered = [lefts[i] for i in by_left]
    left_shared = np.array([0, *(shared_length(a, b) for a, b in zip(ordered, ordered[1:]))], dtype=np.int64)
    # Rows that share a doc_id and place are the same place.
    age = np.lexsort((places, docs))
    new = np.append(True, (np.diff(docs[age]) != 0) | (np.diff(places[age]) != 0))
    rank = np.empty(count, dtype=np.int64)
    rank[age] = np.cumsum(new)
    repeated = np.zeros((count, size - ANCHOR_BYTES + 3), dtype=bool)
    left_class = np.empty(count, dtype=np.int64)
    for before in range(size - ANCHOR_BYTES + 1):
        own = age[(left_size[age] >= before) & (right_size[age] >= size - before)]
        if len(own) < 2:
            continue
        left_class[by_left] = np.cumsum(left_shared < before)
        right_class = np.cumsum(right_shared < size - before)
        _, first, group = np.unique(right_class[own] * (count + 1) + left_class[own], return_index=True, return_inverse=True)
        repeated[own, before + 1] = rank[own] > rank[own[first[group]]]
    # Neighbouring windows become one stretch of bytes.
    edges = np.diff(repeated.astype(np.int8), axis=1)
    item, low = np.nonzero(edges == 1)
    _, high = np.nonzero(edges == -1)
    return docs[item], places[item] - (high - 1), places[item] - low + size


def _spans_of_suffixes(candidates: DataFrame, buckets: int, size: int) -> DataFrame:
    """``doc_id, start, end`` from documents with ``text`` and ``anchors``, a list of anchor numbers."""

    def send(batches):
        suffixes = []

        def run():
            # Copies of a whole suffix inside a task repeat its first place; only that one is sent on.
            suffixes.sort()
            rows, known, groups = [], [], {}
            before = None
            for right, left, doc, place, bucket in suffixes:
                if before and before[:2] == (right, left):
                    if before[2:] != (doc, place):
                        known.append((doc, place - len(left), place + len(right)))
                else:
                    before = (right, left, doc, place)
                    groups.setdefault(bucket, []).append(before)
            for bucket, group in groups.items():
                rights, lefts, docs, places = zip(*group)
                shared, rest = front_code(rights)
                rows.append((bucket, _squeeze(shared), _squeeze(np.fromiter(map(len, rights), np.uint8)),
                             zstandard.compress(rest, 1), _squeeze(np.fromiter(map(len, lefts), np.uint8)),
                             zstandard.compress(b"".join(lefts), 1), _squeeze(np.array(docs, dtype=np.int64)),
                             _squeeze(np.array(places, dtype=np.int64)), None))
            # Settled places only pass through: any bucket will do.
            known_rows = np.array(known, dtype=np.int64).reshape(-1, 3)
            for bucket in np.unique(known_rows[:, 0] % buckets):
                rows.append((int(bucket), *[None] * 7, _squeeze(known_rows[known_rows[:, 0] % buckets == bucket])))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 8)],
                names=["bucket", "shared", "sizes", "rest", "left_sizes", "lefts", "docs", "places", "known"])

        for batch in small_batches(batches):
            for doc_id, text, chosen in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["anchors"]):
                data = text.encode("utf-8", "replace")
                numbers = np.sort(chosen.values.to_numpy())
                found = [c[numbers[numbers < len(c)]] for c in anchors(data, size)]
                for place, value, first, last in zip(*(c.tolist() for c in found)):
                    suffixes.append((data[place:last + size], data[first:place][::-1], doc_id, place,
                                     (value >> 32) % buckets))
                if len(suffixes) >= RUN_SUFFIXES:
                    yield run()
                    suffixes.clear()
        if suffixes:
            yield run()

    def merge(key, table):
        runs, lefts, docs, places, known = [], [], [], [], [np.zeros((0, 3), np.int64)]
        for row in table.to_pylist():
            if row["known"] is not None:
                known.append(_expand(row["known"], "<i8").reshape(-1, 3))
                continue
            shared = _expand(row["shared"], "u1")
            runs.append((front_decode(shared, _expand(row["sizes"], "u1"), zstandard.decompress(row["rest"])), shared))
            ends = np.cumsum(_expand(row["left_sizes"], "u1").astype(np.int64)).tolist()
            text = zstandard.decompress(row["lefts"])
            lefts.append([text[a:b] for a, b in zip([0, *ends], ends)])
            docs.append(_expand(row["docs"], "<i8"))
            places.append(_expand(row["places"], "<i8"))
        spans = [np.concatenate(known).T]
        if runs:
            order = list(merge_runs(runs))
            starts = np.cumsum([0, *map(len, docs)])
            at = np.array([starts[r] + p for r, p, _ in order])
            spans.append(np.stack(repeated_windows(
                np.array([s for _, _, s in order]), [runs[r][0][p] for r, p, _ in order], [lefts[r][p] for r, p, _ in order],
                np.concatenate(docs)[at], np.concatenate(places)[at], size)))
        doc, start, end = np.concatenate(spans, axis=1)
        return pa.table({"doc_id": doc, "start": start, "end": end})

    runs = candidates.mapInArrow(send, "bucket int, shared binary, sizes binary, rest binary, left_sizes binary, lefts binary, "
                                       "docs binary, places binary, known binary")
    return runs.groupBy("bucket").applyInArrow(merge, "doc_id long, start long, end long")


def repeated_passages(documents: DataFrame, size: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id, spans`` for each document with bytes in a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; texts are read as UTF-8. ``spans`` are ``start`` and ``end`` in bytes
    and may overlap. Null and short texts have none. Rows that share a doc_id
    are taken for one document, and rows without one are left out.
    """
    if not 2 * ANCHOR_BYTES <= size <= 255:
        raise ValueError(f"size must be from {2 * ANCHOR_BYTES} to 255 bytes")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, -(-total // BUCKET_TEXT_BYTES))
    chosen = repeated_anchors(texts, buckets, size).groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Sorted, so that a task that runs again sends the same runs.
    candidates = texts.join(chosen, "doc_id").sortWithinPartitions("doc_id")
    return (_spans_of_suffixes(candidates, buckets, size)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def without_spans(text: str | None, spans: Sequence[dict[str, int]] | None) -> tuple[bytes, int]:
    """The bytes of ``text`` outside all spans, and how many stretches were taken out."""
    data = (text or "").encode("utf-8", "replace")
    kept, at, removed = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not removed:
            kept.append(data[at:start])
            removed += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), removed
