"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

Documents with the same shingle set count as one from the start. Bands of MinHash
values group the rest into buckets. Pairs from a bucket are compared by the low
bits of their hashed minima, packed into a few integers, and those that may be
similar enough are checked on the full sets, as are all pairs of small sets. The
work is done in two rounds: first each document meets the first one of its
buckets, then every pair of a bucket that the links found so far do not connect.
So a large group of near copies costs about one comparison each, and no link
between groups is missed. The second round estimates from more minima, since
texts of one template are alike in many pairs and similar enough in few.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.llm.components import connected_components
from trailmart.llm.samples import small_batches
from trailmart.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Two documents of similarity 0.8 share none of 32 bands of 4 minima with a chance of 5 in 100 million.
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA
# Minima that pairs of the second round are compared by.
FINE_MINIMA = 512
# Low bits kept of each minimum: 32 minima fill a 64-bit integer.
LOW_BITS = 2
# Pairs are checked if their estimate is at most this many standard errors under the limit: of pairs
# at the limit, it misses 4 in 100 million.
ESTIMATE_ERRORS = 6
# Pairs of sets of at most this many shingles are checked without an estimate.
SMALL_SET = 64
# A shingle is rare if no more of the compared documents have it.
RARE_HOLDERS = 100
CACHED_WORDS = 100_000

_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 1 << 32, FINE_MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, FINE_MINIMA, dtype=np.uint32)
_MIXERS = _random.integers(0, 1 << 32, FINE_MINIMA, dtype=np.uint32) | np.uint32(1)


class _WordHashes(dict):
    """64-bit hash of each word, worked out when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hash = _WordHashes().__getitem__


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    text with fewer words has one shingle of all its words, one without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    size = min(size, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hash, words), dtype=np.uint64, count=len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:len(runs) + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def minima(hashes: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The minimum of each of the first ``count`` hash functions over a non-empty shingle set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [(low[k:k + 1024, None] * _FACTORS[:count] + _OFFSETS[:count]).min(axis=0) for k in range(0, len(low), 1024)]
    return reduce(np.minimum, parts)


def _pack(values: np.ndarray) -> np.ndarray:
    """Low bits of a hash of each minimum, packed into 64-bit integers.

    The low bits of the minima themselves depend on those of the shingles alone, so two different
    shingles would agree in all lanes or in none. Each lane's own hash lets them agree by chance.
    """
    values = (values ^ (values >> np.uint32(16))) * _MIXERS[:len(values)]
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x846CA68B)
    values ^= values >> np.uint32(16)
    lanes = (values & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, 64 // LOW_BITS)
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(lanes << shifts, axis=1).view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, same`` (a key of the whole set), ``bands`` and ``bits``; null for empty sets."""

    def sign(batches):
        for batch in small_batches(batches):
            rows = []
            for text in batch["text"].to_pylist():
                found = shingles(text, shingle_words)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                low = minima(found)
                groups = low.reshape(BANDS, BAND_MINIMA).astype(np.uint64)
                keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                for i in range(BAND_MINIMA):
                    keys = (keys ^ groups[:, i]) * np.uint64(0xC2B2AE3D27D4EB4F)
                    keys ^= keys >> np.uint64(29)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.view(np.int64), _pack(low)))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["doc_id", "n_shingles", "same", "bands", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same binary, bands array<long>, bits array<long>")


def estimated_similarity(a: Column, b: Column, count: int) -> Column:
    """Jaccard similarity from packed low bits of ``count`` minima: equal lanes, less those that are equal by chance."""
    ones = int("01" * (64 // LOW_BITS), 2)
    differs = lambda i: F.bit_count((F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))).bitwiseOR(
        F.shiftrightunsigned(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))), 1)).bitwiseAND(F.lit(ones)))
    equal = F.lit(1.0) - sum((differs(i) for i in range(count * LOW_BITS // 64)), F.lit(0)) / count
    chance = 2.0 ** -LOW_BITS
    return (equal - chance) / (1 - chance)


def _may_be_similar(bits: tuple[str, str], larger: Column, count: int, percent: int) -> Column:
    """Whether a pair needs the full check: its ``larger`` set is small, or its estimate is not clearly too low."""
    limit, chance = percent / 100, 2.0 ** -LOW_BITS
    equal = limit + (1 - limit) * chance
    slack = ESTIMATE_ERRORS * (equal * (1 - equal) / count) ** 0.5 / (1 - chance)
    return (larger <= SMALL_SET) | (estimated_similarity(F.col(bits[0]), F.col(bits[1]), count) >= limit - slack)


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            a, b = shingles(a, shingle_words), shingles(b, shingle_words)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(similar("text_a", "text_b")).select("a", "b")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """``node, shingle, holders`` for the shingles that at most ``RARE_HOLDERS`` of the ``sets`` have."""
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    rare = held.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE_HOLDERS)
    return materialize(held.join(rare, "shingle").select("node", "shingle", "holders"), "rare")


def _shingle_sets(nodes: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles, fine``: the whole set of each of the ``nodes`` and the low bits of ``FINE_MINIMA`` minima."""

    def read(batches):
        for batch in small_batches(batches):
            sets = [shingles(t, shingle_words) for t in batch["text"].to_pylist()]
            fine = [_pack(minima(found, FINE_MINIMA)) for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64())),
                 pa.array(fine, pa.list_(pa.int64()))], names=["node", "shingles", "fine"])

    rows = texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "text")
    return materialize(rows.mapInArrow(read, "node long, shingles array<long>, fine array<long>"), "shingles")


def _pairs_apart(placed: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may be similar enough; ``placed`` has ``bucket, node, component, main``.

    Documents of one bucket can share their common shingles and, beyond those,
    only rare ones. So a pair is worth a look if the common ones suffice, or if
    it shares one of the rarest, of which as many are looked up as must hold a
    shared one. Pairs are compared by their minima where they meet, so those of
    one template that are not similar enough are never stored or sent.
    """
    nodes = placed.select("node", "component").distinct()
    sets = _shingle_sets(nodes.select("node"), texts, shingle_words)
    rare = _rare_shingles(sets)
    known = nodes.join(classes.select("node", "size"), "node").join(sets.select("node", "fine"), "node").join(
        rare.groupBy("node").agg(F.count("*").alias("rare")), "node", "left").fillna(0, "rare")
    known = materialize(known.withColumn("common", F.col("size") - F.col("rare")), "known")
    enough = lambda both, sizes: both * (100 + percent) >= sizes * percent
    named = lambda rows, name: rows.select(*[c for c in rows.columns if c in ("bucket", "shingle")], F.col("node").alias(name), *[
        F.col(c).alias(f"{c}_{name}") for c in ("component", "size", "common", "bands", "fine") if c in rows.columns])

    likely = _may_be_similar(("fine_a", "fine_b"), F.greatest("size_a", "size_b"), FINE_MINIMA, percent)

    # Of two documents in different components, at least one is outside the bucket's main component.
    members = placed.select("bucket", "node", "main").join(known, "node").join(classes.select("node", "bands"), "node")
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    outside = members.where("component <> main")
    able = outside.join(smallest, "bucket").where(enough(F.col("common"), F.col("size") + F.col("smallest")))
    # A pair is taken from the first bucket that both are in.
    by_common = named(able, "a").join(named(members, "b"), "bucket").where(
        (F.col("component_a") != F.col("component_b"))
        & enough(F.least("common_a", "common_b"), F.col("size_a") + F.col("size_b"))
        & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")) & likely).select("a", "b")

    # The smallest partner has ``percent`` of the size; what the common shingles lack for it must be shared rare ones.
    needed = F.ceil((F.col("size") + F.ceil(F.col("size") * percent / 100)) * percent / (100 + percent))
    lacking = F.greatest(needed - F.col("common"), F.lit(1))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    looked_up = (outside.select("node").distinct().join(known, "node").join(rare, "node").withColumn("place", place)
                 .where((F.col("place") <= F.col("rare") - lacking + 1) & (F.col("holders") > 1)))
    by_rare = named(looked_up, "a").join(named(rare.join(known, "node"), "b"), "shingle").where(
        (F.col("component_a") != F.col("component_b"))
        & enough(F.least("size_a", "size_b"), F.col("size_a") + F.col("size_b")) & likely).select("a", "b")
    return _ordered(by_common.unionByName(by_rare))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, its smaller node first."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document with ``doc_id`` and ``text``.

    Documents are linked if their shared shingles are at least ``percent`` of
    all their shingles; ``component_id`` is the smallest doc_id that links
    lead to. Null texts and texts without words are linked with nothing. Rows
    that repeat both doc_id and text count as copies of each other.
    """
    signed = materialize(signatures(documents, shingle_words), "signatures")
    classes = materialize(signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits")), "classes")
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = materialize(members.join(shared.select("bucket", "first"), "bucket"), "buckets")

    # Only documents that share a bucket can be asked for again.
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = materialize(documents.select(F.col("doc_id").cast("long"), "text").join(nodes, "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]), "texts")
    signs = classes.select("node", "size", "bits")
    stars = _ordered(members.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    stars = stars.join(signs.toDF("a", "size_a", "bits_a"), "a").join(signs.toDF("b", "size_b", "bits_b"), "b").where(
        (100 * smaller >= percent * larger) & _may_be_similar(("bits_a", "bits_b"), larger, MINIMA, percent))
    stars = materialize(stars.select("a", "b"), "pairs")
    links = materialize(_confirm(stars, texts, shingle_words, percent), "links")
    found = connected_components(links)

    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("bucket").agg(F.mode("component").alias("main"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low < high").select("bucket", "main"))
    placed = materialize(placed.join(mixed, "bucket"), "mixed")
    apart = _pairs_apart(placed, classes, texts, shingle_words, percent).join(stars, ["a", "b"], "left_anti")
    more = _confirm(apart, texts, shingle_words, percent)
    found = connected_components(materialize(links.unionByName(more), "links"))

    named = classes.select("same", "node").join(found, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
