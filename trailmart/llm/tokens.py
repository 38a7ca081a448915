"""Token counts and token ids of whole texts, looked up piece by piece instead of encoded anew.

Text falls into pieces that a tokenizer encodes independently of each other.
Most pieces are frequent words, so their results are kept in tables: a compact
one that every worker receives, and a cache in each worker for the rest. Pieces
never leave the task that read them.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Spark already runs one task per core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Frequent pieces whose lengths are sent to every worker, and the documents they are chosen from.
FREQUENT_PIECES = 50_000
FREQUENT_SAMPLE = 1000
# Characters of pieces that a worker remembers; longer pieces than the second figure are encoded each time.
CACHED_CHARS = 8_000_000
CACHED_PIECE_CHARS = 64

# Separators that the text libraries of Python and of the tokenizers do not agree on.
ODD_SPACES = re.compile("[\x1c-\x1f]")
# How byte-level tokenizers split text before they merge bytes.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Spaces whose token depends on the white space around them.
SPACE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _encode(definition: str, texts: Sequence[str]) -> list[list[int]]:
    """Token ids by the library itself, without added begin or end tokens."""
    return [e.ids for e in _tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=4)
def _special_strings(definition: str) -> tuple[str, ...]:
    return tuple(t.content for t in _tokenizer(definition).get_added_tokens_decoder().values())


def _has_special(definition: str, text: str) -> bool:
    return any(s in text for s in _special_strings(definition))


class _Cache(dict):
    """Results by piece, kept while they take a bounded amount of memory."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        super().__init__()
        self.encode = encode
        self.chars = 0

    def look_up(self, pieces: set[str]) -> dict:
        """A mapping that holds all of ``pieces``; the unknown ones are encoded in one call."""
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        missing = [p for p in pieces if p not in self]
        new = dict(zip(missing, self.encode(missing))) if missing else {}
        kept = {p: r for p, r in new.items() if len(p) <= CACHED_PIECE_CHARS}
        self.update(kept)
        self.chars += sum(map(len, kept))
        return self if len(kept) == len(new) else ChainMap(new, self)


@lru_cache(maxsize=4)
def _length_cache(definition: str) -> _Cache:
    return _Cache(lambda words: map(len, _encode(definition, words)))


def _byte_encoding(definition: str) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids for short pieces, or None if the ids do not follow the order of merges."""
    model = json.loads(definition)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Byte-level vocabularies write printable Latin-1 characters as they are, and the other bytes from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = _special_strings(definition)
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def _id_cache(definition: str, width: str) -> _Cache:
    """Packed ids of words with a space before them."""
    faster = _byte_encoding(definition)

    def encode(words: list[str]) -> Iterable[bytes]:
        texts = [f" {w}" for w in words]
        found = map(faster.encode_ordinary, texts) if faster else _encode(definition, texts)
        return (np.array(ids, dtype=width).tobytes() for ids in found)

    return _Cache(encode)


def token_counts(definition: str, texts: Sequence[str | None], frequent: dict[str, int]) -> list[int]:
    """Tokens of each text for a tokenizer whose pieces never span white space.

    Texts with special strings or odd separators are encoded whole.
    """
    # Equal strings become one object, which the caches below find at once.
    definition = sys.intern(definition)
    cache, counts = _length_cache(definition), []
    for text in texts:
        text = text or ""
        if _has_special(definition, text) or ODD_SPACES.search(text):
            counts.append(len(_encode(definition, [text])[0]))
            continue
        words = text.split()
        rare = [w for w in words if w not in frequent]
        known = sum(map(frequent.get, filter(frequent.__contains__, words)))
        counts.append(known + sum(map(cache.look_up(set(rare)).__getitem__, rare)))
    return counts


def frequent_lengths(documents: DataFrame, definition: str, size: int = FREQUENT_PIECES,
                     sample: int = FREQUENT_SAMPLE) -> dict[str, int]:
    """Token counts of the ``size`` most frequent words in ``sample`` documents drawn by a hash of their id.

    The table only saves work: words outside it are encoded when they are met.
    """
    drawn = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    words = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .select(F.explode(F.split("text", r"\s+")).alias("word")).where(F.length("word").between(1, CACHED_PIECE_CHARS))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(size))
    # Only pieces that Python's splitting can produce are of use.
    found = [r.word for r in words.select("word").collect() if r.word.split() == [r.word]]
    return dict(zip(found, map(len, _encode(definition, found))))


def count_tokens(text: Column, definition: str, frequent: dict[str, int]) -> Column:
    """The number of tokens of each whole text; null counts as empty.

    ``definition`` is the content of a tokenizer's JSON file whose
    pre-tokenizer drops white space.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counts(definition, texts.to_pylist(), frequent), pa.int64())

    return count(text)


def token_ids(definition: str, text: str | None, end_id: int, width: str) -> np.ndarray:
    """Ids of a text by a byte-level tokenizer whose words carry the space before them, then ``end_id``.

    ``width`` is the type of an id, such as ``<u2``. Texts with special strings,
    or with runs of spaces that form a token of their own, are encoded whole.
    """
    text = text or ""
    if _has_special(definition, text) or SPACE_RUN.search(text):
        return np.array([*_encode(definition, [text])[0], end_id], dtype=width)
    first, *rest = text.split(" ")
    packed = _id_cache(definition, width).look_up(set(rest))
    start = np.array(_encode(definition, [first])[0] if first else [], dtype=width).tobytes()
    parts = [start, *map(packed.__getitem__, rest)]
    return np.append(np.frombuffer(b"".join(parts), dtype=width), np.array([end_id], dtype=width))
