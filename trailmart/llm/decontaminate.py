"""Finding passages of benchmark items inside documents.

A passage is a window of consecutive item words. A window can only occur where
its rarest word does, so only those words are looked up: word frequencies over
all documents order each window, its first word is the key, and every place
where a document has a key is checked word by word. Documents are read twice and
never shuffled; the items are sent to the workers in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.samples import small_batches
from trailmart.session import materialize

WINDOW_WORDS = 10
# Characters of item texts that are sent to the workers at once.
BLOCK_CHARS = 20_000_000

PASSAGES = "struct<n_words: long, spans: array<struct<start: int, end: int>>, item_ids: array<string>>"

# Words are runs of ASCII letters and digits and of all other characters from U+0080 on; A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class PassageIndex:
    """The words of items, with the places of those words that are the rarest of a window."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], frequency: dict[bytes, int], window: int):
        self.window = window
        self.items = [(name, words_of(text)) for name, text in items]
        self.keys: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            order = [(frequency.get(w, 0), w, i) for i, w in enumerate(words)]
            size = min(window, len(words))
            for place in sorted({min(order[s:s + size])[2] for s in range(len(words) - size + 1)} if words else ()):
                self.keys[words[place]].append((number, place))

    def find(self, words: list[bytes]) -> list[tuple[int, int, str | None]]:
        """``(start, end, item)`` of every run of words that an item shares, if it holds a whole window."""
        found = []
        if self.keys.keys().isdisjoint(words):
            return found
        checked: dict[tuple[int, int], int] = {}
        for at, word in enumerate(words):
            for number, place in self.keys.get(word, ()):
                name, item = self.items[number]
                size = min(self.window, len(item))
                # The whole window must fit into the document, and this run must not have been followed before.
                if len(words) < size or checked.get((number, at - place), -1) >= at:
                    continue
                start, end = at, at + 1
                while start and at - start < place and words[start - 1] == item[place - (at - start) - 1]:
                    start -= 1
                while end < len(words) and place + end - at < len(item) and words[end] == item[place + end - at]:
                    end += 1
                checked[number, at - place] = end - 1
                if end - start >= size:
                    found.append((start, end, name))
        return found


def _frequencies(documents: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs."""

    def count(batches):
        total = Counter()
        for batch in small_batches(batches):
            for text in batch["text"].to_pylist():
                total.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         names=["word", "documents"])

    rows = documents.select("text").mapInArrow(count, "word binary, documents long")
    return {bytes(r.word): r.documents for r in rows.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with a struct column ``passages``, which replaces a column of that name.

    It holds ``n_words``, ``spans`` (``start`` and ``end`` in words, of all
    runs of ``window`` or more words shared with one item, joined where they
    overlap) and ``item_ids``, the distinct ids of those items as strings, in
    order. An item with fewer words is found only as a whole. Null and empty
    texts, of documents or items, have no words; an item without an id marks
    words but is not listed.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    out = documents.withColumn("passages", F.lit(None).cast(PASSAGES))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).distinct().collect()
        frequency = _frequencies(documents, frozenset(w for r in block for w in words_of(r.text)))
        index = PassageIndex([(r.item_id, r.text) for r in block], frequency, window)

        out = out.withColumn("passages", _with_passages(index, F.col("text"), F.col("passages")))
        if number < blocks - 1:
            out = materialize(out, "passages")
    return out


def _with_passages(index: PassageIndex, text: Column, before: Column) -> Column:
    """What the items of ``index`` share with each text, added to what was found ``before``."""

    @F.arrow_udf(PASSAGES)
    def passages(texts: pa.Array, olds: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts.to_pylist(), olds.to_pylist()):
            words = words_of(text)
            found = index.find(words)
            runs = [(a, b) for a, b, _ in found] + [(s["start"], s["end"]) for s in (old or {}).get("spans", ())]
            names = {name for _, _, name in found if name is not None}.union((old or {}).get("item_ids", ()))
            rows.append({"n_words": len(words), "spans": _joined(runs), "item_ids": sorted(names)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)),
                                         ("item_ids", pa.list_(pa.string()))]))

    return passages(text, before)


def _joined(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs in order, those that overlap or touch made one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out
