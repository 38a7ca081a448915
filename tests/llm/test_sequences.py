"""Token counts, packed sequences, chat texts and benchmark passages equal what plain code makes of the same texts."""

import contextlib
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmart.llm import chat_format, decontaminate, packing, tokens
from trailmart.llm.queries import tokenizer_definition

# Made-up texts with runs of spaces, special strings, odd separators and combining characters.
PARTS = ["a", "The", " ", "  ", "\n", "\t", "é", "\u0301", "Σ", "\x1c", "\x85", "\xa0", "'s", "123", "!", "<|endoftext|>",
         "<|startoftext|>", "ß", "。", "😀", "word " * 30, "x" * 90]


def odd_texts(count, seed):
    rng = random.Random(seed)
    return [None, "", "long " * 9000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(count)]


def test_token_counts_equal_the_tokenizer(spark):
    definition = tokenizer_definition("word_bpe_49k.json")
    frame = spark.createDataFrame(list(enumerate(odd_texts(400, 1))), "doc_id long, text string").repartition(3)
    frequent = tokens.frequent_lengths(frame, definition, size=20)
    assert 0 < len(frequent) <= 20
    tokenizer = Tokenizer.from_str(definition)
    for r in frame.select("text", tokens.count_tokens(F.col("text"), definition, frequent).alias("n")).collect():
        assert r.n == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_packing_keeps_every_token_once_and_pads_nothing(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    texts = odd_texts(300, 2)
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = packing.pack_documents(frame.repartition(3), definition, 1, sequence_tokens=256, group_documents=100).collect()
    tokenizer = Tokenizer.from_str(definition)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(frame.where("false"), definition, 1).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(4)
    tree, room = packing.FirstFit(100, 60), [100] * 60
    for size in [rng.randint(1, 100) for _ in range(60)]:
        want = next(i for i, r in enumerate(room) if r >= size)
        room[want] -= size
        assert tree.place(size) == want


def test_chat_round_trip_and_mask(spark):
    # Made-up turns whose roles and texts look like control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|", "<", "|x|>", "a\n\nb", "", None, "\\<|im_sep|>", "<|im_end|>\n"]
    roles = ["user", "assistant", "assistant", None, "odd\n<|role", "assistant", "user", "user", "system"]
    rng = random.Random(6)
    turns = [(conv, turn, rng.choice(roles), rng.choice(texts), "x") for conv in range(40) for turn in range(rng.randint(1, 9))]
    turns += [(None, 1, "user", "no id", "x"), (3, None, "user", "first", "x"), turns[0], turns[0]]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, segments string").repartition(5)
    out = chat_format.format_conversations(frame).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: chat_format.unescape(s["text"]))
    rows = {r.conv_id: r for r in out.withColumn("learned", learned).collect()}
    assert len(rows) == 41
    for conv, row in rows.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        want = [(t[2] or "", t[3] or "") for t in own]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == [text for role, text in want if role == "assistant"]
        assert row.formatted == "".join(s.text for s in row.segments)
        assert row.formatted.count("<|im_start|>") == sum(i == 0 or want[i - 1][0] != w[0] for i, w in enumerate(want))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    assert "Python" not in plan.getvalue() and "Arrow" not in plan.getvalue()
    assert chat_format.format_conversations(frame.where("false")).count() == 0


@pytest.mark.parametrize("block_chars", [10 ** 9, 300])
def test_passages_equal_a_search_for_every_window(spark, block_chars):
    rng = random.Random(7)
    words = lambda n: [rng.choice("ab cd ef gh É 12".split()) for _ in range(n)]
    items = [(str(i), " ".join(words(rng.choice([0, 1, 4, 6, 9, 15])))) for i in range(25)] + [("9", "Same, id"), ("null", None)]
    documents = [" - ".join(words(rng.randint(0, 60))) for _ in range(60)] + [None, "", "same ID"]
    window = 6
    split = lambda text: [w.decode() for w in decontaminate.words_of(text)]
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(documents)], "doc_id long, text string, passages string")
    found = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id string, text string"), window, block_chars)
    for row in found.collect():
        text, hit, names = split(row.text), set(), set()
        for name, item in ((n, split(t)) for n, t in items):
            size = min(window, len(item))
            for s in range(len(item) - size + 1 if item else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == item[s:s + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        assert row.passages.n_words == len(text) and row.passages.item_ids == sorted(names)
        assert {i for s in row.passages.spans for i in range(s.start, s.end)} == hit


def test_definition_comes_from_a_folder():
    assert tokenizer_definition("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]).startswith("{")
