"""Packing whole documents: every token once, no document cut without need, and few sequences."""

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from trailmart.llm import pattern_packing
from trailmart.llm.queries import tokenizer_definition


def held(plan):
    return Counter(length for lengths, repeat in plan.items() for length in lengths for _ in range(repeat))


def test_plan_holds_every_piece_once_in_the_fewest_sequences():
    random = np.random.default_rng(2)
    for lengths in (random.integers(1, 65, 500), random.geometric(0.05, 800).clip(1, 64), np.full(7, 40), np.array([64, 1])):
        plan = pattern_packing.plan_sequences(np.bincount(lengths, minlength=65))
        assert held(plan) == Counter(lengths.tolist()) and all(sum(row) <= 64 for row in plan)
        # Pieces of more than half a sequence cannot share one.
        least = max(-(-int(lengths.sum()) // 64), int((lengths > 32).sum()))
        assert least <= sum(plan.values()) <= least * 1.02 + 1
    assert not pattern_packing.plan_sequences(np.zeros(65, dtype=np.int64))


def test_all_exact_fills_are_listed():
    lengths = np.array([2, 3, 4, 5, 7])
    want = {(a, b, c) for a in lengths for b in lengths for c in [0, *lengths] if a >= b >= c and a + b + c == 10}
    assert {tuple(row) for row in pattern_packing.full_patterns(lengths, 10)} == want


def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", "one two three", "one two three", "word " * 700, "x" * 5000, "<|endoftext|> ünï 漢字"]
    rows = spark.createDataFrame([(i // 2 if i < 6 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int").repartition(3)
    definition = tokenizer_definition("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    pieces = pattern_packing.pack_whole_documents(rows, definition, 0, sequence_tokens=128).collect()
    tokenizer, sequences = Tokenizer.from_str(definition), defaultdict(list)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    cut = Counter()
    for ids in want:
        first = (len(ids) - 1) % 128 + 1
        cut.update(tuple(ids[s:e]) for s, e in zip([0, *range(first, len(ids), 128)], range(first, len(ids) + 1, 128)))
    assert Counter(tuple(np.frombuffer(p.ids, "<u4").tolist()) for p in pieces) == cut
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert pattern_packing.pack_whole_documents(rows.limit(0), definition, 0).count() == 0
