"""Repeated passages and near-duplicates equal a brute-force search over small made-up documents."""

import random
import re

import numpy as np
import pytest

from trailmart.llm import near_duplicates, repeated_passages as rp

SCHEMA = "doc_id long, text string, spans string, component_id string"


def made_up_documents(seed):
    """Random words with shared passages, near copies, exact copies, odd characters and a long repetitive text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiountrsé") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one", "One", "ab" * 400, "x" * 99, "x" * 100, "x" * 101]
    base = [word() for _ in range(80)]
    for _ in range(12):
        own = " ".join(word() for _ in range(rng.randint(5, 120)))
        cut = rng.randint(0, 200)
        texts += [own, own + " " + passage[cut:cut + rng.randint(80, 260)] + " " + word(), own]
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(80)] = word()
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def removed_bytes(docs, size):
    """Each document's bytes that lie in a string of ``size`` bytes that starts earlier, by looking at all of them."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        out[doc_id] = covered = set()
        for i in range(len(data) - size + 1):
            if data[i:i + size] in seen:
                covered.update(range(i, i + size))
            seen.add(data[i:i + size])
    return out


@pytest.mark.parametrize("size", [64, 100])
def test_repeated_passages_equal_brute_force(spark, size):
    docs = made_up_documents(size)
    # Columns that clash with the operator's own do no harm.
    frame = spark.createDataFrame([(d, t, "mine", "mine") for d, t in docs.items()], SCHEMA).repartition(5)
    got = {r.doc_id: r.spans for r in rp.repeated_passages(frame, size).collect()}
    for doc_id, covered in removed_bytes(docs, size).items():
        spans = got.get(doc_id, [])
        assert {i for s in spans for i in range(s.start, s.end)} == covered, doc_id
        data = (docs[doc_id] or "").encode()
        kept, stretches = rp.without_spans(docs[doc_id], [s.asDict() for s in spans])
        assert kept == bytes(b for i, b in enumerate(data) if i not in covered)
        assert stretches == len([i for i in covered if i - 1 not in covered])


def test_repeated_passages_of_no_or_repeated_rows(spark):
    assert rp.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    # A row that is there twice is one document; it does not erase itself.
    text = " ".join(str(i) for i in range(200))
    twice = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text, "", "")], SCHEMA)
    assert rp.repeated_passages(twice).count() == 0


def test_merge_never_loses_order_or_common_prefixes():
    rng = random.Random(3)
    for count in (1, 2, 5, 8):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 40)))
                for _ in range(count)]
        coded = [rp.front_code(run) for run in runs]
        sizes = [np.array([len(t) for t in run]) for run in runs]
        assert [rp.front_decode(c[0], s, c[1]) for c, s in zip(coded, sizes)] == runs
        merged = list(rp.merge_runs([(run, c[0]) for run, c in zip(runs, coded)]))
        texts = [runs[r][p] for r, p, _ in merged]
        assert texts == sorted(t for run in runs for t in run)
        assert [n for _, _, n in merged[1:]] == [rp.shared_length(a, b) for a, b in zip(texts, texts[1:])]


def components(docs, size, percent):
    sets = {}
    for doc_id, text in docs.items():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    parent = {d: d for d in docs}
    for _ in docs:  # labels spread by one link a round
        for a in docs:
            for b in docs:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    parent[a] = min(parent[a], parent[b])
    return {d: (len(sets[d]), parent[d]) for d in docs}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    docs = made_up_documents(size)
    frame = spark.createDataFrame([(d, t, "mine", "mine") for d, t in docs.items()], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame, size, 80).collect()}
    assert got == components(docs, size, 80)


def test_short_texts_that_share_four_of_five_shingles_are_linked(spark):
    # Made-up words; each text is followed by a copy without its last word.
    rng = random.Random(7)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(6)) for _ in range(3000)]
    rows = [(2 * i + k, t.rsplit(" ", k)[0]) for i, t in enumerate(texts) for k in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80).collect()
    assert [r for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_different_minima_agree_by_chance_in_a_quarter_of_the_lanes():
    for high in range(1, 200):
        # Both hashes end in the same bits.
        a, b = (near_duplicates._pack(near_duplicates.minima(np.array([h << 34], dtype=np.uint64))) for h in (high, high + 977))
        differing = [int(x) >> i & 3 for x in (a ^ b).view(np.uint64) for i in range(0, 64, 2)]
        assert 8 <= differing.count(0) <= 60


def test_letters_of_one_template_need_few_full_checks(spark, monkeypatch):
    # Made-up form letters: 30 slots with one of four words each; a typical pair is 0.6 similar.
    rng = random.Random(11)
    letters = [[rng.randrange(4) for _ in range(30)] for _ in range(600)]
    # Some differ from another letter in few slots.
    for i in range(0, 600, 40):
        letters[i] = [rng.randrange(4) if k < 6 else v for k, v in enumerate(letters[i + 1])]
    fixed = lambda k: " ".join(f"word{k}{c}" for c in "abcde")
    docs = {i: " ".join(f"{fixed(k)} slot{k}value{v}" for k, v in enumerate(letter)) for i, letter in enumerate(letters)}
    checked, confirm = [], near_duplicates._confirm

    def counted(pairs, *rest):
        checked.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirm", counted)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame, 2, 80).collect()}
    # A slot is part of two word pairs (the last one of one), all others are shared.
    parent = {i: i for i in docs}
    for _ in range(3):
        for a in docs:
            for b in docs:
                differing = sum((1 if k == 29 else 2) for k in range(30) if letters[a][k] != letters[b][k])
                if 100 * (179 - differing) >= 80 * (179 + differing):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert got == parent and len(set(parent.values())) < 600
    # The first round takes at most one pair per document and band, the second is left with few of all pairs.
    assert checked[0] <= 600 * near_duplicates.BANDS and checked[1] < 600 * 599 / 2 / 20, checked


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_of_repeated_anchors_follow_the_text_and_not_the_buckets(spark):
    # Made-up texts: every second document repeats one passage, the rest of it is its own.
    words = lambda i: " ".join(f"{(i * 7919 + k * 104729) % 1000003:x}" for k in range(120))
    rows = spark.createDataFrame([(i, words(i) + (words(-1) if i % 2 else "")) for i in range(60)], "doc_id long, text string")
    few, many = (rp.repeated_anchors(rows, buckets, 100).collect() for buckets in (4, 64))
    assert sorted(few) == sorted(many) and {r.doc_id for r in few} == set(range(1, 60, 2))
