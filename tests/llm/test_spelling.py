"""Spelling variants against a comparison of all pairs of words."""

import random

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from trailmart.llm import spelling
from trailmart.session import materialize


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    # Few letters, so that words have many neighbours, some of them by more than one edit.
    chance = random.Random(3)
    words = sorted({"".join(chance.choice("abé") for _ in range(chance.randint(1, 9))) for _ in range(700)})
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.n, r.other, r.other_n) for r in spelling.near_words(rows).collect())
    assert got == sorted((a, i, b, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b))


def test_stored_words_are_never_gathered_for_a_broadcast(spark):
    words = [w for w in ("parcel", "marcel", "varcel", "garden") for _ in range(6)]
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    stored = materialize(found.select("word", "n"), "test-words")
    assert "Broadcast" not in plan_text(found) + plan_text(spelling.near_words(stored))


def test_forms_are_followed_to_the_root(spark):
    counts = {"organize": 900, "organise": 150, "organis": 30, "organs": 6, "harbour": 40, "harbouR": 9, "garden": 4,
              "parcel": 30, "marcel": 30, "varcel": 6, "short": 99}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert got == {
        "organize": (None, "organize", 900, 1, None), "organise": ("organize", "organize", 150, 2, 900),
        "organis": ("organise", "organize", 30, 2, 150), "organs": ("organis", "organize", 6, 1, 30),
        "harbour": (None, "harbour", 40, 1, None), "harbouR": (None, "harbouR", 9, 1, None),
        "parcel": (None, "parcel", 30, 2, None), "marcel": (None, "marcel", 30, 2, None),
        # Both neighbours are equally frequent: the first in code-point order is taken.
        "varcel": ("marcel", "marcel", 6, 2, 30)}


def test_words_of_odd_texts(spark):
    texts = [None, "", "kurz", "Ärgernis ÄRGERNIS naïveté_x Straßen-bahn", "a" * 50_000 + " 123456"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = {r.id: r.words for r in rows.select("id", spelling.text_words(F.col("text")).alias("words")).collect()}
    assert not found[0] and found[1] == found[2] == [] and found[4] == ["a" * 50_000]
    # Only A to Z are lower-cased.
    assert found[3] == ["Ärgernis", "Ärgernis", "naïveté", "straßen"]


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
