"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Two words one edit apart agree everywhere but at one place, so when one of them
is cut in two chunks, one chunk is found whole in the other word, moved by one
letter at most. Frequent endings would still pair very many words. Therefore the
changed chunk is cut further, down to two letters, and all the rest has to match
as well: the candidates of a word are then limited by the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.session import discard, materialize

# Letters of the Latin-1 alphabets, and the marks between them in the code table.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times more frequent a word must be to count as the right form of another.
DOMINANCE = 5
# Letters that may differ between two candidates.
GAP = 2


def text_words(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The words of a text with at least ``min_length`` letters, A to Z in lower case; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{min_length},}})"), F.lit(1))
    return F.transform(found, lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, UPPER, LOWER)).otherwise(w))


def _chunk_keys(word: Column, length: Column, moved: int) -> Column:
    """One key per gap: the letters before and after it, where those after it lie ``moved`` further on."""
    gaps = F.sequence(F.lit(0), F.floor((length - 1) / GAP).cast("int"))
    return F.transform(gaps, lambda gap: F.xxhash64(
        length, gap, F.substring(word, F.lit(1), gap * GAP),
        F.substring(word, gap * GAP + GAP + 1 + moved, length)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of ``(word, n)`` rows one inserted, deleted or replaced letter apart.

    Every pair appears in both directions. Words are distinct and not null.
    """
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_chunk_keys(F.col("word"), length, 0)).alias("key"))
    # The other word is as long as the first or one letter longer.
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(
        _chunk_keys(F.col("word"), length, 0),
        F.when(length > 1, _chunk_keys(F.col("word"), length - 1, 1)).otherwise(F.array().cast("array<long>"))))
        .alias("key"))
    # The keys are many times larger than the stored words, whose size would suggest a broadcast.
    candidates = chunks.join(grams.hint("merge"), "key").where(
        (F.length("word") < F.length("other")) | ((F.length("word") == F.length("other")) & (F.col("word") < F.col("other"))))
    near = candidates.where(F.levenshtein("word", "other") == 1).select("word", "n", "other", "other_n").distinct()
    return near.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each of the ``word, form`` rows ends when forms are followed to the last.

    Each round doubles the steps taken. A form is several times more frequent
    than its word, so there are few.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(reached.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        discard(reached)
        reached = further
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """One row per frequent word: ``word, form, root, n, n_near, form_n``.

    ``occurrences`` has a row per ``word`` in the corpus; null and short words
    are passed over. Of the words one letter away, the most frequent one (on
    ties the first in code-point order) is the word's ``form`` if it occurs at
    least ``dominance`` times as often; else ``form`` is null. ``root`` is
    the form's form and so on, or the word itself.
    """
    words = materialize(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= dominance * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"),
                                   F.when(dominant, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = _roots(near.where(F.col("form").isNotNull()))
    # All three grow with the vocabulary, so none is gathered on the driver for a broadcast.
    return words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form_n")
