"""Vector codes against a plain computation of the same rounds."""

import math

import numpy as np

from trailmart.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes and distances by full scans in every round."""
    whole = [(i, v) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    scaled = [[math.floor(x * scale) for x in v] for _, v in sorted(whole)]
    width = len(scaled[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for v in scaled]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, points in members.items():
                book[i] = tuple(sum(column) // len(points) for column in zip(*points))
    return [[nearest(v[p], books[p])[::-1] for p in range(parts)] for v in cut], books


def test_codes_equal_full_scans_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    # A coarse grid gives many equal distances; the last rows are left out.
    vectors = [(i, [float(x) / 8 for x in random.integers(-6, 7, 6)]) for i in range(300)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] + [0.0] * 5), (903, [float("inf")] + [0.0] * 5)]
    rows = spark.createDataFrame([(i, v, None) for i, v in [*vectors, *odd]], "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress_vectors(rows.repartition(5), parts=3, entries=12, rounds=5, scale=8)
    want, books = plain_codes([*vectors, *odd], 3, 12, 5, 8)
    got = {r.vec_id: list(zip(r.codes, r.distances)) for r in coded.collect()}
    assert [got[i] for i, _ in vectors] == want and len(got) == len(vectors)
    assert codebooks.tolist() == [[list(entry) for entry in book] for book in books]


def test_only_moved_entries_are_compared_when_the_own_entry_stays():
    random = np.random.default_rng(1)
    points, entries = random.integers(-9, 9, (200, 4)), random.integers(-9, 9, (16, 4))
    chosen, distances = vector_codes.reassign(points, entries, np.ones(16, bool), np.zeros(200, int), np.zeros(200, int))
    changed = entries.copy()
    changed[[2, 7]] += 1
    moved = (changed != entries).any(axis=1)
    again = vector_codes.reassign(points, changed, moved, chosen, distances)
    full = vector_codes.squared_distances(points, changed)
    assert again[0].tolist() == full.argmin(1).tolist() and again[1].tolist() == full.min(1).tolist()


def test_distances_of_very_large_components_are_exact():
    points = np.array([[vector_codes.LARGEST, -vector_codes.LARGEST, 3]])
    assert vector_codes.squared_distances(points, -points).tolist() == [[4 * (2 * vector_codes.LARGEST ** 2 + 9)]]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)], "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress_vectors(rows, parts=2)
    assert [(r.codes, r.distances) for r in coded.collect()] == [([0, 0], [0, 0])] * 2 and codebooks.shape == (2, 2, 1)
    assert vector_codes.compress_vectors(rows.limit(0))[0].count() == 0
