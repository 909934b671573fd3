"""Vector codes against plain k-means in whole numbers, on small vectors made up here."""

import math

import numpy as np
import pytest

from tidemark.llm import codes


def plain_codes(vectors, parts, entries, rounds):
    """By id: the code and error of each vector; and the codebooks."""
    x = {i: [math.floor(1024 * c) for c in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(x.values()))) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for v in list(x.values())[:entries]] for p in range(parts)]
    far = lambda a, b: sum((s - t) ** 2 for s, t in zip(a, b))
    nearest = lambda v: [min((far(own, e), j) for j, e in enumerate(book)) for own, book in zip(cut(v), books)]
    for _ in range(rounds):
        found = {i: nearest(v) for i, v in x.items()}
        for p in range(parts):
            for j in range(len(books[p])):
                own = [cut(x[i])[p] for i in x if found[i][p][1] == j]
                books[p][j] = [sum(c) // len(own) for c in zip(*own)] or books[p][j]
    found = {i: nearest(v) for i, v in x.items()}
    return {i: ([j for _, j in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [1, 3000])  # large components need whole-number arithmetic
def test_codes_match_plain_kmeans(spark, spread):
    dice = np.random.default_rng(3)
    centres = dice.standard_normal((12, 8))
    vectors = {i * 3: (spread * (centres[i % 12] + 0.4 * dice.standard_normal(8))).round(2).tolist() for i in range(400)}
    vectors[1] = vectors[9]
    odd = [(5000, None), (5001, []), (5002, [1.0] * 7 + [None]), (5003, [float("nan")] * 8), (5004, [float("inf")] * 8), (5005, [0.5] * 3)]
    rows = [(i, v, "x", None) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, x int").repartition(3)
    found, books = codes.compress_vectors(table, ["vec_id"], parts=4, entries=16)
    expected, plain = plain_codes(vectors, 4, 16, 4)
    assert books.tolist() == plain
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5, 0.1], 7), (2, [0.5, 0.5, 0.1], None)], "vec_id long, embedding array<float>, label int")
    found, books = codes.compress_vectors(table, ["vec_id", "label"])
    assert books.shape == (4, 2, 1) and [tuple(r) for r in found.orderBy("vec_id").collect()] == [(1, 7, [0] * 4, 0), (2, None, [0] * 4, 0)]
    found, _ = codes.compress_vectors(table.limit(0), ["vec_id"])
    assert found.columns == ["vec_id", "code", "error"] and found.collect() == []


def test_bounds_save_scans_and_change_nothing():
    dice = np.random.default_rng(5)
    centres = dice.integers(-900, 900, (20, 6))
    x = centres[dice.integers(0, 20, 3000)] + dice.integers(-60, 60, (3000, 6))
    history, scans = [x[:20].copy()], []
    code, bound, since = np.full(3000, -1), np.zeros(3000), np.zeros(3000, int)
    for _ in range(8):
        _, n = codes.assign_part(x, history, code, bound, since)
        scans.append(n)
        assert (code == codes.squared_distances(x, history[-1]).argmin(axis=1)).all()
        history.append(np.array([x[code == j].sum(axis=0) // max(1, (code == j).sum()) if (code == j).any() else history[-1][j] for j in range(20)]))
    assert scans[0] == 3000 and scans[-1] < 1000
