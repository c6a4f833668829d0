"""Exact clustering against brute force on small rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from seqtide.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def by_hand(rows, k, rounds, width, scale=64):
    kept = [(i, [math.floor(scale * v) for v in x]) for i, x, _ in rows if x is not None and len(x) == width and all(v is not None and math.isfinite(v) for v in x)]
    kept = [(i, [max(-centroids.LARGEST, min(centroids.LARGEST, v)) for v in x]) for i, x in kept]
    middle = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for left in range(rounds, -1, -1):
        near = [min((apart(x, c), j) for j, c in enumerate(middle)) for _, x in kept]
        for j in range(len(middle)) if left else ():
            own = [x for (_, x), (_, c) in zip(kept, near) if c == j]
            if own:
                middle[j] = [sum(v) // len(own) for v in zip(*own)]
    total = sum(d for d, _ in near)
    return sorted(((i, j, d, sum(e for e, c in near if c == j), total, middle[j]) for (i, _), (d, j) in zip(kept, near)), key=repr)


@pytest.mark.parametrize(("k", "pivots"), [(16, 8), (16, 16), (5, 1), (100, 3)])
def test_clusters_equal_brute_force(spark, k, pivots):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(7, 6))
    rows = [(i, (base[i % 7] + draw.normal(size=6) * 0.2).tolist(), "c") for i in range(90)]
    # repeated rows, ties, a null id, and vectors that are left out
    rows += [rows[3], rows[3], (200, rows[4][1], "c"), (None, rows[5][1], None), (201, [0.0] * 6, "c"), (202, [-0.0] * 6, "c"), (203, [1e300] * 6, "c")]
    rows += [(300, None, "c"), (301, [], "c"), (302, [1.0] * 5, "c"), (303, [None] + [1.0] * 5, "c"), (304, [float("nan")] * 6, "c"), (305, [float("-inf")] * 6, "c")]
    found = centroids.clusters(spark.createDataFrame(rows, SCHEMA), k, 3, 6, pivots=pivots).collect()
    assert sorted((tuple(r) for r in found), key=repr) == by_hand(rows, k, 3, 6)


def test_bounds_hold():
    draw = np.random.default_rng(1)
    points = draw.integers(-50, 50, (40, 12))
    corners, base = centroids.simplex(points[:9], 6)
    place = centroids.apexes(base, centroids._squared(points, corners))
    real = np.linalg.norm(points[:, None] - points[None], axis=2)
    low = np.linalg.norm(place[:, None] - place[None], axis=2)
    turned = place * np.append(np.ones(len(base) - 1), -1)
    high = np.linalg.norm(place[:, None] - turned[None], axis=2)
    assert (low <= real + 1e-6).all() and (real <= high + 1e-6).all()


def test_bounds_rule_most_centroids_out():
    draw = np.random.default_rng(1)
    middle = draw.integers(-50, 50, (10, 12))
    x = np.repeat(middle, 30, axis=0) + draw.integers(-5, 5, (300, 12))
    corners, base = centroids.simplex(x[::30], 8)
    i, j = centroids.possible(centroids.apexes(base, centroids._squared(x, corners)), centroids.apexes(base, centroids._squared(middle, corners)))
    assert set(zip(range(300), np.repeat(range(10), 30))) <= set(zip(i, j)) and len(i) < 2 * len(x)


def test_equal_vectors_and_no_vectors(spark):
    same = centroids.clusters(spark.createDataFrame([(i, [0.5, 0.25], "c") for i in range(20)], SCHEMA), width=2).collect()
    assert len(same) == 20 and all(tuple(r)[1:] == (0, 0, 0, 0, [32, 16]) for r in same)
    nothing = centroids.clusters(spark.createDataFrame([(1, None, "c")], SCHEMA))
    assert nothing.count() == 0 and "centroid" in nothing.columns
