"""Integer k-means against a version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cadenza.llm import centroids


def brute_force(rows, k, rounds, scale):
    points = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centres = [p for _, p in order[:k]]
    nearest = lambda p: min((sum((a - b)**2 for a, b in zip(p, c, strict=True)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centres)]
    found = [(i, *nearest(p)[::-1]) for i, p in points]
    total = {c: sum(d for _, x, d in found if x == c) for _, c, _ in found}
    mark = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return [(i, c, d, total[c], sum(total.values()), mark(c)) for i, c, d in found]


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    good = [(i, [round(rng.gauss(i % 5, 0.4) * 4) / 4 for _ in range(6)]) for i in range(300)]
    good += [good[7], good[7], (None, [0.0] * 6), (9, [1.0] * 6)]
    bad = [(900, None), (901, []), (902, [1.0] * 5), (903, [None, *[1.0] * 5]), (904, [math.nan, *[1.0] * 5]), (905, [math.inf, *[1.0] * 5])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in good + bad], "vec_id long, embedding array<float>, point string, cluster int").repartition(5)
    out = centroids.cluster_vectors(table, k=8, rounds=3, dimension=6, scale=4)
    assert as_rows(out) == sorted(brute_force(good, 8, 3, 4), key=str)
    few = table.filter("vec_id < 3")
    assert as_rows(centroids.cluster_vectors(few, k=8, dimension=6, scale=4)) == sorted(brute_force(good[:3], 8, 3, 4), key=str)
    assert centroids.cluster_vectors(table.limit(0), dimension=6).collect() == []


def test_ties_and_equal_centroids_go_to_the_smaller_number():
    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (40, 3))
    points[20:] = points[:20]
    vectors = rng.integers(-3, 4, (500, 3))
    number, distance = centroids.VantageTree.build(points).nearest(vectors)
    every = ((vectors[:, None] - points[None])**2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_components_too_large_for_exact_distances_are_limited(spark):
    table = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r["distance"] for r in centroids.cluster_vectors(table, k=1, rounds=0, dimension=2).collect()}
    assert sorted(found.values()) == [0, 2 * centroids.LIMIT**2]
