"""Hard negatives and clusters, against scoring everything with everything in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlens.llm.clusters import assign, cluster_vectors
from tierlens.llm.hard_negatives import bit_planes, hard_negatives, scores, whole_numbers

ITEMS = "id long, label long, vector array<int>, score string"


def inner(a, b):
    return sum(x * y for x, y in zip(a, b))


def expected_negatives(rows, anchors, positives, negatives, low, high):
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        ranked = sorted((-inner(v, w), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in ranked if x[2] == label][:positives]:
            near = [x for x in ranked if x[2] != label and low * -s <= 100 * -x[0] <= high * -s]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize(("numbers", "blocks"), [(3, {"row_block": 60, "anchor_block": 9}), (3000, {})])
def test_negatives_equal_full_comparison(spark, numbers, blocks):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.randint(-numbers, 2 * numbers) for _ in range(11)]) for i in range(150)]
    # Many copies of one vector tie; some vectors are shorter, empty or nothing but zeros.
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(40)] + [(300, 1, [5, 4]), (301, 1, []), (302, 7, [1] * 11), (303, 0, [0] * 11)]
    odd = [(None, 1, [1]), (400, None, [1]), (401, 1, None), (402, 1, [None, 1]), rows[3]]
    items = spark.createDataFrame([(*r, "x") for r in rows + odd], ITEMS)
    got = hard_negatives(items, items.id % 10 == 0, 3, 4, 30, 90, **blocks)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0}, 3, 4, 30, 90)


def test_scores_of_extreme_numbers():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-(1 << 20), 1 << 20, (300, 19)), rng.integers(-(1 << 20), 1 << 20, (7, 19))
    assert (scores(anchors, bit_planes(rows)) == anchors @ rows.T).all()
    assert (scores(anchors, bit_planes(np.full((2, 19), -1))) == -anchors.sum(axis=1)[:, None]).all()


def test_no_items_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], ITEMS), F.col("id") == 0).count() == 0


def test_vectors_with_missing_or_infinite_numbers_have_no_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [nan]), (2, [None, 1.0]), (3, [-inf]), (4, None), (5, [])]
    found = spark.createDataFrame(rows, "id long, v array<float>")
    assert {r[0]: r[1] for r in found.select("id", whole_numbers(found.v)).collect()} == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: []}


def expected_clusters(vectors, centroids, rounds):
    """Assignments and centroids by comparing every vector with every centroid in each round."""
    nearest = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        found = [nearest(v)[1] for v in vectors]
        for j in set(found):
            own = [v for v, f in zip(vectors, found) if f == j]
            centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return [nearest(v)[::-1] for v in vectors], centroids


@pytest.mark.parametrize("spread", [2, 300])
def test_clusters_equal_full_comparison(spark, spread):
    rng = random.Random(7)
    middles = [[rng.randint(-300, 300) for _ in range(5)] for _ in range(6)]
    vectors = [[x + rng.randint(-spread, spread) for x in rng.choice(middles)] for _ in range(400)] + [[1, 2, 3, 4, 5]] * 60
    # Two equal centroids tie, and the last one is too far away to get any vector.
    start = [list(v) for v in vectors[:7]] + [list(vectors[0]), [99_999] * 5]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    odd = [(None, [1] * 5, 1), (900, None, 1), (901, [1] * 4, 1), (902, [None] * 5, 1)]
    items = spark.createDataFrame(rows + odd, "id long, vector array<int>, cluster int").repartition(5)
    got = {r.id: r for r in cluster_vectors(items, start, rounds=6).collect()}
    found, centroids = expected_clusters(vectors, [list(c) for c in start], 6)
    assert [(got[i].cluster, got[i].distance) for i in range(len(vectors))] == found and len(got) == len(vectors)
    sums = {j: sum(d for c, d in found if c == j) for j, _ in found}
    for r in got.values():
        assert (r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(2)
    middles = rng.integers(-500, 500, (8, 16))
    vectors = middles[rng.integers(0, 8, 4000)] + rng.integers(-20, 20, (4000, 16))
    none = np.zeros(4000, int)
    cluster, since, upper, lower, scanned = assign(vectors, none, none - 1, none * 0.0, none * 0.0, [middles])
    assert scanned == 4000
    # There and back again: the steps add up, the displacement is nothing.
    *after, scanned = assign(vectors, cluster, since, upper, lower, [middles, middles + 400, middles])
    assert scanned == 0 and (after[0] == cluster).all()


def test_no_vectors_or_centroids(spark):
    none = spark.createDataFrame([], "id long, vector array<int>")
    assert cluster_vectors(none, []).count() == cluster_vectors(none, [[1, 2]]).count() == 0
