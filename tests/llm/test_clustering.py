"""Clusters against a plain search over all centroids; the vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from tickstats.llm.clustering import cluster_report, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(vectors, clusters=16, rounds=3):
    """vec_id -> (cluster, distance) and the centroids, by comparing everything with everything."""
    points = {i: [math.floor(64 * x) for x in np.float32(v).astype(float)] for i, v in vectors.items()}
    by_hash = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(points[i]) for i in by_hash[:clusters]]

    def search():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = search()
        for n in range(len(centroids)):
            members = [points[i] for i, (_, c) in found.items() if c == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (c, distance) for i, (distance, c) in search().items()}, centroids


def clustered(spark, rows):
    return cluster_report(spark.createDataFrame(rows, SCHEMA)).collect()


def test_clusters_match_a_plain_search(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(9)]
    vectors = {i: [x + rng.gauss(0, 0.08) for x in rng.choice(centres)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 460)}
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 63 + [None]), (904, [math.nan] * 64), (905, [math.inf] * 64), (906, [1e30] * 64)]
    got = clustered(spark, [(i, v, "x") for i, v in [*vectors.items(), *odd]])
    want, centroids = plain_clusters(vectors)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_equal_or_no_vectors(spark):
    same = clustered(spark, [(i, [0.25] * 64, None) for i in range(5)])
    assert {(r.cluster, r.distance) for r in same} == {(0, 0)}
    assert clustered(spark, []) == []


def test_bounds_spare_distances_but_never_change_the_nearest_centroid():
    rng = np.random.default_rng(2)
    centres = rng.integers(-400, 400, (8, 64))
    points = centres[rng.integers(0, 8, 500)] + rng.integers(-9, 9, (500, 64))
    history = np.stack([centres + rng.integers(-12, 12, centres.shape) for _ in range(5)])
    cluster, near, seen = np.zeros(500, int), np.zeros((500, 8)), np.zeros((500, 8), int)
    for last in range(1, 6):
        cluster, near, seen = nearest(points, cluster, near, seen, history[:last])
        squares = ((points[:, None] - history[last - 1]) ** 2).sum(axis=2)
        assert (cluster == squares.argmin(axis=1)).all()
    assert (seen < 4).mean() > 0.8
