"""Clusters against plain rounds over all distances, and bounds that never exceed a distance."""

import hashlib

import numpy as np

from switchboard.llm.clusters import cluster_vectors, lower_bounds, nearest, pivot_distances

SCHEMA = "vec_id long, embedding array<long>"


def plain_clusters(rows, k, rounds):
    """Every vector against every centroid in each round."""
    drawn = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in drawn[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(place(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, place(v)[1], place(v)[0]) for i, v in rows), centroids


def clustered(found):
    return sorted(tuple(r) for r in found.rows.collect()), found.centroids.tolist()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(4)
    middles = rng.integers(-60, 60, (6, 5))
    rows = [(i, (middles[i % 6] + rng.integers(-9, 9, 5)).tolist()) for i in range(400)]
    rows += [(1000 + i, [7, 7, 7, 7, 7]) for i in range(150)] + [(3, [1, 2, 3, 4, 5])]
    odd = [(5000, None), (5001, [1, None, 3, 4, 5]), (5002, [1, 2]), (5003, [])]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    assert clustered(cluster_vectors(frame, k=7, depth=5)) == plain_clusters(rows, 7, 3)


def test_equal_vectors_few_vectors_and_none(spark):
    same = [(i, [3, 4]) for i in range(30)]
    assert clustered(cluster_vectors(spark.createDataFrame(same, SCHEMA), k=4, depth=2)) == plain_clusters(same, 4, 3)
    few = [(1, [3, 4]), (2, [-5, 6])]
    assert clustered(cluster_vectors(spark.createDataFrame(few, SCHEMA), depth=2)) == plain_clusters(few, 16, 3)
    none = cluster_vectors(spark.createDataFrame([], SCHEMA), depth=2)
    assert none.rows.count() == 0 and none.centroids.shape == (0, 2)


def test_numbers_out_of_range_count_as_the_largest(spark):
    rows = [(1, [1 << 40, 0]), (2, [-(1 << 40), 0]), (3, [1 << 27, 0])]
    got = {r["vec_id"]: r["distance"] for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=1, depth=2,
                                                              rounds=0).rows.collect()}
    assert sorted(got.values()) in ([0, 0, 1 << 56], [0, 1 << 56, 1 << 56])


def test_bounds_hold_and_spare_distances():
    rng = np.random.default_rng(8)
    middles = rng.integers(-900, 900, (16, 64))
    v = middles[rng.integers(0, 16, 3000)] + rng.integers(-40, 40, (3000, 64))
    centroids = middles + rng.integers(-5, 5, (16, 64))
    cached = pivot_distances(v, middles).astype(np.float32)
    exact = ((v[:, None] - centroids) ** 2).sum(axis=2)
    assert (lower_bounds(cached.astype(float), centroids, middles) ** 2 <= exact * (1 + 1e-12)).all()
    cluster, distance, computed = nearest(v, cached, centroids, middles)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < exact.size / 2
