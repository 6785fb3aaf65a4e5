"""Blocks of vectors: repeated and equally long ones give whole results, and blocks out of reach are left alone."""

import numpy as np
from pyspark.sql import functions as F

from switchboard.llm import search
from switchboard.llm.search import block_pairs, least_length, top_products


def small_blocks(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 8)
    monkeypatch.setattr(search, "QUERY_BLOCK", 4)


def best(vectors, i, k):
    """Ids and scores of the k best for vector ``i`` by multiplying all."""
    scores = sorted((-float(np.dot(vectors[i][1], x)), j) for j, x in vectors if j != vectors[i][0])[:k]
    return [(j, -s) for s, j in scores]


def test_repeated_and_equally_long_vectors(spark, monkeypatch):
    small_blocks(monkeypatch)
    rng = np.random.default_rng(5)
    # every vector is as long as the others; a third of them are one vector under many ids
    vectors = [(i, [3.0, 4.0, 0.0, 0.0] if i % 3 == 0 else rng.permutation([3.0, -4.0, 0.0, 0.0]).tolist()) for i in range(120)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {}
    for r in top_products(rows, F.col("vec_id") % 10 == 0, 30).orderBy("query_id", "rank").collect():
        got.setdefault(r[0], []).append((r[2], r[3]))
    assert got == {i: best(vectors, i, 30) for i in range(0, 120, 10)}


def test_rows_that_repeat_an_id_push_nothing_out(spark, monkeypatch):
    small_blocks(monkeypatch)
    vectors = [(1, [2.0, 0.0])] * 16 + [(2, [1.0, 0.0]), (3, [1.0, 1.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = top_products(rows, F.col("vec_id") == 3, 30).orderBy("rank").collect()
    assert [(r[2], r[3]) for r in found] == [(1, 2.0)] * 16 + [(2, 1.0)]


def test_blocks_out_of_reach_are_not_joined(spark):
    floors = spark.createDataFrame([(0, 5.0), (1, 0.0), (2, 99.0)], "block long, reach double")
    blocks = spark.createDataFrame([(10, 9.0), (11, 5.0), (12, 4.9), (13, 0.0)], "block long, longest double")
    found = {tuple(r) for r in block_pairs(floors, blocks).collect()}
    assert found == {(0, 10), (0, 11), (1, 10), (1, 11), (1, 12), (1, 13)}


def test_least_length_never_excludes_a_vector_that_reaches_the_floor():
    rng = np.random.default_rng(7)
    q, v = rng.normal(size=(20, 6)), rng.normal(size=(500, 6)) * rng.exponential(size=(500, 1))
    scores = q @ v.T
    floor = np.sort(scores, axis=1)[:, -5]
    reaching = (scores >= floor[:, None]).any(axis=0)
    assert np.linalg.norm(v[reaching], axis=1).min() >= least_length(q, floor)
    assert least_length(q, np.full(20, -np.inf)) == 0
