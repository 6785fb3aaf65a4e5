"""Centroid clustering of whole-number vectors, sped up by Ptolemy's inequality over fixed pairs of pivots.

For pivots p and q, a vector x and a centroid c, Ptolemy's inequality gives
``d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|``. Distances to
the pivots are taken once and stored with the vectors, so every round bounds
all distances to its centroids from below without reading the vectors' numbers.
Stored distances are rounded, and the bounds are lowered by more than that can
matter; whatever a bound leaves possible is computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.store import stored

LARGEST = 1 << 27  # numbers beyond count as this, so that squared distances stay exact
_ROUNDING = 2.0 ** -21  # more than two numbers of 24 bits multiplied can be off, relative to their product


class Clusters(NamedTuple):
    """``rows``: id column, ``cluster`` and squared ``distance`` of every vector; ``centroids``: one row for each."""

    rows: DataFrame
    centroids: np.ndarray


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``x`` and those of ``y``, or ``y`` itself if it is one vector."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row of ``v`` to every pivot."""
    return np.sqrt(np.stack([squared(v, p) for p in pivots], axis=1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A lower bound of the distance between every vector and every centroid, from distances to pivots 0 and 1, 2 and 3, ..."""
    best = np.zeros((len(to_pivots), len(centroids)))
    of_centroids = pivot_distances(centroids, pivots)
    for p in range(0, len(pivots) - 1, 2):
        between = float(squared(pivots[p:p + 1], pivots[p + 1])[0]) ** 0.5
        if between:
            left = to_pivots[:, p, None] * of_centroids[:, p + 1]
            right = to_pivots[:, p + 1, None] * of_centroids[:, p]
            np.maximum(best, (np.abs(left - right) - _ROUNDING * (left + right)) / between, out=best)
    return best


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of every vector, the squared distance, and how many distances were computed.

    Among equally near centroids the smallest number is taken.
    """
    bounds = lower_bounds(to_pivots.astype(float), centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = squared(v, centroids[cluster])
    first, computed = cluster.copy(), len(v)
    for c in range(len(centroids)):
        possible = np.flatnonzero((bounds[:, c] ** 2 * (1 - 1e-9) <= distance) & (first != c))
        computed += len(possible)
        found = squared(v[possible], centroids[c])
        closer = (found < distance[possible]) | ((found == distance[possible]) & (c < cluster[possible]))
        cluster[possible[closer]], distance[possible[closer]] = c, found[closer]
    return cluster, distance, computed


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def _means(packed: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: every mean rounded down, and centroids without vectors as they were."""
    k, depth = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, depth), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            v = _matrix(batch.column(0), np.int32, depth).astype(np.int64)
            cluster, _, _ = nearest(v, _matrix(batch.column(1), np.float32, len(pivots)), centroids, pivots)
            for c in np.unique(cluster):
                total[c] += v[cluster == c].sum(axis=0)
                count[c] += (cluster == c).sum()
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(k), depth)), pa.array(np.tile(np.arange(depth), k)), pa.array(total.ravel()),
            pa.array(np.repeat(count, depth))], ["cluster", "at", "total", "n"])

    added = packed.select("numbers", "to_pivots").mapInArrow(sums, "cluster long, at long, total long, n long")
    after = centroids.copy()
    # k x depth rows
    for c, at, total, n in added.groupBy("cluster", "at").agg(
            F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).where("sum(n) > 0").collect():
        after[c, at] = int(total) // n
    return after


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, depth: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Group vectors around ``k`` centroids by squared Euclidean distance, in whole numbers throughout.

    The centroids start as the ``k`` vectors of the smallest SHA-256 of
    ``<seed>:<id>`` (all, if there are fewer). Each round puts every vector to
    its nearest centroid, ties to the smaller number, and then replaces each
    centroid that has vectors by their mean, rounded down; after the last round
    vectors are assigned once more. Vectors are arrays of ``depth`` whole
    numbers; rows whose vector is null, holds a null or has another length are
    left out, and numbers beyond 2 ** 27 count as that. Rows of a repeated id
    each count. An empty table gives an empty result and no centroids.
    """
    spark = vectors.sparkSession
    largest = F.lit(LARGEST).cast("long")
    numbers = F.transform(vector_col, lambda x: F.greatest(-largest, F.least(largest, x.cast("long"))).cast("int"))
    whole = vectors.where((F.size(vector_col) == depth) & F.forall(vector_col, lambda x: x.isNotNull())).select(
        F.col(id_col).alias("id"), numbers.alias("v"))
    drawn = whole.withColumn("turn", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    start = drawn.orderBy(F.col("turn").asc_nulls_last(), "v").limit(k).collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not start:
        return Clusters(spark.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance long"), np.zeros((0, depth), np.int64))
    centroids = np.array([r["v"] for r in start], dtype=np.int64)
    pivots = centroids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(-1, depth)
            near = pivot_distances(v.astype(np.int64), pivots).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row.tobytes() for row in m], pa.binary()) for m in (v, near))],
                ["id", "numbers", "to_pivots"])

    packed = stored(whole.mapInArrow(pack, f"id {id_type}, numbers binary, to_pivots binary"), "pivots")
    for _ in range(rounds):
        centroids = _means(packed, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), np.int32, depth).astype(np.int64)
            cluster, distance, _ = nearest(v, _matrix(batch.column(2), np.float32, len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    rows = packed.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    return Clusters(rows.withColumnRenamed("id", id_col), centroids)
