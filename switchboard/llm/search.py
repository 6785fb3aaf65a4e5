"""Exact top-k search by inner product.

Vectors are rotated so that a few leading numbers hold most of their length,
and packed into blocks of descending length. A block of queries walks a block
of vectors: the inner product over the leading numbers plus the product of the
remaining lengths bounds the whole one (Cauchy-Schwarz), and only vectors whose
bound reaches a query's k-th best so far are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.store import discard, stored

BLOCK = 8192  # vectors of a block
QUERY_BLOCK = 1024
STEP = 512  # vectors multiplied at once
LEADING = 0.25  # share of the rotated numbers in the first bound
_PACKED = "block long, longest double, ids binary, vectors binary, floor binary"


def _matrix(column: pa.Array, depth: int) -> np.ndarray:
    """The vectors of a list column, shorter ones filled up with zeros."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), depth))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _rotation(vectors: DataFrame, depth: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from their products summed up in Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((depth, depth))
        for batch in batches:
            m = _matrix(batch.column(1), depth)
            m /= np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-300)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(depth * depth)), pa.array(total.ravel())], ["at", "x"])

    total = np.zeros(depth * depth)
    for at, x in vectors.mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x")).collect():
        total[at] = x
    return np.linalg.eigh(total.reshape(depth, depth))[1][:, ::-1]


def _packed(vectors: DataFrame, depth: int, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of a partition, in the order they come."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                m = _matrix(part.column(1), depth)
                yield pa.RecordBatch.from_arrays([
                    pa.array([0], pa.int64()), pa.array([np.linalg.norm(m, axis=1).max()]),
                    pa.array([part.column(0).cast(pa.int64()).to_numpy().tobytes()], pa.binary()),
                    pa.array([m.tobytes()], pa.binary()), pa.array([np.full(len(m), -np.inf).tobytes()], pa.binary()),
                ], ["block", "longest", "ids", "vectors", "floor"])

    return vectors.mapInArrow(pack, _PACKED)


def best_products(q: np.ndarray, q_ids: np.ndarray, floor: np.ndarray, v: np.ndarray, v_ids: np.ndarray, k: int,
                  rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``q``, rows of ``v`` and scores of the k best of each query that reach ``floor``; and the new floors.

    ``v`` stands in descending length. Ties go to the smaller id.
    """
    lead = max(1, int(len(rotation) * LEADING))
    qr, vr = q @ rotation, v @ rotation
    q_len, v_len = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    q_rest, v_rest = np.linalg.norm(qr[:, lead:], axis=1), np.linalg.norm(vr[:, lead:], axis=1)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    floor = floor.copy()
    for i in range(0, len(v), STEP):
        slack = 1e-9 * (1 + q_len * v_len[i])
        live = np.flatnonzero(q_len * v_len[i] + slack >= floor)
        if not len(live):
            break
        bound = qr[live, :lead] @ vr[i:i + STEP, :lead].T + q_rest[live, None] * v_rest[i:i + STEP]
        near = bound + slack[live, None] >= floor[live, None]
        columns = i + np.flatnonzero(near.any(axis=0))
        score = q[live] @ v[columns].T
        row, column = np.nonzero((score >= floor[live, None]) & (v_ids[columns] != q_ids[live, None]))
        found = live[row], columns[column], score[row, column]
        if not len(row):
            continue
        rows, cols, scores = (np.concatenate(x) for x in zip(best, found))
        order = np.lexsort((v_ids[cols], -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == k - 1
        floor[rows[last]] = np.maximum(floor[rows[last]], scores[last])
        best = tuple(x[rank < k] for x in (rows, cols, scores))
    return *best, floor


def least_length(q: np.ndarray, floor: np.ndarray) -> float:
    """The length below which no vector reaches the floor of any query (Cauchy-Schwarz), a little less for rounding."""
    floor = np.maximum(floor, 0)
    bound = (floor - 1e-6 * (1 + floor)) / np.maximum(np.linalg.norm(q, axis=1), 1e-300)
    return float(max(bound.min(), 0))


def block_pairs(floors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each query block (``block``, ``reach``) with the vector blocks whose ``longest`` vector reaches it (``v_block``).

    Sorted by length in one list, the vector blocks ahead of a query block are
    those that it needs; one row stands for thousands of vectors.
    """
    lengths = blocks.select(F.lit(0).alias("asks"), "block", F.col("longest").alias("length"))
    ahead = Window.orderBy(F.desc("length"), "asks", "block").rowsBetween(Window.unboundedPreceding, 0)
    placed = lengths.union(floors.select(F.lit(1), "block", "reach")).withColumn("no", F.sum(1 - F.col("asks")).over(ahead))
    needed = placed.where("asks = 1 and no > 0").select("block", F.explode(F.sequence(F.lit(1).cast("long"), "no")).alias("no"))
    return needed.join(placed.where("asks = 0").select(F.col("block").alias("v_block"), "no"), "no").select("block", "v_block")


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The k rows of largest inner product with every row that ``is_query`` holds for.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``; rows of
    the query's own id are no candidates, and ties go to the smaller id. Null
    ids, and vectors that are null or hold null or non-finite numbers, take no
    part; shorter vectors count as filled up with zeros. Rows that repeat an id
    and its vector are candidates each, and queries each. Whole numbers give
    exact scores while they stay below 2 ** 53.
    """
    x = F.col(vector_col)
    valid = stored(vectors.where(
        F.col(id_col).isNotNull() & x.isNotNull()
        & F.forall(x, lambda e: e.isNotNull() & (F.abs(e) < float("inf")))
    ).select(F.col(id_col).cast("long").alias("id"), x.cast("array<double>").alias("v"),
             F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, e: a + e.cast("double") * e.cast("double"))).alias("length"),
             F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    count, depth = valid.agg(F.count("*"), F.max(F.size("v"))).first()
    depth = max(1, depth or 1)
    rotation = _rotation(valid.select("id", "v"), depth)

    by_length = valid.repartitionByRange(max(1, -(-count // BLOCK)), F.desc("length"), "id").sortWithinPartitions(
        F.desc("length"), "id").select("id", "v")
    blocks, asked = (stored(_packed(rows, depth, size).withColumn("block", F.monotonically_increasing_id()), name)
                     for rows, size, name in ((by_length, BLOCK, "blocks"),
                                              (valid.where("asks").select("id", "v"), QUERY_BLOCK, "queries")))
    discard(valid)

    def search(only_floors: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    block, _, q_ids, q, floor, _, v_ids, v = (c[row].as_py() for c in batch.columns)
                    q_ids, v_ids = (np.frombuffer(b, np.int64) for b in (q_ids, v_ids))
                    q, v = (np.frombuffer(b).reshape(-1, depth) for b in (q, v))
                    rows, cols, scores, floors = best_products(q, q_ids, np.frombuffer(floor), v, v_ids, k, rotation)
                    if only_floors:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block]), pa.array([least_length(q, floors)]), pa.array([floors.tobytes()], pa.binary())],
                            ["block", "reach", "floor"])
                    else:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), block)), pa.array(rows), pa.array(q_ids[rows]),
                             pa.array(v_ids[cols]), pa.array(scores)], ["block", "row", "query_id", "id", "score"])
        return run

    them = blocks.select(F.col("block").alias("v_block"), F.col("ids").alias("v_ids"), F.col("vectors").alias("v_vectors"))
    columns = [*asked.columns, "v_block", "v_ids", "v_vectors"]
    # the block of the longest vector gives every query a floor to start from, and tells which blocks can reach it
    longest = blocks.orderBy(F.desc("longest"), "block").select("block").first()
    start = longest[0] if longest else 0
    first = asked.withColumn("v_block", F.lit(start).cast("long")).join(
        F.broadcast(them.where(F.col("v_block") == start)), "v_block").select(columns)
    floors = stored(first.mapInArrow(search(True), "block long, reach double, floor binary"), "floors")
    pairs = asked.drop("floor").join(floors, "block").join(block_pairs(floors, blocks), "block").join(
        them, "v_block").select(columns)
    found = pairs.mapInArrow(search(False), "block long, row long, query_id long, id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("block", "row").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
