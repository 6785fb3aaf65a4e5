"""Key filters of a fixed size, built in Spark and small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 18  # of 64 bits


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits of the hashed values of the long column ``key``."""
    bits = np.zeros(FILTER_WORDS, dtype=np.int64)
    for at, value in keys.groupBy(F.expr(f"pmod(shiftright(key, 6), {FILTER_WORDS})")).agg(
            F.expr("bit_or(shiftleft(1L, cast(pmod(key, 64) as int)))")).collect():
        bits[at] = value
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are surely not in the filter."""
    keys = keys.view(np.int64)
    return (bits[(keys >> 6) % FILTER_WORDS].view(np.uint64) >> (keys % 64).astype(np.uint64) & np.uint64(1)) == 1


def sifted(rows: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """``rows`` without most of those whose long ``key_col`` is not in the column ``key``, ahead of a join."""
    bits, at = key_filter(keys), rows.columns.index(key_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits, batch.column(at).to_numpy())))

    return rows.mapInArrow(run, rows.schema)
