"""Deterministic splits and bounded samples by hashes of row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """Whether a row is kept apart from training: CRC-32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def class_sample(rows: DataFrame, label_col: str, id_col: str, most: int, seed: int = 1) -> DataFrame:
    """About ``most`` rows of each label (all, if fewer), drawn by a hash of the id. Labels are few."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col(label_col) == F.lit(label), F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) < share * (1 << 30))
