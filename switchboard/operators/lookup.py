"""Gap filling from a donor table (per-key lookup and single-row fill)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def donor_rows(donor: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One donor row per ``key``: the values of the row with the lowest ``order``.

    An aggregate, not a window: ``min`` of a struct led by the order column is
    combined map-side, so even a key holding a tenth of all rows shuffles one
    partial row per partition.
    """
    packed = F.min(F.struct(F.col(order).alias("__o"), *[F.trim(F.col(c)).alias(c) for c in cols]))
    return (donor.where(F.col(key).isNotNull())
                 .groupBy(key).agg(packed.alias("__d"))
                 .select(key, F.col("__d.__o").alias(f"donor_{order}"),
                         *[F.col(f"__d.{c}").alias(c) for c in cols]))


def lookup_fill(df: DataFrame, donors: DataFrame, left_key, right_key: str,
                cols: dict[str, str], prefix: str = "donor_") -> DataFrame:
    """Left-join the per-key donor values as ``<prefix><col>``; row count unchanged.

    ``cols`` maps a donor column to the name it gets.  The donor side has one
    row per key, so the join never multiplies rows.  Adaptive execution
    broadcasts it when it is small and splits a skewed key otherwise.
    """
    d = donors.select(F.col(right_key).alias("__dkey"),
                      *[F.col(c).alias(prefix + n) for c, n in cols.items()])
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    return df.join(d, lk == F.col("__dkey"), "left").drop("__dkey")


def scalar_donor(donor: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """One row for the whole table: the donor row with the lowest ``order``."""
    packed = F.min(F.struct(F.col(order).alias("__o"), *[F.trim(F.col(c)).alias(c) for c in cols]))
    return donor.agg(packed.alias("__d")).select(
        F.col("__d.__o").alias(f"donor_{order}"), *[F.col(f"__d.{c}").alias(c) for c in cols])


def scalar_fill(df: DataFrame, donor_row: DataFrame, cols: dict[str, str],
                prefix: str = "donor_") -> DataFrame:
    """Attach the single donor row's values to every row as scalar subqueries.

    ``donor_row`` must be a one-row aggregate; Spark evaluates it once and
    uses its values as constants in the scan of ``df``.
    """
    return df.select("*", *[donor_row.select(c).scalar().alias(prefix + n) for c, n in cols.items()])
