"""Ordering, top-n, positional pages and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, cols: list) -> DataFrame:
    """Order a result; pass ``F.desc(...)`` columns for descending keys."""
    return df.orderBy(*cols)


def sorted_months(df: DataFrame, col: str = "month") -> DataFrame:
    """Distinct non-NULL months in calendar order, numbered from 1.

    The distinct runs first, so the numbering orders one row per month.
    """
    d = df.select(col).where(F.col(col).isNotNull()).distinct()
    return d.withColumn("position", F.row_number().over(Window.orderBy(col)).cast("int")).orderBy(col)


def top_n(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    ``orderBy(...).limit(n)`` plans as a top-n: each task keeps its own n
    best rows, so only n rows per task are merged.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..N in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted; each row's index inside its
    partition plus the sizes of the partitions before it gives its position.
    The sorted, tagged rows are checkpointed first, so the counts and the
    positions come from the same stored copy.
    """
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    idx = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    tagged = tagged.withColumn("__part", part).withColumn("__idx", idx)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.withColumn("__off", F.sum("__c").over(Window.orderBy("__part")) - F.col("__c"))
    out = tagged.join(F.broadcast(offsets.select("__part", "__off")), "__part")
    return out.withColumn(name, F.col("__off") + F.col("__idx") + 1).drop("__mid", "__part", "__idx", "__off")


def page(df: DataFrame, order: list[Column], offset: int, size: int, name: str = "position") -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + size`` of ``order``."""
    p = with_positions(df, order, name)
    return p.where((F.col(name) > offset) & (F.col(name) <= offset + size))


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """First ``n`` rows in a stated order."""
    return df.orderBy(*order).limit(n)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
