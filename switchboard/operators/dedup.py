"""Window-based deduplication.

Each operator partitions by the key so only rows sharing a key meet.  Keeping
one row per key thins each key on the map side before the shuffle; ranking
every copy of a key spreads its rows over many tasks.
Rows with equal order values are broken by every other column, which makes
the result independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_break(df: DataFrame, used: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def dedup_keep_first(df: DataFrame, keys: list, order: list[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order``, then by all other columns.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so repeated keys are thinned on the map side.
    """
    order = list(order or [])
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    used = [k for k in keys if isinstance(k, str)]
    w = Window.partitionBy(*key_cols).orderBy(*order, *_tie_break(df, used))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def dedup_composite(df: DataFrame, keys: list[str], fold_case: list[str] = ()) -> DataFrame:
    """One row per composite key, NULL keys forming a group; some columns case-folded."""
    key_cols = [F.lower(F.col(k)) if k in fold_case else F.col(k) for k in keys]
    return dedup_keep_first(df, key_cols)


def suffix_rank(df: DataFrame, key: str, by: str) -> DataFrame:
    """Add ``__rank``: the row's place within its key (from 1), highest ``by`` first, NULLs last.

    Equal values of ``by`` are told apart by the other columns in turn.  No
    task gets all rows of a key: rows are numbered only within a *part*, the
    rows that agree in key, ``by`` and the next column, and each part starts
    where the parts ahead of it end.  Those starts come from counts, which are
    summed before they are shuffled; only keys with several values of ``by`` or
    several parts have any, so the table joined to the rows is as small as the
    copies are few.  Spark drops the whole ranking from queries that do not
    read the key.
    """
    ties = _tie_break(df, [key, by])
    then = next(c for c in df.columns if c not in (key, by))
    group, part = F.struct(key, by), F.struct(key, by, then)  # structs with NULL fields are equal, so they can be joined
    rows = F.count(F.lit(1))

    w = Window.partitionBy("__key").orderBy(F.desc_nulls_last("__by"))
    groups = df.groupBy(group.alias("__group")).agg(rows.alias("__n")).select(
        "__group", "__n", F.struct("__group." + key).alias("__key"), F.col("__group." + by).alias("__by"))
    groups = groups.withColumn("__ahead", F.sum("__n").over(w) - F.col("__n")).where("__ahead > 0 or __n > 1").select(
        "__group", "__ahead")
    parts = df.select(group.alias("__group"), part.alias("__part")).join(groups, "__group").groupBy("__part").agg(
        rows.alias("__n"), F.first("__ahead").alias("__ahead"), F.first("__group").alias("__group"))
    w = Window.partitionBy("__group").orderBy(F.asc_nulls_last("__part." + then))
    starts = parts.select("__part", (F.col("__ahead") + F.sum("__n").over(w) - F.col("__n")).alias("__start")).where(
        "__start > 0")

    numbered = df.withColumn("__part", part).join(starts, "__part", "left").withColumn(
        "__no", F.row_number().over(Window.partitionBy("__part").orderBy(*ties)))
    return numbered.select(*df.columns, (F.coalesce("__start", F.lit(0)) + F.col("__no")).cast("int").alias("__rank"))


def dedup_suffix(df: DataFrame, key: str, by: str) -> DataFrame:
    """Keep every row; the n-th copy of a key (n > 1, see :func:`suffix_rank`) becomes ``'<key>_<n>'``."""
    return suffixed(suffix_rank(df, key, by), key).drop("__rank")


def suffixed(ranked: DataFrame, key: str) -> DataFrame:
    """Rename the keys of rows ranked by :func:`suffix_rank`: ``'<key>_<n>'`` for ranks above 1."""
    new_key = F.when(F.col("__rank") > 1, F.concat(F.col(key), F.lit("_"), F.col("__rank").cast("string"))) \
        .otherwise(F.col(key))
    return ranked.withColumn(key, new_key)
