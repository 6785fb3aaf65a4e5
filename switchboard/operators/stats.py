"""Exploratory statistics: frequencies, summaries, quartiles, fences, histograms.

Measures are first reshaped to a long (table, column, value) frame, so one
grouped aggregate serves every measure.  Quartiles use exact ``percentile``
(linear interpolation between order statistics, as in pandas); its state is
one count per distinct value, which stays small for these measures.  For wide
domains :func:`approx_quantiles` bounds memory by its accuracy instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import exact_mean, rate_pct, round_half_up


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def long_measures(tables: dict[str, tuple[DataFrame, list[str]]], group: dict | None = None) -> DataFrame:
    """(table_name, column_name, value) for every listed measure, NULLs dropped."""
    frames = []
    for name, (df, cols) in tables.items():
        sel = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        frames.append(sel.unpivot([], cols, "column_name", "value")
                      .where(F.col("value").isNotNull())
                      .select(F.lit(name).alias("table_name"), "column_name", "value"))
    return _union(frames)


def value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency of each non-NULL value per (table, column)."""
    frames = []
    for name, (df, cols) in tables.items():
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "value").where(F.col("value").isNotNull())
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "column_name", "value", "rows"))
    return _union(frames)


def score_distribution(df: DataFrame, col: str, count_name: str = "surveys") -> DataFrame:
    """Frequency and share of each value, in value order."""
    total = df.agg(F.count(F.lit(1))).scalar()
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return (g.select(col, count_name, round_half_up(rate_pct(F.col(count_name), total), 2).alias("share_pct"))
             .orderBy(col))


def describe_numeric(long: DataFrame, keys=("table_name", "column_name")) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure."""
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = long.groupBy(*keys).agg(
        F.count("value").alias("count"), exact_mean("value", 4).alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), q.alias("__q"),
        F.max("value").alias("max"))
    return g.select(*keys, "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"),
                    F.col("__q")[2].alias("q75"), "max")


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: q1, q3, iqr and the two fences of ``col``."""
    q = df.agg(F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("__q"))
    return q.select(F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3")).select(
        "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "q1", "q3", "iqr", (F.col("q1") - k * F.col("iqr")).alias("lower_fence"),
        (F.col("q3") + k * F.col("iqr")).alias("upper_fence"))


def _fence_values(df: DataFrame, col: str, k: float) -> dict:
    """Each column of the one-row fences as a scalar subquery (computed once, before the scan)."""
    f = iqr_fences(df, col, k)
    return {c: f.select(c).scalar() for c in f.columns}


def _outside(col: str, fences: dict):
    v = F.col(col).cast("double")
    return (v < fences["lower_fence"]) | (v > fences["upper_fence"])


def iqr_outlier_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Fences, the number of rows strictly outside them and their share of all rows."""
    fences = _fence_values(df, col, k)
    out = df.agg(F.count_if(_outside(col, fences)).alias("outliers"), F.count(F.lit(1)).alias("__n"))
    return out.select(*[fences[c].alias(c) for c in ("q1", "q3", "iqr", "lower_fence", "upper_fence")],
                      "outliers", round_half_up(rate_pct(F.col("outliers"), F.col("__n")), 2).alias("outlier_pct"))


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the IQR fences of ``col``; the fences are a scalar subquery."""
    return df.where(_outside(col, _fence_values(df, col, k)))


def histogram(long: DataFrame, bins: dict[tuple[str, str], int]) -> DataFrame:
    """Equal-width bins over [min, max] per measure, empty bins listed with 0.

    ``bins`` maps (table_name, column_name) to a bin count.  Bin i holds
    [lo + (i-1)w, lo + iw); the maximum goes into the last bin; a constant
    measure gets one bin.  Statistics are one small aggregate per measure,
    broadcast back to the values.
    """
    spark = long.sparkSession
    spec = spark.createDataFrame([(t, c, int(n)) for (t, c), n in bins.items()],
                                 "table_name string, column_name string, bins int")
    data = long.join(F.broadcast(spec), ["table_name", "column_name"])
    stats = data.groupBy("table_name", "column_name", "bins").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        exact_mean("value", 4).alias("column_mean"))
    stats = stats.withColumn("nb", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.col("bins"))) \
                 .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
    keys = ["table_name", "column_name"]
    j = data.drop("bins").join(F.broadcast(stats.select(*keys, "lo", "nb", "w")), keys)
    # the division may miss a bin by one next to an edge, so the edges themselves decide
    near = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    near = near - (F.col("value") < F.col("lo") + (near - 1) * F.col("w")).cast("int") \
        + (F.col("value") >= F.col("lo") + near * F.col("w")).cast("int")
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(near, F.col("nb"))))
    counts = j.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select(*keys, "lo", "hi", "w", "nb", "column_mean",
                        F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        F.when(F.col("bin") == F.col("nb"), F.col("hi"))
         .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce("rows", F.lit(0)).alias("rows"), "column_mean")


def box_stats(long: DataFrame, keys: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values inside the fences) and outliers per group.

    Two aggregates: quartiles per group, then, after joining the small
    per-group fences back, the whiskers and the outlier count.
    """
    q = long.groupBy(*keys).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
        F.count(F.lit(1)).alias("n"))
    q = q.select(*keys, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))) \
         .withColumn("__hi", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    j = long.join(F.broadcast(q.select(*keys, "__lo", "__hi")), keys)
    inside = (F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi"))
    w = j.groupBy(*keys).agg(F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
                             F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
                             F.count_if(~inside).alias("outliers"))
    return q.join(w, keys).select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high",
                                  "outliers", "n")


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error about 1/accuracy, and the exact count.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so memory does not grow with the number of distinct values.
    """
    c = F.col(col).cast("double")
    row = df.agg(F.percentile_approx(c, F.array(*[F.lit(p) for p in probs]), accuracy).alias("__v"),
                 F.count(c).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("__v").alias("value"))
    return row.select(F.explode(pairs).alias("z"), "n").select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def trend_vs_target(df: DataFrame, date_col: str, col: str, target: float) -> DataFrame:
    """Monthly mean of ``col`` beside a target, with the gap and whether it is met."""
    g = df.groupBy(F.date_format(date_col, "yyyy-MM").alias("month")).agg(
        exact_mean(col, 4).alias("avg_adherence"))
    return (g.withColumn("target", F.lit(float(target)))
             .withColumn("gap", F.col("avg_adherence") - F.col("target"))
             .withColumn("meets_target", F.col("avg_adherence") >= F.col("target"))
             .orderBy("month"))
