"""Data-quality audits of raw and clean tables.

Each audit is one aggregate pass per table (``count_if`` over many columns at
once), unpivoted into a long report; only report rows leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import rate_pct, round_half_up


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows per table at the raw and clean stage (keys are raw table names)."""
    frames = []
    for name, df in raw.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.lit("raw").alias("stage"), "rows"))
    for name, df in clean.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.lit("clean").alias("stage"), "rows"))
    return _union(frames)


def retention_report(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows removed by cleaning and the share of raw rows kept, per table."""
    frames = []
    for name in raw:
        clean_rows = clean[name].agg(F.count(F.lit(1))).scalar()
        r = raw[name].agg(F.count(F.lit(1)).alias("raw_rows")).select("raw_rows", clean_rows.alias("clean_rows"))
        frames.append(r.select(
            F.lit(name).alias("table_name"), "raw_rows", "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
            round_half_up(rate_pct(F.col("clean_rows"), F.col("raw_rows")), 2).alias("retained_pct")))
    return _union(frames)


def _null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: total rows and the NULL count of each column."""
    return df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: position, stored type, NULL count; with the table's shape."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = _null_counts(df, cols)
        long = counts.unpivot(["__rows"], cols, "column_name", "null_count")
        meta = df.sparkSession.createDataFrame(
            [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
            "column_name string, position int, data_type string")
        frames.append(long.join(F.broadcast(meta), "column_name").select(
            F.lit(name).alias("table_name"), "column_name", "position", "data_type", "null_count",
            F.col("__rows").alias("row_count"), F.lit(len(cols)).alias("column_count")))
    return _union(frames)


def null_audit(tables: dict[str, DataFrame], cols: dict[str, list[str]] | None = None) -> DataFrame:
    """NULL count per chosen column, one pass per table."""
    frames = []
    for name, df in tables.items():
        chosen = (cols or {}).get(name, df.columns)
        long = _null_counts(df, chosen).drop("__rows").unpivot([], chosen, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return _union(frames)


def blank_audit(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: NULL-or-blank count and NULL-only count."""
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.nullif(F.trim(F.col(c)), F.lit("")).isNull()).alias(f"m__{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(f"m__{c}").alias("missing"),
                                           F.col(f"n__{c}").alias("null_only")) for c in cols]))
    return row.select(stacked.alias("s")).select("s.*")


def null_density(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, cells, NULL cells and their percentage per table."""
    frames = []
    for name, df in tables.items():
        n = len(df.columns)
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
        row = df.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells"))
        frames.append(row.select(
            F.lit(name).alias("table_name"), "rows", (F.col("rows") * n).alias("cells"),
            F.col("null_cells").cast("bigint").alias("null_cells"),
            round_half_up(rate_pct(F.col("null_cells"), F.col("rows") * n), 1).alias("null_pct")))
    return _union(frames)


def duplicate_keys(df: DataFrame, keys: list, min_count: int = 2) -> DataFrame:
    """Keys (single or composite) occurring at least ``min_count`` times, with counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") >= min_count)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Case-insensitive domain of each column, NULL included, with frequencies."""
    long = df.select(*cols).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", F.lower("value").alias("folded")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("spelling"),
        F.count_distinct("value").alias("spellings"))


def distinct_combinations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols`` with their row counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(col).alias(col))


def range_audit(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Minimum, maximum and present count of each measure, one pass per table."""
    frames = []
    for name, (df, cols) in tables.items():
        aggs = []
        for c in cols:
            aggs += [F.min(c).cast("double").alias(f"lo__{c}"), F.max(c).cast("double").alias(f"hi__{c}"),
                     F.count(c).alias(f"nn__{c}")]
        row = df.agg(*aggs)
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(f"lo__{c}").alias("min_value"),
                                               F.col(f"hi__{c}").alias("max_value"),
                                               F.col(f"nn__{c}").alias("non_null")) for c in cols]))
        frames.append(row.select(stacked.alias("s")).select(F.lit(name).alias("table_name"), "s.*"))
    return _union(frames)


def negative_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is below 0 (NULL is not negative)."""
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])
    return df.agg(F.count_if(cond).alias("negative_rows"))


def ghost_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with all of ``cols`` NULL, and rows with at least one NULL."""
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count_if(all_null).alias("ghost_rows"), F.count_if(any_null).alias("any_missing"))


def rule_violations(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """Per rule ``name -> (violation predicate, checked predicate)``: counts."""
    aggs = []
    for name, (bad, checked) in rules.items():
        aggs += [F.count_if(bad & checked).alias(f"v__{name}"), F.count_if(checked).alias(f"c__{name}")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"v__{n}").alias("violations"),
                                           F.col(f"c__{n}").alias("checked")) for n in rules]))
    return row.select(stacked.alias("s")).select("s.*")


def date_coverage(tables: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """Earliest and latest date and number of distinct months per table."""
    frames = []
    for name, (df, col) in tables.items():
        d = F.col(col) if isinstance(col, str) else col
        frames.append(df.select(d.alias("__d")).agg(
            F.min("__d").alias("first_date"), F.max("__d").alias("last_date"),
            F.count_distinct(F.date_format("__d", "yyyy-MM")).alias("months"))
            .select(F.lit(name).alias("table_name"), "first_date", "last_date", "months"))
    return _union(frames)


def value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: values that are not NULL, different ones, and their sum or total length.

    Two loads of the same rows have the same profile, whatever the order of
    rows and columns. Values are counted once per different value, in one
    shuffle for all columns of a table.
    """
    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
            (F.char_length(c) if kind == "string" else F.col(c)).cast("double").alias("size")) for c, kind in df.dtypes])
        counted = df.select(F.explode(cells).alias("c")).groupBy("c.column_name", "c.value").agg(
            F.count("*").alias("n"), F.first("c.size").alias("size"))
        there = F.col("value").isNotNull()
        return counted.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).alias("filled"), F.count_if(there).alias("distinct_values"),
            F.coalesce(F.sum(F.col("n") * F.col("size")), F.lit(0.0)).alias("total")).select(
            F.lit(name).alias("table_name"), "column_name", "filled", "distinct_values", "total")

    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])
