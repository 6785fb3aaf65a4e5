"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ["interaction", "survey_report", "performance", "schedule_adherence"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, places: int = 6, show: int = 5) -> str | None:
    """``None`` when both row multisets agree, else a short description."""
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    if a == b:
        return None
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows differ; spark only: {only_a}; duckdb only: {only_b}"
