"""Row filters and column-wise conversions shared by the cleaners and exploration.

Each is a narrow transformation (no shuffle) built from Spark built-ins, so it
fuses into the surrounding whole-stage code and its filters reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (blank text counts as present)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def exclude_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; rows with NULL there are dropped too."""
    return df.where(~F.col(col).isin(*values))


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip leading and trailing spaces of text columns; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def replace_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Replace exact values of ``col`` by ``mapping``; other values are unchanged."""
    return df.replace(mapping, subset=[col])


def cast_measures(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast measures to their declared types without failing.

    Integral targets (ids, counts) are rounded half up first; decimals keep
    their scale by rounding.  A value that does not fit gives NULL.
    """
    def cast(c: str, t: T.DataType):
        v = F.col(c)
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType)):
            v = F.round(v)
        return v.try_cast(t)
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def coerce_types(df: DataFrame, types: dict[str, T.DataType], date_format: str | None = None) -> DataFrame:
    """Lenient conversion of text or numbers to ``types``; a bad value becomes NULL.

    Dates are read with ``date_format`` when given (else ISO ``yyyy-MM-dd``),
    numbers with ``try_cast``.
    """
    def coerce(c: str, t: T.DataType):
        v = F.col(c)
        if isinstance(t, T.DateType):
            if isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType)):
                return v.cast(t)
            return F.try_to_date(v.cast("string"), date_format or "yyyy-MM-dd")
        return v.try_cast(t)
    return df.withColumns({c: coerce(c, t) for c, t in types.items()})


def melt_measures(df: DataFrame, cols: list[str], ids: list[str] | None = None,
                  name: str = "type", value: str = "value") -> DataFrame:
    """Drop rows missing any of ``cols``, then reshape wide to long (``name``, ``value``).

    The measures are cast to double so they share one value column.
    """
    ids = list(ids or [])
    complete = require_columns(df, cols)
    wide = complete.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(ids, cols, name, value)
