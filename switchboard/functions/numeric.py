"""Numeric expressions: rounding, validity, caps, exact means, keyed draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int = 2) -> Column:
    """``x`` to ``places`` places as a double, ties going up.

    The scaled value is first read as a decimal of 10 places, so that a tie such
    as 75.445 or 3.625, which a double holds slightly too low, still goes up.
    Values beyond the range of that decimal have no such places and stay as they are.
    """
    scale = 10 ** places
    scaled = _col(c).cast("double") * scale
    exact = F.floor(scaled.try_cast(T.DecimalType(28, 10)) + F.lit("0.5").cast(T.DecimalType(2, 1))).cast("double")
    return F.coalesce(exact, scaled) / scale


def to_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Lenient cast to a decimal; values that do not fit give NULL."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def null_invalid(c, lo: float | None = 0, sentinels=()) -> Column:
    """NULL for values below ``lo`` or equal to a sentinel; the row stays."""
    c = _col(c)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    for s in sentinels:
        bad = bad | (c == s)
    return F.when(~bad, c)


def cap_values(c, hi: float = 100) -> Column:
    """Cap at ``hi``; NULL stays NULL (``least`` would not keep it)."""
    c = _col(c)
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def exact_mean(c, scale: int = 2) -> Column:
    """Mean of a column, NULLs skipped, from an exact decimal sum.

    The sum runs in decimal arithmetic so it does not depend on the order in
    which partitions are combined; only the final division is floating point.
    """
    s = F.sum(_col(c).cast(T.DecimalType(28, scale)))
    return F.try_divide(s.cast("double"), F.count(_col(c)))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double; NULL for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator) * 100


def keyed_uniform(seed: int, name: str, *keys) -> Column:
    """A reproducible draw in [0, 1) from a hash of seed, column name and row key.

    Unlike ``rand(seed)``, the value depends only on the row's own key, so it
    is the same under any partitioning or retry.  NULL key parts hash as a
    marker.  The draw is the first 32 bits of the MD5 digest over 2^32.
    """
    parts = [F.lit(str(seed)), F.lit(name)]
    parts += [F.coalesce(_col(k).cast("string"), F.lit("\\N")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def band_draw(u: Column, lo: float, hi: float, places: int = 2) -> Column:
    """A value in [lo, hi], uniform by ``u``, rounded half up."""
    return round_half_up(F.lit(float(lo)) + u * F.lit(float(hi - lo)), places)


def discrete_draw(u: Column, lo: float, n: int, step: float = 1) -> Column:
    """One of ``lo, lo + step, ..., lo + (n - 1) * step`` chosen by ``u``."""
    return F.lit(lo) + F.floor(u * n) * F.lit(step)
