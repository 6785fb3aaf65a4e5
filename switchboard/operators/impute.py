"""Reproducible fills for missing or invalid values.

Fill values come from :func:`~switchboard.functions.keyed_uniform`, a draw
keyed on the row, so a rerun, a retried task or a different partitioning
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.functions import band_draw, discrete_draw, keyed_uniform, round_half_up


def band_index(team: Column, groups=rules.BAND_GROUPS) -> Column:
    """0-based band group: first of ``groups`` found in the text, case ignored."""
    up = F.upper(F.trim(team))
    out = None
    for i, g in enumerate(groups):
        cond = up.contains(g.upper())
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return F.coalesce(out.otherwise(F.lit(len(groups))), F.lit(len(groups)))


def _pick(values, band: Column) -> Column:
    """The ``band``-th (0-based) of a list of literals."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), band + 1)


def group_band_value(u: Column, band: Column, bands: list[tuple[float, float]],
                     places: int = 2) -> Column:
    """Draw from the band of ``band`` (an index into ``bands``).

    The bounds are looked up by index, so the draw appears once in the
    expression rather than once per band.
    """
    lo = _pick([float(lo) for lo, _ in bands], band)
    width = _pick([float(hi - lo) for lo, hi in bands], band)
    return round_half_up(lo + u * width, places)


def group_grid_value(u: Column, band: Column, grids: list[tuple[float, int, float]]) -> Column:
    """Draw from the discrete grid of ``band``."""
    lo = _pick([lo for lo, _, _ in grids], band)
    n = _pick([n for _, n, _ in grids], band)
    step = _pick([step for _, _, step in grids], band)
    return lo + F.floor(u * n) * step


def impute_group_band(c: Column, invalid: Column, band: Column, bands, seed: int, name: str,
                      keys: list[Column], places: int = 2) -> Column:
    """``c`` where valid, else a draw from the band with index ``band`` (see :func:`band_index`)."""
    u = keyed_uniform(seed, name, *keys)
    return F.when(invalid, group_band_value(u, band, bands, places)).otherwise(c)


def impute_band(c: Column, invalid: Column, lo: float, hi: float, seed: int, name: str,
                keys: list[Column], places: int = 2) -> Column:
    """``c`` where valid, else a draw from one band for all rows."""
    return F.when(invalid, band_draw(keyed_uniform(seed, name, *keys), lo, hi, places)).otherwise(c)


def impute_discrete(c: Column, invalid: Column, grid, seed: int, name: str, keys: list[Column],
                    band: Column | None = None) -> Column:
    """``c`` where valid, else a grid value; ``grid`` is one grid, or one per band index."""
    u = keyed_uniform(seed, name, *keys)
    if band is None:
        lo, n, step = grid
        v = discrete_draw(u, lo, n, step)
    else:
        v = group_grid_value(u, band, grid)
    return F.when(invalid, v).otherwise(c)


def impute_date(c: Column, start: str, days: int, seed: int, name: str, keys: list[Column]) -> Column:
    """``c``, or for NULL a day in ``[start, start + days)`` chosen by the row key."""
    offset = F.floor(keyed_uniform(seed, name, *keys) * days).cast("int")
    return F.coalesce(c, F.date_add(F.lit(start).cast("date"), offset))


def impute_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns with constants."""
    return df.fillna(values)


def impute_median(df: DataFrame, cols: list[str], as_double: bool = True) -> DataFrame:
    """Fill NULLs with each column's exact median (mean of the two middle values).

    The medians come from one aggregate, used as scalar subqueries (Spark
    computes the aggregate once); exact ``percentile`` keeps a count per
    distinct value, so its state grows with the number of distinct values,
    not with the rows.
    """
    if not cols:
        return df
    meds = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"__med_{c}") for c in cols])
    out = df
    for c in cols:
        v = F.col(c).cast("double") if as_double else F.col(c)
        out = out.withColumn(c, F.coalesce(v, meds.select(f"__med_{c}").scalar()))
    return out
