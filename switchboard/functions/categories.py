"""Synonym maps from free text onto a fixed label set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_category(c, synonyms: dict[str, list[str]], default: str) -> Column:
    """Trimmed, case-insensitive synonym map with a catch-all label.

    ``synonyms`` maps each label to its lower-case spellings; NULL and every
    other value get ``default``.
    """
    key = F.lower(F.trim(_col(c)))
    out = None
    for label, words in synonyms.items():
        cond = key.isin(*words)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def normalize_flag(c, yes: list[str], no: list[str] | None = None, default: str = "No") -> Column:
    """Free text to ``'Yes'``/``'No'``; NULL and unknown text get ``default``."""
    mapping = {"Yes": yes}
    if no:
        mapping["No"] = no
    return map_category(c, mapping, default)
