"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Strip leading and trailing spaces; NULL stays NULL."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def default_blank(c, default: str, lower: bool = False) -> Column:
    """Trim (and optionally lower-case); NULL or blank becomes ``default``."""
    t = F.trim(_col(c))
    if lower:
        t = F.lower(t)
    return F.coalesce(F.nullif(t, F.lit("")), F.lit(default))


def first_upper(c) -> Column:
    """Upper-case the first character of the whole string, lower-case the rest.

    This is sentence case, not ``initcap``: ``'TEAM ALPHA'`` becomes
    ``'Team alpha'``.  The input is used as given (trim it first).
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def sentence_case(c, default: str | None = None) -> Column:
    """Trim, then first character upper and the rest lower; blank -> default."""
    out = F.nullif(first_upper(F.trim(_col(c))), F.lit(""))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def title_case(c) -> Column:
    """Capitalise every maximal run of letters; other characters are kept.

    ``'o'dr-hale'`` becomes ``'O'Dr-Hale'`` and ``'TEAM  gamma 7'`` becomes
    ``'Team  Gamma 7'``.  Leading and trailing spaces are removed.  The text is
    cut into alternating letter and non-letter runs, each run gets
    :func:`first_upper`, and the runs are joined again.
    """
    runs = F.regexp_extract_all(F.trim(_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, first_upper), ""))


def merge_name(first, last, fallbacks: tuple[str, str, str]) -> Column:
    """Join two name parts, each sentence-cased, with placeholders for gaps.

    ``fallbacks`` is (first placeholder, last placeholder, full placeholder
    when both parts are missing).  A part is missing when NULL or blank.
    """
    f_default, l_default, both_default = fallbacks
    f = blank_to_null(first)
    lst = blank_to_null(last)
    f_cap, l_cap = first_upper(f), first_upper(lst)
    return (
        F.when(f.isNull() & lst.isNull(), F.lit(both_default))
        .when(f.isNull(), F.concat(F.lit(f_default + " "), l_cap))
        .when(lst.isNull(), F.concat(f_cap, F.lit(" " + l_default)))
        .otherwise(F.concat(f_cap, F.lit(" "), l_cap))
    )
