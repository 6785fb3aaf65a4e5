"""Date, month and time-of-day text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _chain(c: Column, formats) -> Column:
    out = None
    for guard, fmt in formats:
        parsed = F.try_to_date(c, fmt)
        out = F.when(c.rlike(guard), parsed) if out is None else out.when(c.rlike(guard), parsed)
    return out


def parse_dates(c, formats=rules.DATE_FORMATS) -> Column:
    """Mixed-format date text to a date; anything unrecognised gives NULL.

    Each form is guarded by a whole-string pattern on the untrimmed text, so
    padded text, ``yyyy/MM/dd`` and one-digit months with slashes are NULL, as
    are impossible calendar dates.
    """
    return _chain(_col(c), formats)


def parse_months(c, formats=rules.MONTH_FORMATS) -> Column:
    """Mixed month text (``MM-yyyy``, ``yyyy-MM``, ``MMM yyyy``) to ``yyyy-MM``."""
    return F.date_format(_chain(_col(c), formats), "yyyy-MM")


def normalize_time(c) -> Column:
    """Time-of-day text to ``HH:mm:ss`` by dropping a ``'<n> days '`` prefix."""
    return F.trim(F.substring_index(F.trim(_col(c)), "days ", -1))
