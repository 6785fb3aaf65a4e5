"""Column-level building blocks: text, dates, categories, numbers, keyed draws.

Every function here maps Columns to a Column built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from switchboard.functions.text import (
    blank_to_null, default_blank, first_upper, merge_name, sentence_case,
    title_case, trimmed,
)
from switchboard.functions.dates import normalize_time, parse_dates, parse_months
from switchboard.functions.categories import map_category, normalize_flag
from switchboard.functions.numeric import (
    band_draw, cap_values, discrete_draw, exact_mean, keyed_uniform, null_invalid,
    rate_pct, round_half_up, to_decimal,
)
