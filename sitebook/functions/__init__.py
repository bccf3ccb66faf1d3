"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from sitebook.functions.dates import (
    format_hhmm,
    month_number,
    parse_clock_seconds,
    parse_date_any,
    seconds_between,
    time_of_day_seconds,
)
from sitebook.functions.numbers import (
    abbreviate_amount,
    capped_ratio,
    exact_sum,
    format_amount,
    nan_to_zero,
    pct_variance,
    row_share,
)
from sitebook.functions.text import (
    category_by_keywords,
    concat_strict,
    first_token,
    null_sentinels,
    path_segment,
    path_tail,
    wrap_words,
)

__all__ = [
    "abbreviate_amount", "capped_ratio", "category_by_keywords", "concat_strict", "exact_sum",
    "first_token", "format_amount", "format_hhmm", "month_number", "nan_to_zero", "null_sentinels",
    "parse_clock_seconds", "parse_date_any", "path_segment", "path_tail",
    "pct_variance", "row_share", "seconds_between", "time_of_day_seconds", "wrap_words",
]
