"""Numeric column expressions: missing-value handling, ratios, display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_zero(c) -> Column:
    """NULL and NaN become 0.0."""
    return F.coalesce(F.nanvl(_col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


# Amounts are summed as decimals so that a sum does not depend on the order of
# its terms; this matters when the sum is then rounded or truncated.
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_sum(c) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def pct_variance(new, old, base) -> Column:
    """``(new - old) / base * 100`` rounded half to even; 0 when base is 0."""
    new, old, base = _col(new), _col(old), _col(base)
    return (F.when(base != 0, F.bround((new - old) / base * 100, 0))
            .otherwise(F.lit(0.0)))


def capped_ratio(num, den, cap: float = 300.0) -> Column:
    """``num / den * 100`` capped at ``cap``.

    With a zero denominator a positive numerator gives ``cap`` and anything
    else NULL.
    """
    num, den = _col(num), _col(den)
    ratio = num / den * 100
    return (F.when(den == 0, F.when(num > 0, F.lit(cap)))
            .when(ratio > cap, F.lit(cap))
            .otherwise(ratio))


def row_share(part, total) -> Column:
    """``part`` as a rounded percentage of ``total``; 0 when total is 0."""
    part, total = _col(part), _col(total)
    return (F.when(total != 0, F.bround(part.cast("double") / total * 100, 0))
            .otherwise(F.lit(0.0))).cast("int")


def format_amount(c) -> Column:
    """Rounded half to even, thousands separated by one space, '-' kept."""
    return F.translate(F.format_number(F.bround(_col(c), 0), 0), ",", " ")


def abbreviate_amount(c) -> Column:
    """Billion / million / thousand label, chosen on the unrounded value.

    Negative values are never abbreviated.
    """
    v = _col(c)

    def scaled(div: float, suffix: str) -> Column:
        return F.concat(F.bround(v / div, 0).cast("long").cast("string"), F.lit(suffix))

    return (F.when(v >= 1e9, scaled(1e9, " bn"))
            .when(v >= 1e6, scaled(1e6, " mln"))
            .when(v >= 1e3, scaled(1e3, " thousand"))
            .otherwise(F.bround(v, 0).cast("long").cast("string")))
