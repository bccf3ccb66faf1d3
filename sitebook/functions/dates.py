"""Date, time and duration column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; position + 1 is the month number.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(c) -> Column:
    """1-12 for an exact English month name, NULL for anything else."""
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (timestamps)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def time_of_day_seconds(c) -> Column:
    """Seconds since midnight of a timestamp."""
    ts = _col(c)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def format_hhmm(seconds, wrap_days: bool = True) -> Column:
    """``HH:MM`` of a duration in seconds, floored to the minute.

    With ``wrap_days`` the hours are taken modulo 24 (a negative duration
    wraps around, so minus one hour shows as ``23:00``).
    """
    s = F.pmod(_col(seconds), F.lit(86400)) if wrap_days else _col(seconds)
    hours = F.floor(s / 3600)
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60)
    return F.format_string("%02d:%02d", hours.cast("int"), minutes.cast("int"))


def parse_clock_seconds(c) -> Column:
    """Seconds of an ``HH:MM:SS`` text; NULL when it cannot be read."""
    text = F.trim(_col(c))
    ok = text.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    h = F.split_part(text, F.lit(":"), F.lit(1)).try_cast("int")
    m = F.split_part(text, F.lit(":"), F.lit(2)).try_cast("int")
    s = F.split_part(text, F.lit(":"), F.lit(3)).try_cast("int")
    valid = ok & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, (h * 3600 + m * 60 + s).cast("long"))


def parse_date_any(c, formats: Sequence[str] = ("yyyy-MM-dd", "dd.MM.yyyy",
                                                "yyyy-MM-dd '00:00:00'")) -> Column:
    """First format that parses the whole text; NULL when none does."""
    text = F.trim(_col(c))
    tries = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.to_date(F.coalesce(*tries))
