"""Text column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*cols, sep: str = "") -> Column:
    """Concatenate with ``sep``; any NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


# Placeholder spellings of a missing value found in exported text columns.
MISSING_TOKENS = ("", "-", ";", "None", "nan", "NaT", "Unknown")


def null_sentinels(c, tokens=MISSING_TOKENS) -> Column:
    """NULL where the value is one of the placeholder ``tokens``."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def first_token(c, delim: str = ";") -> Column:
    """Text before the first ``delim``, or the whole value when it has none."""
    return F.substring_index(_col(c), delim, 1)


def path_segment(c, n: int, sep: str = "/") -> Column:
    """The n-th (1-based) ``sep``-separated part; ``''`` when absent or NULL."""
    return F.split_part(F.coalesce(_col(c), F.lit("")), F.lit(sep), F.lit(n))


def path_tail(c, start: int, length: int, sep: str = "/", joiner: str = "//") -> Column:
    """Parts ``start .. start+length-1`` re-joined with ``joiner``; ``''`` when absent."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), _regex_literal(sep))
    return F.array_join(F.slice(parts, start, length), joiner)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def category_by_keywords(c, groups: Sequence[tuple[str, Sequence[str]]],
                         default: str = "") -> Column:
    """First group whose keyword occurs in ``lower(c)``; ``default`` otherwise.

    ``groups`` is an ordered list of ``(label, keywords)``; keywords are matched
    as plain substrings of the lower-cased value.
    """
    value = F.lower(_col(c))
    expr = None
    for label, words in groups:
        cond = None
        for word in words:
            test = value.contains(word.strip().lower())
            cond = test if cond is None else (cond | test)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def wrap_words(c, per_line: int = 2) -> Column:
    """Split on white space and put ``per_line`` words on each line."""
    words = F.filter(F.split(F.trim(F.coalesce(_col(c), F.lit(""))), r"\s+"),
                     lambda w: F.length(w) > 0)
    n_lines = F.ceil(F.size(words) / F.lit(per_line)).cast("int")
    lines = F.transform(
        F.sequence(F.lit(0), F.greatest(n_lines - 1, F.lit(0))),
        lambda i: F.array_join(F.slice(words, i * per_line + 1, per_line), " "),
    )
    return F.when(F.size(words) == 0, F.lit("")).otherwise(F.array_join(lines, "\n"))
