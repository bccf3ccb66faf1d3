"""Spreadsheet layouts applied to decoded sheet rows.

Input is a row table ``(file, sheet, row_no, cells array<string>)`` with one
row per sheet row (1-based ``row_no``, 0-based cell positions).  A layout says
which row holds the header, which banner cell holds the report stamp, and
which columns to take - by position, or by header name and occurrence (the
n-th column carrying that header).  Everything is DataFrame work: one small
aggregate reads the header and stamp rows and finds the positions, and its one
row per sheet is joined to that sheet's data rows.  Several layouts share one
pass over the rows.

A file is quarantined (gives no rows) when its header row fails the layout's
check; the quarantine list names the file and the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT = "text"
NUMBER = "number"

# Header checks: the header row must carry every selected header name, or it
# must exist and have at least one non-empty cell.
CHECK_HEADERS = "headers"
CHECK_NON_EMPTY = "non_empty"

_NUMBER_PATTERN = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"


@dataclass(frozen=True)
class Column:
    name: str
    position: int | None = None
    header: str | None = None
    occurrence: int = 1
    kind: str = TEXT


@dataclass(frozen=True)
class Layout:
    name: str
    prefix: str
    header_row: int
    columns: tuple[Column, ...]
    stamp: tuple[int, int] | None = None
    check: str = CHECK_HEADERS

    @property
    def output_columns(self) -> list[str]:
        cols = ["file", "row_no", *[c.name for c in self.columns]]
        return cols + (["report_stamp"] if self.stamp else [])


def header_key(name: str, occurrence: int) -> str:
    return f"{name}#{occurrence}"


def parse_number(cell: F.Column) -> F.Column:
    """A plain decimal number; placeholders and any other text give NULL."""
    return F.when(cell.rlike(_NUMBER_PATTERN), F.trim(cell).try_cast("double"))


def header_position(header: F.Column, name: str, occurrence: int) -> F.Column:
    """0-based position of the n-th header cell with this text, or NULL."""
    places = F.filter(F.sequence(F.lit(0), F.size(header) - 1), lambda i: F.get(header, i) == name)
    return F.when(F.size(header) > 0, F.get(places, F.lit(occurrence - 1)))


def _by_layout(layouts: Sequence[Layout], value: Callable[[Layout], F.Column]) -> F.Column:
    """For each row what ``value`` gives for the row's layout."""
    return F.coalesce(*[F.when(F.col("layout") == layout.name, value(layout)) for layout in layouts])


def _positions(layout: Layout) -> F.Column:
    """0-based cell position of each selected column; NULL where the header lacks it."""
    return F.array(*[F.lit(c.position) if c.header is None else header_position(F.col("header"), c.header, c.occurrence)
                     for c in layout.columns])


def _fault(layout: Layout) -> F.Column:
    """Why the header row is not accepted, or NULL."""
    if layout.check == CHECK_HEADERS:
        missing = F.concat_ws(", ", *[F.when(F.get("positions", F.lit(i)).isNull(), header_key(c.header, c.occurrence))
                                      for i, c in enumerate(layout.columns) if c.header is not None])
        fault = F.when(missing != "", F.concat(F.lit("missing headers: "), missing))
    else:
        fault = F.when(~F.exists("header", lambda c: F.coalesce(c != "", F.lit(False))),
                       f"header row {layout.header_row} is empty")
    return F.when(F.col("header").isNull(), f"no header row {layout.header_row}").otherwise(fault)


def with_layout(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """The rows of files that lie in a layout's folder, with its name in ``layout``."""
    name = F.coalesce(*[F.when(F.col("file").startswith(layout.prefix), layout.name) for layout in layouts])
    return rows.withColumn("layout", name).where(F.col("layout").isNotNull())


def sheet_heads(sheet_rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """One row per sheet: layout, file, sheet, positions of its columns, report_stamp and ``reason`` if it is refused."""
    rows, at = with_layout(sheet_rows, layouts), F.col("row_no")
    stamps = {layout.name: layout.stamp or (layout.header_row, 0) for layout in layouts}
    is_header = at == _by_layout(layouts, lambda layout: F.lit(layout.header_row))
    is_stamp = at == _by_layout(layouts, lambda layout: F.lit(stamps[layout.name][0]))
    stamp = F.get(F.col("cells"), _by_layout(layouts, lambda layout: F.lit(stamps[layout.name][1])))
    read = sorted({layout.header_row for layout in layouts} | {row for row, _ in stamps.values()})
    found = (rows.where(at.isin(read)).where(is_header | is_stamp).groupBy("layout", "file", "sheet")
             .agg(F.max(F.when(is_header, F.col("cells"))).alias("header"),
                  F.max(F.when(is_stamp, stamp)).alias("report_stamp")))
    heads = rows.select("layout", "file", "sheet").distinct().join(found, ["layout", "file", "sheet"], "left")
    return (heads.withColumn("positions", _by_layout(layouts, _positions))
            .withColumn("reason", _by_layout(layouts, _fault)).drop("header"))


def routed_rows(sheet_rows: DataFrame, heads: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Data rows of all accepted sheets in one pass: layout, file, row_no, report_stamp and the selected ``values``."""
    # One row per accepted sheet: the join is many-to-one, and adaptive execution
    # broadcasts it once its measured size is small.
    accepted = heads.where(F.col("reason").isNull()).drop("reason")
    below = F.col("row_no") > _by_layout(layouts, lambda layout: F.lit(layout.header_row))
    return (with_layout(sheet_rows, layouts).where(below).join(accepted, ["layout", "file", "sheet"])
            .select("layout", "file", F.col("row_no").cast("int"), "report_stamp",
                    F.transform("positions", lambda p: F.get(F.col("cells"), p)).alias("values")))


def typed_rows(routed: DataFrame, layout: Layout) -> DataFrame:
    """The table of one layout."""
    values = [F.get("values", F.lit(i)) for i in range(len(layout.columns))]
    return (routed.where(F.col("layout") == layout.name)
            .select("file", "row_no", *[(parse_number(v) if c.kind == NUMBER else v).alias(c.name)
                                        for v, c in zip(values, layout.columns)],
                    *(["report_stamp"] if layout.stamp else [])))


def refused_files(heads: DataFrame) -> DataFrame:
    """The quarantine list: layout, file and reason."""
    return heads.where(F.col("reason").isNotNull()).select("layout", "file", "reason")


def named_columns(sheet_rows: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows below each sheet's first row, with a text column for each of its headers that is in ``names``.

    Columns may stand in any order; one that a sheet lacks is NULL there.  The second
    result lists those as (file, sheet, name).
    """
    first = F.min(F.struct("row_no", "cells")).alias("first")
    heads = sheet_rows.groupBy("file", "sheet").agg(first).select(
        "file", "sheet", F.col("first.row_no").alias("header_row"),
        F.array(*[header_position(F.col("first.cells"), name, 1) for name in names]).alias("positions"))
    missing = heads.select("file", "sheet", F.posexplode("positions").alias("i", "position")).where("position is null")
    missing = missing.select("file", "sheet", F.get(F.lit(list(names)), F.col("i")).alias("name"))
    rows = sheet_rows.join(heads, ["file", "sheet"]).where("row_no > header_row")
    return rows.select("file", "sheet", "row_no", *[
        F.get("cells", F.get("positions", F.lit(i))).alias(name) for i, name in enumerate(names)]), missing


def apply_layout(sheet_rows: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the layout's sheets and the list of quarantined files."""
    heads = sheet_heads(sheet_rows, [layout])
    return typed_rows(routed_rows(sheet_rows, heads, [layout]), layout), refused_files(heads)
