"""Checks on orders and receipts: what is missing on either side, what was dear, what cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebook.functions import nan_to_zero
from sitebook.sources.tables import read_table, read_tables

DAYS_BEFORE = 365

LINE_TABLES = ("estimate_lines", "order_lines", "receipt_lines")
LINE_COLUMNS = ("contractor", "site", "object", "division", "plan_type", "item_group", "unit", "month_name",
                "doc_date", "qty", "cost")
PLACEHOLDERS = ("", "-", ";", "None", "Unknown")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")


def document_reconciliation(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders and receipts of each document side by side, also of documents that only one side knows.

    Both sides are summed per document and item first, so the full outer join
    meets each pair once and a busy document is spread over its items.  A NULL
    item matches nothing.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("document", "item").agg(F.count("*").alias(f"{name}_rows"),
                                                    F.sum(nan_to_zero("cost")).alias(f"{name}_cost"))

    both = side(orders, "order").join(side(receipts, "receipt"), ["document", "item"], "full")

    def total(column: str, where: F.Column = F.lit(True)) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    return both.groupBy("document").agg(
        total("order_rows").alias("order_rows"), total("receipt_rows").alias("receipt_rows"),
        total("order_cost").cast("double").alias("ordered_cost"),
        total("receipt_cost").cast("double").alias("received_cost"),
        total("order_cost", F.isnull("receipt_rows")).cast("double").alias("undelivered_cost"),
        total("receipt_cost", F.isnull("order_rows")).cast("double").alias("unordered_cost"))


def order_price_check(orders: DataFrame, receipts: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """Every order line with the average price paid for its item and unit in the ``days`` before it.

    Purchases are summed per item, unit and day; a window over these days, at
    most one row each, then gives every order day its purchases.  No line is
    paired with single receipts.  Lines without earlier purchases stay.
    """
    key = ["item", "unit"]
    qty, cost = (F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c)) for c in ("qty", "cost"))
    known = F.col("item").isNotNull() & F.col("unit").isNotNull() & F.col("doc_date").isNotNull()
    bought = (receipts.where(known & qty.isNotNull() & cost.isNotNull()).groupBy(*key, "doc_date")
              .agg(F.count("*").alias("n"), F.sum("cost").alias("paid"), F.sum("qty").alias("amount")))
    wanted = orders.where(known).select(*key, "doc_date").distinct()
    before = (Window.partitionBy(*key).orderBy(F.datediff("doc_date", F.lit("1970-01-01").cast("date")))
              .rangeBetween(-days, -1))
    history = (wanted.join(bought, [*key, "doc_date"], "full").select(
        *key, "doc_date", F.sum("n").over(before).alias("purchases"),
        (F.sum("paid").over(before) / F.sum("amount").over(before)).alias("paid_price"))
        .where("purchases is not null"))
    lines = orders.select("document", "item", "unit", "doc_date", "qty", "cost", (cost / qty).alias("unit_price"))
    return lines.join(history, [*key, "doc_date"], "left").select(
        "document", "item", "unit", "doc_date", "qty", "cost", "unit_price",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), "paid_price",
        (F.col("unit_price") / F.col("paid_price")).alias("price_ratio"))


def is_missing(column: str) -> F.Column:
    """Is the value of a line column absent, a placeholder or, for the month, no month name?"""
    c = F.col(column)
    if column == "doc_date":
        return c.isNull()
    if column in ("qty", "cost"):
        return c.isNull() | F.isnan(c)
    if column == "month_name":
        return ~F.coalesce(c.isin(list(MONTHS)), F.lit(False))
    return F.coalesce(F.trim(c).isin(list(PLACEHOLDERS)), F.lit(True))


def source_gaps(lines: DataFrame) -> DataFrame:
    """(column_name, row_count, missing, missing_cost) of each line column, from one pass over the lines."""
    gaps = {c: F.struct(F.count_if(is_missing(c)).alias("missing"), F.coalesce(
        F.sum(F.when(is_missing(c), nan_to_zero("cost"))), F.lit(0.0)).alias("missing_cost")) for c in LINE_COLUMNS}
    totals = lines.agg(F.count("*").alias("row_count"), *[g.alias(c) for c, g in gaps.items()])
    return totals.select("row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).missing.alias("missing"),
                 F.col(c).missing_cost.alias("missing_cost")) for c in LINE_COLUMNS])))


def procurement_source_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per source and column beside those of the previous load (tables named ``..._before``)."""
    out = None
    for name in LINE_TABLES:
        before = source_gaps(tables[f"{name}_before"]).select(
            "column_name", F.col("row_count").alias("previous_row_count"), F.col("missing").alias("previous_missing"))
        rows = source_gaps(tables[name]).join(before, "column_name").select(
            F.lit(name).alias("source"), "column_name", "row_count", "missing", "missing_cost", "previous_row_count",
            "previous_missing")
        out = rows if out is None else out.union(rows)
    return out


def document_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return document_reconciliation(*(read_table(spark, source_dir, t) for t in ("order_lines", "receipt_lines")))


def order_price_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_price_check(*(read_table(spark, source_dir, t) for t in ("order_lines", "receipt_lines")))


def procurement_source_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return procurement_source_gaps(read_tables(spark, source_dir, *LINE_TABLES, *[f"{t}_before" for t in LINE_TABLES]))
