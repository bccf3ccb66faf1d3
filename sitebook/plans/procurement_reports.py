"""Reports over one year of the procurement mart.

``report_base`` joins the mart rows of one year to the cost-centre mapping and
splits receipts into in-plan (``prior_flag = 'no'``) and off-plan (``'yes'``)
measures.  Every report takes optional extra grouping keys ``by``; the
per-audience reports are the same functions with ``by=["audience"]`` over
the base rows each audience may see, so filter-then-report and
report-by-audience agree by construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebook.functions import (abbreviate_amount, capped_ratio, exact_sum, format_amount,
                                pct_variance)
from sitebook.functions.numbers import EXACT_SUM_TYPE
from sitebook.plans.procurement import mart_table
from sitebook.sources.store import default_store
from sitebook.sources.tables import read_table

REPORT_YEAR = 2025
TOP_K = 10

COST_MEASURES = ["est_cost", "ord_cost", "rcv_cost_in_plan", "rcv_cost_off_plan"]


def mapping_key(label) -> F.Column:
    """Third and fourth ``_`` parts of a cost-centre label, joined; NULL if fewer parts."""
    c = F.col(label) if isinstance(label, str) else label
    parts = F.split(c, "_")
    return F.when(F.size(parts) >= 4, F.concat(F.get(parts, 2), F.get(parts, 3)))


def report_base(mart: DataFrame, cost_centres: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Mart rows of ``year`` with the mapping and in-plan / off-plan receipt measures."""
    mapping = (cost_centres.select(
        F.col("cc_key").alias("_key"), F.col("code").alias("cc_code"), "cc_group",
        F.col("name").alias("cc_name"), "sort_no"))
    rows = mart.where(F.col("year_label") == f"{year} year").withColumn(
        "_key", mapping_key("cost_centre"))
    joined = rows.join(mapping, "_key", "left")
    flag = F.col("prior_flag")
    return joined.select(
        "row_id", "month_no", "month_name", "item_label", "cost_centre", "prior_flag",
        "cc_code", "cc_group", "cc_name", "sort_no", "est_qty", "est_cost", "ord_qty",
        "ord_cost", "rcv_qty", "rcv_cost",
        F.when(flag == "no", F.col("rcv_cost")).otherwise(0.0).alias("rcv_cost_in_plan"),
        F.when(flag == "yes", F.col("rcv_cost")).otherwise(0.0).alias("rcv_cost_off_plan"),
        F.when(flag == "no", F.col("rcv_qty")).otherwise(0.0).alias("rcv_qty_in_plan"),
        F.when(flag == "yes", F.col("rcv_qty")).otherwise(0.0).alias("rcv_qty_off_plan"),
    )


def _sums(cols: Sequence[str], names: Sequence[str] | None = None) -> list:
    names = names or cols
    return [F.coalesce(exact_sum(c), F.lit(0.0)).alias(n) for c, n in zip(cols, names)]


def monthly_provision(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly estimate, order, in-plan and off-plan cost; rows without a month left out."""
    return (base.where(F.col("month_no").isNotNull())
            .groupBy(*by, "month_no", "month_name").agg(*_sums(COST_MEASURES))
            .select(*by, "month_no", "month_name", *COST_MEASURES))


def annual_kpis(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rounded year totals and two variances computed from the rounded totals."""
    names = ["est_total", "ord_total", "in_plan_total", "off_plan_total"]
    totals = base.groupBy(*by).agg(*[
        F.bround(F.coalesce(exact_sum(c), F.lit(0.0)), 0).alias(n)
        for c, n in zip(COST_MEASURES, names)])
    return totals.select(
        *by, *[F.col(n).cast("long").alias(n) for n in names],
        pct_variance("ord_total", "est_total", "est_total").cast("long").alias("ord_vs_est_pct"),
        pct_variance("in_plan_total", "ord_total", "ord_total").cast("long")
        .alias("in_plan_vs_ord_pct"))


def cost_centre_variance(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per mapped cost centre; the receipt variance uses in-plan cost as its base."""
    keys = ["cc_code", "cc_group", "cc_name", "sort_no"]
    mapped = base.where(F.col("cc_code").isNotNull() & F.col("cc_group").isNotNull()
                        & F.col("cc_name").isNotNull() & F.col("sort_no").isNotNull())
    sums = mapped.groupBy(*by, *keys).agg(*_sums(COST_MEASURES, ["e", "o", "i", "f"]))
    position = F.row_number().over(
        Window.partitionBy(*by).orderBy("sort_no", "cc_code", "cc_group", "cc_name"))
    return sums.select(
        *by, position.alias("position"), *keys,
        F.col("e").cast("long").alias("est_cost"), F.col("o").cast("long").alias("ord_cost"),
        F.col("i").cast("long").alias("in_plan_cost"), F.col("f").cast("long").alias("off_plan_cost"),
        pct_variance("o", "e", "e").cast("long").alias("ord_vs_est_pct"),
        pct_variance("i", "o", "i").cast("long").alias("in_plan_vs_ord_pct"))


def cumulative_provision(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running monthly totals; a running total of 0 is NULL."""
    monthly = monthly_provision(base, by)
    w = Window.partitionBy(*by).orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    names = ["cum_est_cost", "cum_ord_cost", "cum_in_plan_cost", "cum_off_plan_cost"]
    running = [F.sum(F.col(c).cast(EXACT_SUM_TYPE)).over(w).cast("double") for c in COST_MEASURES]
    return monthly.select(*by, "month_no", "month_name", *[
        F.when(r != 0, r).alias(n) for r, n in zip(running, names)])


def _label_sums(base: DataFrame, by: Sequence[str], cols: Sequence[str],
                names: Sequence[str] | None = None) -> DataFrame:
    return (base.where(F.col("item_label").isNotNull())
            .groupBy(*by, "item_label").agg(*_sums(cols, names)))


def _top_labels(sums: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The ``k`` labels with the largest estimate cost per group (ties by label)."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(
        F.col("est_cost").desc(), F.col("item_label").asc()))
    return sums.withColumn("rank_no", rank).where(F.col("rank_no") <= k)


def top_items_by_cost(base: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    sums = _label_sums(base, by, COST_MEASURES)
    return _top_labels(sums, by, k).select(*by, "rank_no", "item_label", *COST_MEASURES)


def top_items_quantity_ratio(base: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """Quantities of the top-``k`` labels as a percent of ordered quantity, capped at 300."""
    qty = ["est_qty", "ord_qty", "rcv_qty_in_plan", "rcv_qty_off_plan"]
    sums = _label_sums(base, by, ["est_cost", *qty],
                       ["est_cost", "est_qty", "ord_qty", "in_plan_qty", "off_plan_qty"])
    top = _top_labels(sums, by, k)
    return top.select(
        *by, "rank_no", "item_label", "est_qty", "ord_qty", "in_plan_qty", "off_plan_qty",
        capped_ratio("est_qty", "ord_qty").alias("est_qty_pct"),
        capped_ratio("in_plan_qty", "ord_qty").alias("in_plan_qty_pct"),
        capped_ratio("off_plan_qty", "ord_qty").alias("off_plan_qty_pct"))


def item_summary(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cols = ["est_cost", "ord_cost", "rcv_cost_in_plan", "est_qty", "ord_qty", "rcv_qty_in_plan"]
    names = ["est_cost", "ord_cost", "in_plan_cost", "est_qty", "ord_qty", "in_plan_qty"]
    return _label_sums(base, by, cols, names).select(*by, "item_label", *names)


def receipt_split(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Off-plan, in-plan and flagged receipt cost; unflagged receipts in none."""
    flag = F.col("prior_flag")

    def total(cond):
        return F.coalesce(exact_sum(F.when(cond, F.col("rcv_cost"))), F.lit(0.0))

    return base.groupBy(*by).agg(
        total(flag == "yes").alias("off_plan_cost"),
        total(flag == "no").alias("in_plan_cost"),
        total(flag.isin("yes", "no")).alias("flagged_total"))


def off_plan_items(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labels whose off-plan cost or quantity is non-zero at two decimals."""
    sums = _label_sums(base, by, ["rcv_cost_off_plan", "rcv_qty_off_plan"],
                       ["off_plan_cost", "off_plan_qty"])
    return sums.where((F.bround("off_plan_cost", 2) != 0) | (F.bround("off_plan_qty", 2) != 0))


def unmapped_cost_centres(base: DataFrame) -> DataFrame:
    """Labels without a mapping row, with their row count and amounts."""
    return (base.where(F.col("cc_code").isNull()).groupBy("cost_centre")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 *_sums(["est_cost", "ord_cost", "rcv_cost"])))


def provision_amount_labels(monthly: DataFrame) -> DataFrame:
    """Full and abbreviated display text for each monthly amount."""
    long_form = monthly.unpivot(["month_no"], COST_MEASURES, "measure", "value")
    return long_form.select("month_no", "measure", "value",
                            format_amount("value").alias("full_text"),
                            abbreviate_amount("value").alias("short_text"))


def audience_groups(cost_centres: DataFrame) -> DataFrame:
    """Distinct (audience, cc_group) pairs from the mapping's audience lists."""
    return (cost_centres.select(F.explode("audiences").alias("audience"), "cc_group")
            .where(F.col("audience").isNotNull() & F.col("cc_group").isNotNull()).distinct())


def audience_base(base: DataFrame, cost_centres: DataFrame) -> DataFrame:
    """Base rows repeated once per audience allowed to see their cost-centre group."""
    return base.join(audience_groups(cost_centres), "cc_group")


def audience_reports(ab: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """All nine reports with an ``audience`` column, from ``audience_base`` rows."""
    by = ["audience"]
    return {
        "monthly_provision": monthly_provision(ab, by),
        "annual_kpis": annual_kpis(ab, by),
        "cost_centre_variance": cost_centre_variance(ab, by),
        "cumulative_provision": cumulative_provision(ab, by),
        "top_items_by_cost": top_items_by_cost(ab, k, by),
        "top_items_quantity_ratio": top_items_quantity_ratio(ab, k, by),
        "item_summary": item_summary(ab, by),
        "receipt_split": receipt_split(ab, by),
        "off_plan_items": off_plan_items(ab, by),
    }


def publish_by_audience(reports: dict[str, DataFrame], store, folder: str = "audience_reports") -> dict[str, str]:
    """Write the reports side by side, partitioned by audience, so each audience reads its own folder."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(reports, pool.map(
            lambda item: store.replace(f"{folder}/{item[0]}", item[1], partition_by=["audience"]), reports.items())))


# ------------------------------------------------------------------ jobs ---

def base_for(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    return report_base(mart_table(spark, source_dir), read_table(spark, source_dir, "cost_centres"),
                       year)


def report_base_job(spark, source_dir):
    return base_for(spark, source_dir)


def monthly_provision_job(spark, source_dir):
    return monthly_provision(base_for(spark, source_dir))


def annual_kpis_job(spark, source_dir):
    return annual_kpis(base_for(spark, source_dir))


def cost_centre_variance_job(spark, source_dir):
    return cost_centre_variance(base_for(spark, source_dir))


def cumulative_provision_job(spark, source_dir):
    return cumulative_provision(base_for(spark, source_dir))


def top_items_by_cost_job(spark, source_dir):
    return top_items_by_cost(base_for(spark, source_dir))


def top_items_quantity_ratio_job(spark, source_dir):
    return top_items_quantity_ratio(base_for(spark, source_dir))


def item_summary_job(spark, source_dir):
    return item_summary(base_for(spark, source_dir))


def receipt_split_job(spark, source_dir):
    return receipt_split(base_for(spark, source_dir))


def off_plan_items_job(spark, source_dir):
    return off_plan_items(base_for(spark, source_dir))


def unmapped_cost_centres_job(spark, source_dir):
    return unmapped_cost_centres(base_for(spark, source_dir))


def provision_amount_labels_job(spark, source_dir):
    return provision_amount_labels(monthly_provision(base_for(spark, source_dir)))


def audience_monthly_provision_job(spark, source_dir):
    """Publishes every audience report, then returns the monthly one as written.

    The rows that the audiences may see are written once, and all reports read them.
    """
    store = default_store(spark)
    seen = store.replace_and_read("audience_base", audience_base(
        base_for(spark, source_dir), read_table(spark, source_dir, "cost_centres")))
    paths = publish_by_audience(audience_reports(seen), store)
    return spark.read.parquet(paths["monthly_provision"]).select(
        "audience", "month_no", "month_name", *COST_MEASURES)


def audience_top_items_job(spark, source_dir):
    cost_centres = read_table(spark, source_dir, "cost_centres")
    return top_items_by_cost(audience_base(base_for(spark, source_dir), cost_centres),
                             by=["audience"])
