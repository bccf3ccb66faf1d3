"""Procurement staging and the estimate-versus-order-versus-receipt mart.

Inputs are three line tables (annual estimates, internal orders, receipts)
sharing the columns ``contractor, site, object, division, plan_type,
item_group, unit, month_name, doc_date, qty, cost`` and an ordered rule table
that assigns each line its cost-centre label.

The nightly load stages the three tables (copy plus report year and label),
writes each as an atomic replace, then builds the mart from the *written*
staged tables.  The mart stacks five sources and sums ten measures over
seventeen keys:

* estimates (``est_*``), orders (``ord_*``);
* receipts with the plan flag of their order lines (``rcv_*``): one copy per
  distinct flag on the same document and item;
* early document totals (``early_*``): for an order line of an estimated
  contractor-site pair, the document's receipt total once for every earlier
  same-item receipt in months one to five;
* advance receipts (``advance_*``): receipts of months one to five whose
  document has positive order cost in a month from six to twelve.

The early totals are computed from pre-aggregates (receipt counts per
document, item and month; receipt totals per document) rather than by joining
order lines to receipts twice, which would grow with the cube of the lines per
document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebook.functions import first_token, month_number, nan_to_zero
from sitebook.operators.rows import stack_facts, with_row_id
from sitebook.operators.rules import label_lines, load_rules, rule_usage
from sitebook.sources.store import TableStore, default_store
from sitebook.sources.tables import read_tables, table_state

SHARED = ["contractor", "site", "object", "division", "plan_type", "item_group", "unit"]

ESTIMATE_COLUMNS = ["plan_line_id", *SHARED, "year", "month_name", "doc_date", "qty", "cost",
                    "cost_centre"]
ORDER_COLUMNS = ["document", "item", "item_type", *SHARED, "year", "month_name", "doc_date",
                 "qty", "cost", "prior_flag", "planned", "cost_centre"]
RECEIPT_COLUMNS = ["document", "item", *SHARED, "year", "month_name", "doc_date", "qty", "cost",
                   "cost_centre"]

MART_KEYS = [*SHARED, "year_label", "month_name", "month_no", "doc_date", "item", "document",
             "item_type", "planned", "prior_flag", "cost_centre"]
MART_MEASURES = ["est_qty", "est_cost", "ord_qty", "ord_cost", "rcv_qty", "rcv_cost",
                 "early_qty", "early_cost", "advance_qty", "advance_cost"]

ESTIMATE_RULES = "estimates"
ORDER_RECEIPT_RULES = "orders_receipts"

# Months whose receipts count as early or advance, and the order months that
# qualify a document for advance receipts.
EARLY_MONTHS = (1, 5)
ORDER_MONTHS = (6, 12)

# An order counts as delivered when no more than this is missing.
HALF_CENT = 0.005


# --------------------------------------------------------------- staging ---

def estimate_rule_columns() -> dict:
    """Estimate rules test division on its first ``;`` token."""
    return {"division": first_token("division", ";")}


def _rules_of(rules, rule_set: str) -> list:
    """Rules of one set, from a rule table or an already loaded list."""
    if isinstance(rules, DataFrame):
        return load_rules(rules, rule_set)
    return [r for r in rules if r.rule_set == rule_set]


def stage_estimates(lines: DataFrame, rules_df) -> DataFrame:
    """Estimates with ``year`` from the period name and the rule label."""
    rules = _rules_of(rules_df, ESTIMATE_RULES)
    year = F.regexp_extract(F.col("period_name"), r"(\d{4})", 1)
    staged = lines.withColumn("year", F.when(year != "", year))
    staged = label_lines(staged, rules, overrides=estimate_rule_columns())
    return staged.select(*ESTIMATE_COLUMNS)


def _stage_dated(lines: DataFrame, rules_df, columns: list[str]) -> DataFrame:
    rules = _rules_of(rules_df, ORDER_RECEIPT_RULES)
    staged = lines.withColumn("year", F.year("doc_date").cast("string"))
    staged = label_lines(staged, rules)
    return staged.select(*columns)


def stage_orders(lines: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Order lines with the calendar ``year`` of ``doc_date`` and the rule label."""
    return _stage_dated(lines, rules_df, ORDER_COLUMNS)


def stage_receipts(lines: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Receipt lines with the calendar ``year`` of ``doc_date`` and the rule label."""
    return _stage_dated(lines, rules_df, RECEIPT_COLUMNS)


def cost_rule_usage(estimates: DataFrame, orders: DataFrame, receipts: DataFrame,
                    rules_df: DataFrame) -> DataFrame:
    """Lines each rule matches alone and lines it labels, per rule set."""
    rules = load_rules(rules_df)
    est_rules = _rules_of(rules, ESTIMATE_RULES)
    dated_rules = _rules_of(rules, ORDER_RECEIPT_RULES)
    dated = orders.select(*SHARED).unionByName(receipts.select(*SHARED))
    est_usage = rule_usage(estimates.select(*SHARED), est_rules, estimate_rule_columns())
    dated_usage = rule_usage(dated, dated_rules)
    return est_usage.unionByName(dated_usage)


# -------------------------------------------------------- mart branches ---

def receipt_plan_flags(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Each receipt once per distinct ``prior_flag`` of its document-item order lines.

    NULL and ``''`` are distinct flags; a receipt with no order line appears
    once with a NULL flag.  The flag table has at most one row per distinct
    flag and key, so the join never multiplies receipts beyond that.
    """
    flags = (orders.where(F.col("document").isNotNull() & F.col("item").isNotNull())
             .select("document", "item", "prior_flag").distinct())
    joined = receipts.join(flags, ["document", "item"], "left")
    return joined.select(*RECEIPT_COLUMNS, "prior_flag")


def _with_month_no(df: DataFrame) -> DataFrame:
    return df.withColumn("month_no", month_number("month_name"))


def estimated_pairs(estimates: DataFrame) -> DataFrame:
    """Contractor-site pairs that have estimates; few however many lines there are, so they are broadcast."""
    return F.broadcast(estimates.where(F.col("contractor").isNotNull() & F.col("site").isNotNull())
                       .select("contractor", "site").distinct())


def early_receipt_facts(receipts: DataFrame) -> DataFrame:
    """Per document and item with early receipts: their number in each month and the document's totals.

    The totals (NULL and NaN as 0) cover all items and months of the document.
    """
    lo, hi = EARLY_MONTHS
    rcv = _with_month_no(receipts)
    early_counts = (rcv.where(F.col("month_no").between(lo, hi))
                    .groupBy("document", "item")
                    .agg(*[F.count_if(F.col("month_no") == m).alias(f"_c{m}")
                           for m in range(lo, hi + 1)]))
    doc_totals = rcv.groupBy("document").agg(
        F.sum(nan_to_zero("cost")).alias("_doc_cost"),
        F.sum(nan_to_zero("qty")).alias("_doc_qty"))
    return early_counts.join(doc_totals, "document")


def earlier_receipts() -> F.Column:
    """How many early receipts lie in months before ``month_no``, from the facts of its document and item."""
    lo, hi = EARLY_MONTHS
    return sum((F.when(F.col("month_no") > m, F.col(f"_c{m}")).otherwise(0)
                for m in range(lo, hi + 1)), F.lit(0))


def early_document_totals(orders: DataFrame, receipts: DataFrame,
                          estimates: DataFrame) -> DataFrame:
    """Early totals summed per (document, item, order month).

    Lines of one month have equal totals, so they are counted before the joins:
    a document with very many lines brings one row per item and month.
    """
    months = (_with_month_no(orders).join(estimated_pairs(estimates), ["contractor", "site"], "left_semi")
              .groupBy("document", "item", "month_no").agg(F.count("*").alias("_lines")))
    rows = (months.join(early_receipt_facts(receipts), ["document", "item"])
            .withColumn("_times", earlier_receipts()).where(F.col("_times") > 0))
    return rows.select(
        "document", "item", F.col("month_no").cast("int"),
        (F.col("_times") * F.col("_doc_cost") * F.col("_lines")).alias("early_cost"),
        (F.col("_times") * F.col("_doc_qty") * F.col("_lines")).alias("early_qty"))


def documents_with_later_orders(orders: DataFrame) -> DataFrame:
    """Documents with positive order cost in a month from 6 to 12.

    A month's order cost skips NULLs; a NaN makes it not positive.
    """
    lo, hi = ORDER_MONTHS
    monthly = (_with_month_no(orders).where(F.col("month_no").between(lo, hi))
               .groupBy("document", "month_no").agg(F.sum("cost").alias("_cost")))
    return monthly.where((F.col("_cost") > 0) & ~F.isnan("_cost")).select("document").distinct()


def early_receipts(receipts: DataFrame) -> DataFrame:
    return _with_month_no(receipts).where(F.col("month_no").between(*EARLY_MONTHS))


def advance_receipts(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Advance receipt cost and quantity per (document, item, month), summed before the join on document."""
    return (early_receipts(receipts).groupBy("document", "item", "month_no")
            .agg(F.sum(nan_to_zero("cost")).alias("advance_cost"),
                 F.sum(nan_to_zero("qty")).alias("advance_qty"))
            .join(documents_with_later_orders(orders), "document", "left_semi")
            .select("document", "item", F.col("month_no").cast("int"), "advance_cost",
                    "advance_qty"))


def order_fulfilment(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ordered against received cost per document and item, with state and lead time.

    Each side is summed on its own first, so lines never multiply each other.
    """
    def summed(lines: DataFrame, count: str, cost: str, first: str) -> DataFrame:
        return lines.where(F.col("item").isNotNull()).groupBy("document", "item").agg(
            F.count("*").alias(count), F.sum(nan_to_zero("cost")).alias(cost), F.min("doc_date").alias(first))

    rows = summed(orders, "order_rows", "ordered_cost", "first_order").join(
        summed(receipts, "receipt_rows", "received_cost", "first_receipt"), ["document", "item"], "left")
    state = (F.when(F.col("receipt_rows").isNull(), "open")
             .when(F.col("received_cost") >= F.col("ordered_cost") - HALF_CENT, "complete").otherwise("partial"))
    return rows.select(
        "document", "item", "order_rows", F.coalesce("receipt_rows", F.lit(0)).alias("receipt_rows"),
        "ordered_cost", F.coalesce("received_cost", F.lit(0.0)).alias("received_cost"),
        "first_order", "first_receipt", F.date_diff("first_receipt", "first_order").alias("lead_days"),
        state.alias("state"))


# ------------------------------------------------------------------ mart ---

def _source(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    cols = [F.col(k) for k in keys]
    cols += [nan_to_zero(src).alias(dst) for dst, src in measures.items()]
    return df.select(*cols)


LINE_KEYS = [*SHARED, "year", "month_name", "doc_date", "cost_centre", "item", "document"]


def of_an_item() -> F.Column:
    """Whether a line names both its document and its item, as lines must to find each other."""
    return F.col("document").isNotNull() & F.col("item").isNotNull()


def item_lines(estimates: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mart rows of the order and receipt lines that name a document and an item.

    The lines are dealt out by document and item once, and stay there: an order
    line takes its early totals, and a receipt is repeated for each distinct plan
    flag of the order lines beside it and once more if it is an advance receipt.
    """
    later = documents_with_later_orders(orders).withColumn("_later", F.lit(True))
    facts = early_receipt_facts(receipts.where(F.col("document").isNotNull())).join(later, "document", "left")
    pairs = estimated_pairs(estimates).withColumn("_estimated", F.lit(True))
    lines = (orders.select(*ORDER_COLUMNS, F.lit(True).alias("_ordered"))
             .unionByName(receipts.select(*RECEIPT_COLUMNS, F.lit(False).alias("_ordered")), allowMissingColumns=True)
             .where(of_an_item()))
    ordered = F.col("_ordered")
    flag = F.struct("prior_flag", F.lit(False).alias("advance"))
    no_flag = F.lit(None).cast("string").alias("prior_flag")
    flags = F.collect_set(F.when(ordered, flag)).over(Window.partitionBy("document", "item"))
    known = (_with_month_no(lines.join(facts, ["document", "item"], "left"))
             .join(pairs, ["contractor", "site"], "left").withColumn("_flags", flags))
    copies = (F.when(ordered, F.array(flag)).when(F.size("_flags") > 0, F.col("_flags"))
              .otherwise(F.array(F.struct(no_flag, F.lit(False).alias("advance")))))
    in_advance = ~ordered & F.col("_later") & F.col("month_no").between(*EARLY_MONTHS)
    copies = (F.when(in_advance, F.array_append(copies, F.struct(no_flag, F.lit(True).alias("advance"))))
              .otherwise(copies))
    times = F.when(ordered & F.col("_estimated"), earlier_receipts())
    advance = F.col("_copy.advance")

    def amounts(name: str) -> list[F.Column]:
        amount = nan_to_zero(name)
        return [F.when(ordered, amount).otherwise(0.0).alias(f"ord_{name}"),
                F.when(~ordered & ~advance, amount).otherwise(0.0).alias(f"rcv_{name}"),
                F.when(advance, amount).otherwise(0.0).alias(f"advance_{name}"),
                F.when(F.col("_times") > 0, F.col("_times") * F.col(f"_doc_{name}")).otherwise(0.0)
                .alias(f"early_{name}")]

    return (known.select(*LINE_KEYS, "item_type", F.col("planned").cast("int"), "qty", "cost", "_ordered",
                         "_doc_qty", "_doc_cost", times.alias("_times"), F.explode(copies).alias("_copy"))
            .select(*LINE_KEYS, "item_type", "planned", "_copy.prior_flag", *amounts("qty"), *amounts("cost")))


def stack_mart_sources(estimates: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The mart sources stacked; ``of_item`` marks the rows that ``item_lines`` has brought together.

    Lines without a document or an item match no other line, except that an
    advance receipt needs only its document.
    """
    loose_orders, loose_receipts = orders.where(~of_an_item()), receipts.where(~of_an_item())
    frames = [
        _source(estimates, [k for k in LINE_KEYS if k not in ("item", "document")],
                {"est_qty": "qty", "est_cost": "cost"}),
        _source(loose_orders.withColumn("planned", F.col("planned").cast("int")),
                [*LINE_KEYS, "item_type", "planned", "prior_flag"], {"ord_qty": "qty", "ord_cost": "cost"}),
        _source(loose_receipts, LINE_KEYS, {"rcv_qty": "qty", "rcv_cost": "cost"}),
        _source(early_receipts(loose_receipts).join(documents_with_later_orders(orders), "document", "left_semi"),
                LINE_KEYS, {"advance_qty": "qty", "advance_cost": "cost"}),
    ]
    return stack_facts([*[f.withColumn("of_item", F.lit(False)) for f in frames],
                        item_lines(estimates, orders, receipts).withColumn("of_item", F.lit(True))], MART_MEASURES)


def alike_together(rows: DataFrame) -> DataFrame:
    """Rows sorted by their names inside each partition: shuffled or stored, they then compress far better."""
    return rows.sortWithinPartitions("contractor", "division", "site", "item_group", "unit", "plan_type", "object")


def sum_mart(stacked: DataFrame) -> DataFrame:
    """Sum the measures over the seventeen keys.

    Rows of a document and item are summed apart from the other sources, as they
    already lie together.
    """
    keyed = (stacked
             .withColumn("year_label", F.when(F.col("year").isNull(), F.lit(""))
                         .otherwise(F.concat(F.col("year"), F.lit(" year"))))
             .withColumn("prior_flag", F.when(F.col("prior_flag") == "", F.lit("no"))
                         .otherwise(F.col("prior_flag")))
             .withColumn("month_no", month_number("month_name")))
    of_item = F.col("of_item")
    sums = [F.sum(m).alias(m) for m in MART_MEASURES]
    return (keyed.where(of_item).groupBy(*MART_KEYS).agg(*sums)
            .unionByName(alike_together(keyed.where(~of_item)).groupBy(*MART_KEYS).agg(*sums)))


def with_plan_columns(summed: DataFrame) -> DataFrame:
    """Add the columns derived from a mart row's keys and measures."""
    unit_label = F.coalesce(F.col("unit"), F.lit("empty"))
    return summed.select(
        *summed.columns,
        unit_label.alias("unit_label"),
        F.coalesce(F.concat(F.col("item_group"), F.lit(" "), F.col("unit")), unit_label)
        .alias("item_label"),
        F.when(F.col("ord_cost") == 0, 0).otherwise(1).alias("has_order"),
        F.when(F.col("prior_flag") == "no", F.col("rcv_qty")).otherwise(0.0)
        .alias("rcv_qty_in_plan"),
        F.when(F.col("prior_flag") == "no", F.col("rcv_cost")).otherwise(0.0)
        .alias("rcv_cost_in_plan"),
        F.when(F.col("est_qty") == 0, F.col("ord_qty")).otherwise(F.col("est_qty"))
        .alias("est_or_ord_qty"),
        F.when(F.col("est_cost") == 0, F.col("ord_cost")).otherwise(F.col("est_cost"))
        .alias("est_or_ord_cost"),
        F.when(F.col("prior_flag").isNotNull(), F.col("advance_qty")).otherwise(0.0)
        .alias("advance_qty_flagged"),
        F.when(F.col("prior_flag").isNotNull(), F.col("advance_cost")).otherwise(0.0)
        .alias("advance_cost_flagged"),
    )


def aggregate_mart(stacked: DataFrame) -> DataFrame:
    """Sum the measures over the seventeen keys and add the derived columns."""
    return with_plan_columns(sum_mart(stacked))


def build_mart(estimates: DataFrame, orders: DataFrame, receipts: DataFrame, store: TableStore) -> DataFrame:
    """The mart with dense ``row_id``; the sums are written to a folder of this run first.

    Numbering reads the rows twice.  As Parquet they take a fraction of a
    checkpoint's space, and a lost executor does not force the sums to be recomputed.
    """
    summed = sum_mart(stack_mart_sources(estimates, orders, receipts))
    folder = store.new_scratch("procurement_mart")
    alike_together(summed).write.parquet(folder)
    rows = with_plan_columns(with_row_id(store.spark.read.schema(summed.schema).parquet(folder)))
    return rows.select(*[c for c in rows.columns if c != "row_id"], "row_id")


# ------------------------------------------------------------------ jobs ---

SOURCE_TABLES = ("estimate_lines", "order_lines", "receipt_lines", "cost_rules")
STAGED = {"estimates": "estimates_staged", "orders": "orders_staged",
          "receipts": "receipts_staged"}
RAW = {"estimates": "estimate_lines", "orders": "order_lines", "receipts": "receipt_lines"}


@dataclass
class NightlyLoad:
    """Tables written by one nightly procurement load, read back from the store."""

    staged: dict[str, DataFrame]
    mart: DataFrame
    reconcile: DataFrame
    counts: DataFrame


def _row_count(df: DataFrame, label_col: str, label: str, count_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(
        F.lit(label).alias(label_col), count_col)


def reconcile_counts(raw: dict[str, DataFrame], written: dict[str, DataFrame]) -> DataFrame:
    """Source rows versus rows read back from each written staged table."""
    src = None
    tgt = None
    for load in written:
        s = _row_count(raw[load], "load", load, "source_rows")
        t = _row_count(written[load], "load", load, "target_rows")
        src = s if src is None else src.unionByName(s)
        tgt = t if tgt is None else tgt.unionByName(t)
    return (src.join(tgt, "load")
            .withColumn("matches", F.col("source_rows") == F.col("target_rows"))
            .select("load", "source_rows", "target_rows", "matches"))


def stage_all(spark: SparkSession, source_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Stage the three line tables, each as an atomic replace; returns the written tables."""
    t = read_tables(spark, source_dir, *SOURCE_TABLES)
    rules = load_rules(t["cost_rules"])
    staged = {
        "estimates": stage_estimates(t["estimate_lines"], rules),
        "orders": stage_orders(t["order_lines"], rules),
        "receipts": stage_receipts(t["receipt_lines"], rules),
    }
    written = store.replace_many({STAGED[load]: df for load, df in staged.items()})
    return {load: written[STAGED[load]] for load in staged}


def run_nightly_load(spark: SparkSession, source_dir: str,
                     store: TableStore | None = None) -> NightlyLoad:
    """Stage, reconcile and rebuild the mart from the staged tables as written."""
    store = store or default_store(spark)
    loads = _loads_table(spark, source_dir)  # the files as they are before they are read
    written = stage_all(spark, source_dir, store)
    raw = read_tables(spark, source_dir, *RAW.values())
    reconcile = store.replace_and_read(
        "load_counts", reconcile_counts({k: raw[v] for k, v in RAW.items()}, written))
    built = build_mart(written["estimates"], written["orders"], written["receipts"], store)
    path = store.replace("procurement_mart", built)
    mart = spark.read.schema(built.schema).parquet(path)
    tables = {**{STAGED[k]: v for k, v in written.items()}, "procurement_mart": mart}
    counts = None
    for name, df in tables.items():
        c = _row_count(df, "table_name", name, "row_count")
        counts = c if counts is None else counts.unionByName(c)
    store.replace(loads, spark.range(0, 1, 1, 1).select(F.lit(path.rsplit("/", 1)[1]).alias("version")))
    return NightlyLoad(written, mart, reconcile, counts)


def _loads_table(spark: SparkSession, source_dir: str) -> str:
    """The table that names the mart version loaded from the source's files as they are now."""
    files, digest = table_state(spark, source_dir, *SOURCE_TABLES)
    return f"procurement_mart_loads/{files}_{digest}"


def mart_table(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The mart the reports read: the one last loaded from ``source_dir``, by this or
    another application, or a fresh nightly load when the store has none or the
    source's files have changed since."""
    store = store or default_store(spark)
    loads = _loads_table(spark, source_dir)
    if store.exists(loads):
        version = store.read(loads).first().version
        if version in store.versions("procurement_mart"):
            return spark.read.parquet(f"{store.table_path('procurement_mart')}/{version}")
    return run_nightly_load(spark, source_dir, store).mart


def _staged_in_memory(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = read_tables(spark, source_dir, *SOURCE_TABLES)
    rules = load_rules(t["cost_rules"])
    return {
        "estimates": stage_estimates(t["estimate_lines"], rules),
        "orders": stage_orders(t["order_lines"], rules),
        "receipts": stage_receipts(t["receipt_lines"], rules),
    }


def stage_one(spark: SparkSession, source_dir: str, name: str, store: TableStore | None = None) -> DataFrame:
    """Stage one table and write how many rows its source and the new table have."""
    store = store or default_store(spark)
    written = store.replace_and_read(STAGED[name], _staged_in_memory(spark, source_dir)[name])
    raw = read_tables(spark, source_dir, RAW[name])[RAW[name]]
    store.replace(f"load_counts_{name}", reconcile_counts({name: raw}, {name: written}))
    return written


# Entry points taking (spark, source_dir): each reads the source folder and
# returns the job's result table.

def stage_estimates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_one(spark, source_dir, "estimates")


def stage_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_one(spark, source_dir, "orders")


def stage_receipts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_one(spark, source_dir, "receipts")


def reconcile_load_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    written = stage_all(spark, source_dir, default_store(spark))
    raw = read_tables(spark, source_dir, *RAW.values())
    return reconcile_counts({k: raw[v] for k, v in RAW.items()}, written)


def early_document_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged_in_memory(spark, source_dir)
    return early_document_totals(s["orders"], s["receipts"], s["estimates"])


def advance_receipts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged_in_memory(spark, source_dir)
    return advance_receipts(s["receipts"], s["orders"])


def receipt_plan_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged_in_memory(spark, source_dir)
    return receipt_plan_flags(s["receipts"], s["orders"])


def procurement_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_nightly_load(spark, source_dir).mart


def procurement_nightly_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_nightly_load(spark, source_dir).counts


def cost_rule_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, *SOURCE_TABLES)
    return cost_rule_usage(t["estimate_lines"], t["order_lines"], t["receipt_lines"],
                           t["cost_rules"])


def order_fulfilment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "order_lines", "receipt_lines")
    return order_fulfilment(t["order_lines"], t["receipt_lines"])
