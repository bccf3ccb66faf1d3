"""Laws of the load jobs: counts, row ids, published slices."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sitebook.plans import fleet, procurement, procurement_reports, procurement_sql
from sitebook.sources.store import TableStore
from tests.compare import assert_same

MART_CORE = procurement.MART_KEYS + procurement.MART_MEASURES


def test_mart_matches_reference_union_and_has_dense_row_ids(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    load = procurement.run_nightly_load(spark, sf001, store)
    mart = load.mart
    sql = procurement_sql._MART + f"SELECT {', '.join(MART_CORE)} FROM mart"
    assert_same(mart.select(*MART_CORE), sql, sf001)
    n = mart.count()
    ids = mart.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert (ids[0], ids[1], ids[2]) == (0, n - 1, n)


def test_nightly_counts_equal_the_jobs_outputs(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    load = procurement.run_nightly_load(spark, sf001, store)
    counts = {r.table_name: r.row_count for r in load.counts.collect()}
    staged = procurement._staged_in_memory(spark, sf001)
    assert counts["estimates_staged"] == staged["estimates"].count()
    assert counts["orders_staged"] == staged["orders"].count()
    assert counts["receipts_staged"] == staged["receipts"].count()
    assert counts["procurement_mart"] == procurement.aggregate_mart(procurement.stack_mart_sources(
        staged["estimates"], staged["orders"], staged["receipts"])).count()
    assert all(r.matches for r in load.reconcile.collect())


def test_fleet_summary_counts_equal_the_loaders(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    load = fleet.run_folder_load(spark, rows, store)
    summary = {r.layout: r for r in load.summary.collect()}
    assert set(summary) == set(fleet.LAYOUTS)
    for name in fleet.LAYOUTS:
        loaded, rejected = fleet.load_layout(rows, name)
        files = rows.where(F.col("file").startswith(fleet.LAYOUTS[name].prefix)).select("file")
        assert load.tables[name].exceptAll(loaded).isEmpty()
        assert summary[name].row_count == loaded.count()
        assert summary[name].quarantined == rejected.count()
        assert summary[name].files == files.distinct().count()


def test_each_audience_reads_its_own_published_slice(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    base = procurement_reports.report_base(procurement.run_nightly_load(spark, sf001, store).mart,
                                           spark.read.parquet(f"{sf001}/cost_centres.parquet"))
    cc = spark.read.parquet(f"{sf001}/cost_centres.parquet")
    reports = procurement_reports.audience_reports(procurement_reports.audience_base(base, cc))
    paths = procurement_reports.publish_by_audience(reports, store)
    assert set(paths) == set(reports)
    audiences = [r.audience for r in procurement_reports.audience_groups(cc)
                 .select("audience").distinct().collect()]
    for audience in audiences:
        folder = f"{paths['monthly_provision']}/audience={audience}"
        mine = spark.read.parquet(folder)
        expected = reports["monthly_provision"].where(F.col("audience") == audience).drop("audience")
        assert sorted(map(tuple, mine.select(*expected.columns).collect())) == sorted(
            map(tuple, expected.collect()))
