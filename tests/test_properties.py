"""Laws the jobs must keep whatever the data or the partitioning."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sitebook.operators.hierarchy import hierarchy_paths, hierarchy_paths_recursive
from sitebook.operators.intervals import pair_events, split_at_midnight
from sitebook.operators.rows import number_within, with_row_id
from sitebook.plans import attendance, procurement, procurement_reports
from sitebook.sources.store import TableStore

FEED_DDL = ("event_id bigint, moment timestamp_ntz, direction string, full_name string, "
            "position_name string, path string, outstaff int")


def _random_events(seed: int, people: int = 3, n: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        name = "busy" if rng.random() < 0.6 else f"p{rng.randrange(people)}"
        moment = start + dt.timedelta(minutes=rng.randrange(60 * 24 * 6))
        rows.append((i, moment, rng.choice(["in", "out"]), name, f"pos{i % 4}", "S / O", i % 2))
    # ties on moment are broken by event_id
    rows.append((n, rows[0][1], "out", rows[0][3], "pos", "S / O", 0))
    return rows


def _brute_pairs(rows):
    out = []
    by_name = {}
    for r in sorted(rows, key=lambda r: (r[3], r[1], r[0])):
        by_name.setdefault(r[3], []).append(r)
    for seq in by_name.values():
        for j, e in enumerate(seq):
            prev = seq[j - 1] if j else None
            nxt = seq[j + 1] if j + 1 < len(seq) else None
            if e[2] == "out":
                out.append((prev[0], e[0]) if prev and prev[2] == "in" else (None, e[0]))
            elif not (nxt and nxt[2] == "out"):
                out.append((e[0], None))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pairing_matches_brute_force_and_covers_every_event(spark, seed):
    rows = _random_events(seed)
    feed = spark.createDataFrame(rows, FEED_DDL)
    got = sorted(((r.entry_event_id, r.exit_event_id) for r in pair_events(feed).collect()),
                 key=str)
    assert got == _brute_pairs(rows)
    ids = [i for pair in got for i in pair if i is not None]
    assert sorted(ids) == sorted(r[0] for r in rows)


def test_pairing_does_not_depend_on_partitioning(spark):
    feed = spark.createDataFrame(_random_events(7), FEED_DDL)
    one = pair_events(feed.repartition(1)).collect()
    many = pair_events(feed.repartition(7, "event_id")).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_midnight_split_preserves_complete_pair_time(spark):
    feed = spark.createDataFrame(_random_events(4), FEED_DDL)
    pairs = pair_events(feed)
    split = split_at_midnight(pairs)
    secs = F.timestamp_diff("SECOND", F.col("entry"), F.col("exit"))
    before = pairs.where("entry IS NOT NULL AND exit IS NOT NULL").agg(F.sum(secs)).collect()[0][0]
    after = split.where("entry IS NOT NULL AND exit IS NOT NULL").agg(F.sum(secs)).collect()[0][0]
    assert before == after
    assert split.where(F.to_date("entry") != F.to_date(F.col("exit") - F.expr("INTERVAL 1 MICROSECOND"))
                       ).where("part = 1 AND exit IS NOT NULL AND entry IS NOT NULL").count() == 0


def test_row_ids_are_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 13)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.parquet(folder + "/t")
    ids = [r.row_id for r in with_row_id(spark.read.parquet(folder + "/t")).collect()]
    assert sorted(ids) == list(range(1000))


def _brute_numbers(rows):
    """Number rows per group by (name NULL last, id), the order a window would use."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (r[1] is None, r[1] or "", r[2]))
        out.extend((g, r[1], r[2], i + 1) for i, r in enumerate(members))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [3, 17])
def test_numbering_within_groups_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # a third of the rows share one group; some group keys and names are NULL
        group = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", None])
        name = rng.choice([None, "ann", "bob", "cat", "dan", "Eve", "éva"])
        rows.append((group, name, i))
    df = spark.createDataFrame(rows, "grp string, name string, id int").repartition(11)
    numbered = number_within(df, ["grp"], [F.col("name").asc_nulls_last(), "id"], "n")
    got = sorted(((r.grp, r.name, r.id, r.n) for r in numbered.collect()), key=str)
    assert got == _brute_numbers(rows)


def test_numbering_spreads_a_hot_group_over_tasks(spark):
    df = spark.range(0, 20000, numPartitions=8).select(
        F.lit("hot").alias("grp"), (F.col("id") * 7919 % 20000).alias("v"))
    # small test data would otherwise be merged back into one partition
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = number_within(df, ["grp"], ["v"], "n")
        per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1
    assert sorted(r.n for r in numbered.select("n").collect()) == list(range(1, 20001))
    assert numbered.where(F.col("n") != F.col("v") + 1).count() == 0


def test_tree_paths_agree_with_the_recursive_definition(spark):
    nodes = spark.createDataFrame([
        (1, 1, "Top"), (2, 1, "North"), (3, 2, "Works"), (4, 3, "Team/1"), (5, 3, None),
        (6, 5, "Below null"), (7, 8, "Cycle A"), (8, 7, "Cycle B"), (9, 99, "Orphan"),
        (10, 10, "Self"), (11, 10, "Under self"), (12, None, "No parent"),
    ] + [(100 + i, 100 + i - 1 if i else 2, f"L{i}") for i in range(35)],
        "id bigint, parent_id bigint, name string")
    fast = hierarchy_paths(nodes, [1])
    slow = hierarchy_paths_recursive(nodes, [1])
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)
    got = {r.id: (r.depth, r.path) for r in fast.collect()}
    assert got[4] == (3, "North / Works / Team/1")
    assert got[6] == (4, None)
    assert 7 not in got and 9 not in got and 11 not in got
    assert got[134][0] == 36


def test_last_running_total_equals_year_total(spark, sf001):
    base = procurement_reports.base_for(spark, sf001)
    last = (procurement_reports.cumulative_provision(base).orderBy(F.col("month_no").desc())
            .first())
    monthly = procurement_reports.monthly_provision(base).agg(F.sum("est_cost")).first()[0]
    assert last.cum_est_cost == pytest.approx(monthly, rel=1e-12)


def test_audience_reports_equal_filter_then_report(spark, sf001):
    base = procurement_reports.base_for(spark, sf001)
    cc = spark.read.parquet(f"{sf001}/cost_centres.parquet")
    by_audience = procurement_reports.monthly_provision(
        procurement_reports.audience_base(base, cc), ["audience"])
    audiences = [r.audience for r in procurement_reports.audience_groups(cc)
                 .select("audience").distinct().collect()]
    for audience in audiences:
        groups = [r.cc_group for r in procurement_reports.audience_groups(cc)
                  .where(F.col("audience") == audience).collect()]
        direct = procurement_reports.monthly_provision(base.where(F.col("cc_group").isin(groups)))
        mine = by_audience.where(F.col("audience") == audience).drop("audience")
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, mine.collect()))


def test_reloading_gives_the_same_staged_table(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = procurement.stage_all(spark, sf001, store)["orders"]
    second = procurement.stage_all(spark, sf001, store)["orders"]
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert len(store.versions("orders_staged")) == 2


def test_a_failed_write_leaves_the_previous_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("t", spark.range(5))
    bad = spark.range(5).withColumn("boom", F.lit(1) / (F.col("id") - F.col("id")))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert store.read("t").count() == 5 and len(store.versions("t")) == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_no_cartesian_product(spark, sf001):
    jobs = [procurement.procurement_mart_job, attendance.sequence_rows_for,
            attendance.shift_rows_for, attendance.org_subtree_headcount_job]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_gate_filters_reach_the_scan(spark, sf001):
    feed = attendance.gate_event_feed_job(spark, sf001)
    scan = [line for line in _plan(feed).split("\n") if "gate_events.parquet" in line][0]
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert "EqualTo(system_code,SYS-NORTH)" in pushed and "GreaterThanOrEqual(mo" in pushed
    schema = scan.split("ReadSchema: struct<", 1)[1]
    assert schema.startswith("event_id:bigint,moment:timestamp_ntz,person_id:bigint,")
    assert "territory_id" not in schema and "received_at" not in schema


PEOPLE_FEED_DDL = ("event_id bigint, moment timestamp_ntz, direction string, person_id bigint, "
                   "full_name string, position_name string, function_name string, path string, "
                   "outstaff int")


@pytest.mark.parametrize("seed", [5, 11])
def test_people_on_site_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2025, 6, 1)
    paths = ["North / Org A / S1", " North / Org B", "South / Org C", None]
    rows = []
    for i in range(600):
        # one busy card holds a third of the events; moments repeat so ties occur
        person = 0 if rng.random() < 0.34 else rng.randrange(1, 40)
        moment = start + dt.timedelta(minutes=10 * rng.randrange(300))
        rows.append((i, moment, rng.choice(["in", "out"]), person, f"p{person}", "Welder", "F",
                     paths[person % len(paths)], 0))
    rows.append((600, rows[0][1], "in", rows[0][3], rows[0][4], "Welder", "F", rows[0][7], 0))
    feed = spark.createDataFrame(rows, PEOPLE_FEED_DDL).repartition(5)

    last = {}
    for r in rows:
        if r[3] not in last or (r[1], r[0]) > (last[r[3]][1], last[r[3]][0]):
            last[r[3]] = r
    expected = {}
    for r in last.values():
        if r[2] == "in":
            site = (r[7] or "").split("/")[0].strip()
            n, latest = expected.get(site, (0, None))
            expected[site] = (n + 1, r[1] if latest is None or r[1] > latest else latest)
    got = {r.site: (r.people, r.latest_entry)
           for r in attendance.people_on_site(feed).collect()}
    assert got == expected


def test_numbering_an_empty_frame_gives_no_rows(spark):
    empty = spark.createDataFrame([], "grp string, name string, id int")
    numbered = number_within(empty, ["grp"], ["name", "id"], "n")
    assert numbered.columns == ["grp", "name", "id", "n"]
    assert numbered.count() == 0


def test_numbering_does_not_rely_on_a_shared_exchange(spark):
    rng = random.Random(23)
    rows = [("hot" if rng.random() < 0.4 else rng.choice(["a", None]),
             rng.choice([None, "ann", "bob", "cat"]), i) for i in range(2000)]
    # the input comes out of an aggregate, whose row order may differ between reads
    df = spark.createDataFrame(rows, "grp string, name string, id int").distinct()
    key = "spark.sql.exchange.reuse"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = number_within(df, ["grp"], [F.col("name").asc_nulls_last(), "id"], "n")
        got = sorted(((r.grp, r.name, r.id, r.n) for r in numbered.collect()), key=str)
    finally:
        spark.conf.set(key, before)
    assert got == _brute_numbers(rows)


def test_stored_row_ids_are_dense_however_the_files_are_split(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    spark.range(1000).repartition(7).write.parquet(folder)
    ids = [r.row_id for r in with_row_id(spark.read.parquet(folder)).collect()]
    assert sorted(ids) == list(range(1000))


def test_mart_moves_order_lines_once(spark):
    """With all joins shuffled, order lines are dealt out by document and item and summed where they lie."""
    shared = "'a' contractor, 'b' site, 'o' object, 'd' division, 'p' plan_type, 'g' item_group, 'u' unit, '2025' year, " \
             "concat('July') month_name, date'2025-07-01' doc_date, 1.0D qty, 2.0D cost, 'cc' cost_centre"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, own in (("estimates", "id plan_line_id"), ("receipts", "string(id) document, 'i' item"),
                      ("orders", "string(id) document, 'i' item, 't' item_type, 'no' prior_flag, 1 planned")):
        spark.sql(f"select {own}, {shared} from range(50)").write.parquet(f"{folder}/{name}")
    tables = [spark.read.parquet(f"{folder}/{name}") for name in ("estimates", "orders", "receipts")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        mart = procurement.sum_mart(procurement.stack_mart_sources(*tables))
        plan = mart._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(contractor" in line and "cost_centre" in line]
    assert len(wide) == 1  # for the other sources only
    assert mart.agg(F.sum("ord_cost"), F.sum("rcv_cost"), F.sum("est_cost")).first()[:] == (100.0, 100.0, 100.0)


def test_mart_moves_order_and_receipt_lines_together(spark, sf001):
    """One exchange by document and item carries whole lines, even with all joins shuffled."""
    tables = [spark.read.parquet(f"{sf001}/{name}_lines.parquet").withColumns({"year": F.lit("2025"), "cost_centre": F.lit("cc")})
              for name in ("estimate", "order", "receipt")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        mart = procurement.sum_mart(procurement.stack_mart_sources(*tables))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = mart._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [step for step in plan.split("\n\n") if "hashpartitioning(document" in step and "item#" in step.split("hashpartitioning(")[1]]
    assert len([step for step in steps if "doc_date#" in step]) == 1
