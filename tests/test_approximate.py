"""Approximate aggregates checked against exact brute-force values."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitebook.plans import attendance


def test_daily_visitors_within_five_percent_and_exact_when_small(spark, sf001):
    events = spark.read.parquet(f"{sf001}/gate_events.parquet")
    approx = attendance.approx_daily_visitors(events)
    exact = (events.where(F.col("transaction_type").isin("Normal entry", "Normal exit")
                          & F.col("person_id").isNotNull())
             .groupBy("system_code", F.to_date("moment").alias("day"))
             .agg(F.count_distinct("person_id").alias("exact")))
    rows = approx.join(exact, ["system_code", "day"], "full").collect()
    assert rows and all(r.visitors is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.visitors == r.exact
        else:
            assert abs(r.visitors - r.exact) <= 0.05 * r.exact


def _within_rank(values: list[float], q: float, chosen: float) -> bool:
    n = len(values)
    below = sum(v < chosen for v in values)
    upto = sum(v <= chosen for v in values)
    slack = 0.01 * n + 1
    return below <= q * n + slack and upto >= q * n - slack


def test_visit_quantiles_are_within_one_percent_of_rank(spark, sf001):
    seq = attendance.sequence_rows_for(spark, sf001)
    quantiles = {(r.site, r.month): r for r in attendance.visit_duration_quantiles(seq).collect()}
    complete = seq.where("entry IS NOT NULL AND exit IS NOT NULL").select(
        F.trim(F.split_part(F.coalesce("path", F.lit("")), F.lit("/"), F.lit(1))).alias("site"),
        F.trunc("work_date", "month").alias("month"), "hours").collect()
    groups: dict = {}
    for r in complete:
        groups.setdefault((r.site, r.month), []).append(r.hours)
    assert set(groups) == set(quantiles)
    for key, hours in groups.items():
        q = quantiles[key]
        assert q.visits == len(hours)
        assert _within_rank(hours, 0.5, q.p50_hours) and _within_rank(hours, 0.9, q.p90_hours)
