"""Ordered classification rules compiled to column expressions.

A rule set is configuration data: rows of ``(rule_id, rule_set, priority,
label, tests)`` where each test is ``(column, op, values, allow_null)``.  The
rules are read once on the driver (the table is small),
then compiled into a single ``CASE WHEN`` chain, so labelling a line
is a narrow projection: no join and no shuffle, whatever the line count.

Test semantics:

* ``eq``  - the value equals ``values[0]``;
* ``in``  - the value equals some element of ``values``;
* ``ne``  - the value equals no element of ``values``;
* a NULL value passes only tests with ``allow_null`` true;
* comparisons are exact (binary): case, spaces and Unicode count;
* the first passing rule by ascending priority wins; no pass gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleTest:
    column: str
    op: str
    values: tuple[str, ...]
    allow_null: bool


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_set: str
    priority: int
    label: str
    tests: tuple[RuleTest, ...]


def load_rules(rules_df: DataFrame, rule_set: str | None = None) -> list[Rule]:
    """Read a rule table to the driver; it is configuration and does not grow with the data."""
    df = rules_df if rule_set is None else rules_df.where(F.col("rule_set") == rule_set)
    rules = []
    for r in df.collect():
        tests = tuple(
            RuleTest(t["column"], t["op"], tuple(v for v in (t["values"] or []) if v is not None),
                     bool(t["allow_null"]))
            for t in (r["tests"] or [])
        )
        rules.append(Rule(int(r["rule_id"]), r["rule_set"], int(r["priority"]), r["label"], tests))
    return sorted(rules, key=lambda x: (x.priority, x.rule_id))


def test_expr(test: RuleTest, value: Column) -> Column:
    if test.op == "eq":
        cmp = value == F.lit(test.values[0]) if test.values else F.lit(False)
    elif test.op == "in":
        cmp = value.isin(list(test.values)) if test.values else F.lit(False)
    elif test.op == "ne":
        cmp = ~value.isin(list(test.values)) if test.values else F.lit(True)
    else:
        raise ValueError(f"unknown rule test op {test.op!r}")
    if test.allow_null:
        return value.isNull() | cmp
    return value.isNotNull() & cmp


def rule_matches(rule: Rule, value_of: Callable[[str], Column]) -> Column:
    """True when every test of ``rule`` passes (a rule without tests always passes)."""
    cond = F.lit(True)
    for t in rule.tests:
        cond = cond & test_expr(t, value_of(t.column))
    return cond


def first_match(rules: list[Rule], value_of: Callable[[str], Column],
                result: Callable[[Rule], Column] | None = None) -> Column:
    """CASE chain returning ``result(rule)`` of the first passing rule, else NULL."""
    result = result or (lambda r: F.lit(r.label))
    expr = None
    for rule in rules:
        cond = rule_matches(rule, value_of)
        expr = F.when(cond, result(rule)) if expr is None else expr.when(cond, result(rule))
    return expr if expr is not None else F.lit(None)


def column_lookup(overrides: Mapping[str, Column] | None = None) -> Callable[[str], Column]:
    """Map a rule's column name to the expression its tests compare against."""
    overrides = dict(overrides or {})
    return lambda name: overrides.get(name, F.col(name))


def label_lines(lines: DataFrame, rules: list[Rule], out_col: str = "cost_centre",
                overrides: Mapping[str, Column] | None = None) -> DataFrame:
    """Add the label of the first passing rule as ``out_col`` (string)."""
    expr = first_match(rules, column_lookup(overrides))
    return lines.withColumn(out_col, expr.cast("string"))


def matched_rule_ids(rules: list[Rule], value_of: Callable[[str], Column]) -> Column:
    """Ids of all rules a line passes, in priority order (the first one labels it)."""
    ids = [F.when(rule_matches(r, value_of), F.lit(r.rule_id).cast("long")) for r in rules]
    return F.filter(F.array(*ids), lambda x: x.isNotNull())


def rule_usage(lines: DataFrame, rules: list[Rule],
               overrides: Mapping[str, Column] | None = None) -> DataFrame:
    """Per rule: lines matching it alone, and lines it labels as first match.

    Every line is tested against each rule once, giving the ids of the rules
    it passes in priority order; exploding that short list (never longer than
    the rule set) and counting per rule gives both figures in one small
    aggregation.  The result has one row per rule, zeros included.
    """
    spark = lines.sparkSession
    meta = spark.createDataFrame(
        [(r.rule_id, r.rule_set, r.priority, r.label) for r in rules],
        "rule_id bigint, rule_set string, priority int, label string")
    if not rules:
        return meta.select("*", F.lit(0).cast("long").alias("matching"),
                           F.lit(0).cast("long").alias("labelled"),
                           F.lit(False).alias("shadowed"))
    hits = (lines.select(F.posexplode(matched_rule_ids(rules, column_lookup(overrides)))
                         .alias("pos", "rule_id"))
            .groupBy("rule_id").agg(F.count(F.lit(1)).alias("matching"),
                                    F.count_if(F.col("pos") == 0).alias("labelled")))
    usage = meta.join(F.broadcast(hits), "rule_id", "left").select(
        "rule_id", "rule_set", "priority", "label",
        F.coalesce("matching", F.lit(0)).cast("long").alias("matching"),
        F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"))
    return usage.withColumn("shadowed", (F.col("matching") > 0) & (F.col("labelled") == 0))
