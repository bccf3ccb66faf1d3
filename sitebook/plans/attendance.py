"""Gate attendance: events to shifts, intervals and headcounts.

Two ways to turn gate events into attendance are supported:

* by **shift** - each event gets a Morning/Evening shift and a work date; the
  latest entry and latest exit per person, shift and work date form a row;
* by **sequence** - each person's events in time order are paired (an exit
  closes the entry just before it), then pairs spanning two dates are cut at
  midnight.

People are identified by full name (last, first and middle name).  Org units
come from a tree flattened into ``' / '``-joined paths below chosen roots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebook.functions import (category_by_keywords, concat_strict, format_hhmm,
                                path_segment, path_tail, seconds_between,
                                time_of_day_seconds)
from sitebook.operators.hierarchy import hierarchy_paths, subtree_pairs
from sitebook.operators.intervals import pair_events, split_at_midnight
from sitebook.session import ensure_checkpoint_dir
from sitebook.sources.store import TableStore, default_store
from sitebook.sources.tables import read_tables, table_state

# Transaction types that count as gate passes, and the direction each means.
DIRECTIONS = {"Normal entry": "in", "Normal exit": "out"}

ROOTS = (1,)
SYSTEM_CODE = "SYS-NORTH"
PERIOD_START = dt.datetime(2025, 1, 1, 0, 0, 0)
PERIOD_END = dt.datetime(2025, 12, 31, 23, 59, 59)
AS_OF = dt.date(2026, 1, 1)
UNKNOWN = "Unknown"
LOCAL_OFFSET_HOURS = 3

# Job categories: lower-cased position name tested against these keywords in order.
CATEGORY_KEYWORDS = [
    ("managers", ["director", "manager", "head of", "chief"]),
    ("specialists", ["specialist", "engineer", "lead", "technician", "surveyor"]),
    ("line staff", ["foreman"]),
    ("workers", ["electrician", "welder", "fitter", "operator", "driver", "labourer", "worker",
                 "painter", "rigger", "guard", "storekeeper"]),
]
# Organisation-name keywords that mark the company's own workforce.
OWN_WORKFORCE_KEYWORDS = ["construction", "mechanical", "electrical", "logistics", "own workforce"]
# Organisation-name keywords that mark an outstaffing agency.
OUTSTAFF_KEYWORDS = ["outstaff", "staffing"]

# Day shift: entry time of day from 06:30:00 to 18:30:00 inclusive.
DAY_SHIFT_START = 6 * 3600 + 30 * 60
DAY_SHIFT_END = 18 * 3600 + 30 * 60

SOURCE_TABLES = ("gate_events", "people", "org_units")


# ------------------------------------------------------------- inputs ---

def _materialize(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared checkpoint folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def org_unit_paths(org_units: DataFrame, roots: Sequence[int] = ROOTS) -> DataFrame:
    """One row per unit below ``roots``: ``id, root_id, depth, path``."""
    return hierarchy_paths(org_units, roots).select("id", "root_id", "depth", "path")


def dedupe_events(gate_events: DataFrame) -> DataFrame:
    """One row per ``event_id``; re-sent copies carry identical values."""
    return gate_events.dropDuplicates(["event_id"])


def gate_passes(gate_events: DataFrame, system_code: str = SYSTEM_CODE,
                start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END,
                territory_type: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Normal entries and exits of one system and period as logged, copies included.

    The filters are plain column predicates so they reach the Parquet scan.
    """
    cond = ((F.col("system_code") == system_code)
            & F.col("moment").between(F.lit(start).cast("timestamp_ntz"),
                                      F.lit(end).cast("timestamp_ntz"))
            & F.col("transaction_type").isin(list(DIRECTIONS)))
    if territory_type is not None:
        cond = cond & (F.col("territory_type") == territory_type)
    direction = F.create_map(*[F.lit(x) for kv in DIRECTIONS.items() for x in kv])
    return gate_events.where(cond).select(
        "event_id", "moment", F.element_at(direction, F.col("transaction_type")).alias("direction"),
        "person_id", *extra)


def card_holders(people: DataFrame, paths: DataFrame) -> DataFrame:
    """People whose org unit has a path, with full name and org path."""
    persons = people.select(
        "person_id", "org_id", "position_name", "function_name",
        concat_strict("last_name", "first_name", "middle_name", sep=" ").alias("full_name"),
        F.when(F.col("outstaff") == 1, 1).otherwise(0).alias("outstaff"))
    org_paths = paths.select(F.col("id").alias("org_id"), "path")
    return persons.join(org_paths, "org_id").drop("org_id")


def gate_event_feed(gate_events: DataFrame, people: DataFrame, paths: DataFrame,
                    system_code: str = SYSTEM_CODE, start: dt.datetime = PERIOD_START,
                    end: dt.datetime = PERIOD_END, territory_type: str | None = None,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Normal entries and exits of one system and period with person and org data.

    Copies are removed after filtering (they are identical, so the order does
    not matter).  Events need a known person whose org unit has a path.
    ``extra`` columns of the log are kept.
    """
    events = dedupe_events(gate_passes(gate_events, system_code, start, end, territory_type, extra))
    return events.join(card_holders(people, paths), "person_id").select(
        "event_id", "moment", "direction", "person_id", "full_name", "position_name",
        "function_name", "path", "outstaff", *extra)


# --------------------------------------------------------------- shifts ---

def assign_shifts(feed: DataFrame) -> DataFrame:
    """Morning/Evening shift and work date; Evening exits count toward the day before."""
    hour = F.hour("moment")
    d = F.col("direction")
    shift = (F.when(d == "in", F.when(hour <= 16, "Morning").otherwise("Evening"))
             .otherwise(F.when(hour > 9, "Morning").otherwise("Evening")))
    day = F.to_date("moment")
    work_date = F.when((d == "out") & (shift == "Evening"), F.date_sub(day, 1)).otherwise(day)
    return feed.withColumn("shift", shift).withColumn("work_date", work_date)


SHIFT_KEYS = ["full_name", "position_name", "function_name", "path", "outstaff", "shift",
              "work_date"]


def with_unknowns(shifted: DataFrame) -> DataFrame:
    """Missing names, positions, functions and paths as 'Unknown'."""
    return shifted.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in
                                ("full_name", "position_name", "function_name", "path")})


def shift_rows(shifted: DataFrame) -> DataFrame:
    """Latest entry and exit per person, shift and work date, with error label and duration."""
    rows = with_unknowns(shifted).groupBy(*SHIFT_KEYS).agg(
        F.max(F.when(F.col("direction") == "in", F.col("moment"))).alias("entry"),
        F.max(F.when(F.col("direction") == "out", F.col("moment"))).alias("exit"))
    seconds = seconds_between("entry", "exit")
    return (rows.withColumn("error", F.when(F.col("entry").isNull(), "No entry")
                            .when(F.col("exit").isNull(), "No exit"))
            .withColumn("seconds", seconds)
            .withColumn("hhmm", F.when(F.col("seconds").isNotNull(), format_hhmm("seconds"))))


def shift_attendance(shifted: DataFrame) -> DataFrame:
    """``shift_rows`` with a yesterday flag and the table's mean hours.

    The table-wide values (newest work date, mean hours) are scalar
    subqueries: each is one aggregate, computed once and read by every row.
    """
    # The rows feed both the output and the table-wide scalars; checkpointing
    # them keeps the scalars from recomputing the grouping.
    rows = _materialize(shift_rows(shifted))
    wrapped = F.pmod(F.col("seconds"), F.lit(86400))
    clock_hours = F.floor(wrapped / 3600) + F.floor(F.pmod(wrapped, F.lit(3600)) / 60) / 60
    newest = rows.select(F.max("work_date")).scalar()
    mean_hours = rows.select(F.avg(clock_hours)).scalar()
    return rows.select(
        *SHIFT_KEYS, "entry", "exit", "error", "seconds", "hhmm",
        F.coalesce(F.col("work_date") == F.date_sub(newest, 1), F.lit(False))
        .alias("is_yesterday"),
        F.bround(mean_hours, 0).cast("long").alias("average_hours"))


# ------------------------------------------------------------ sequences ---

PAIR_COLUMNS = ["full_name", "entry_event_id", "exit_event_id", "entry", "exit",
                "position_name", "path", "outstaff"]


def pair_gate_events(feed: DataFrame) -> DataFrame:
    """Per full name, exits close the entry just before them; the rest are orphans."""
    return pair_events(feed).select(*PAIR_COLUMNS)


def split_intervals_at_midnight(pairs: DataFrame) -> DataFrame:
    out = split_at_midnight(pairs)
    return out.select("full_name", "entry_event_id", "exit_event_id", "part", "entry", "exit",
                      "position_name", "path", "outstaff")


def sequence_rows(split: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Error label, duration, day/night shift, date and yesterday flag per interval part."""
    entry, exit_ = F.col("entry"), F.col("exit")
    seconds = seconds_between(entry, exit_)
    tod = time_of_day_seconds(entry)
    shift = F.when(tod.between(DAY_SHIFT_START, DAY_SHIFT_END), "day").otherwise("night")
    yesterday = F.lit(as_of - dt.timedelta(days=1))
    return (split
            .withColumn("error", F.when(entry.isNull(), "No entry")
                        .when(exit_.isNull(), "No exit").otherwise(""))
            .withColumn("seconds", seconds)
            .withColumn("hours", F.col("seconds") / 3600.0)
            .withColumn("hhmm", F.when(F.col("seconds").isNotNull(), format_hhmm("seconds")))
            .withColumn("work_date", F.coalesce(F.to_date(entry), F.to_date(exit_)))
            .withColumn("shift", F.coalesce(shift, F.lit("night")))
            .withColumn("is_yesterday", F.coalesce(F.to_date(entry) == yesterday, F.lit(False))))


def sequence_attendance(split: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``sequence_rows`` with the mean hours of all of them."""
    # Materialized once: the mean would otherwise recompute the pairing.
    rows = _materialize(sequence_rows(split, as_of))
    return rows.select(
        "full_name", "entry_event_id", "exit_event_id", "part", "position_name", "path",
        "outstaff", "work_date", "entry", "exit", "error", "seconds", "hours", "hhmm",
        rows.select(F.avg("hours")).scalar().alias("average_hours"), "shift", "is_yesterday")


# ---------------------------------------------------------------- views ---

def job_category(position) -> F.Column:
    return category_by_keywords(position, CATEGORY_KEYWORDS, default="")


def with_job_category(rows: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Add ``category`` from the position keywords; an exact directory entry wins.

    ``directory`` has ``position`` and ``category``; positions are matched
    lower-cased and trimmed, and an empty directory category does not
    override the keywords.
    """
    by_keywords = job_category("position_name")
    if directory is None:
        return rows.withColumn("category", by_keywords)
    lookup = (directory.select(
        F.lower(F.trim("position")).alias("_position"), F.col("category").alias("_listed"))
        .where(F.col("_position").isNotNull()).dropDuplicates(["_position"]))
    joined = rows.join(lookup, F.lower(F.trim(F.col("position_name"))) == F.col("_position"),
                       "left")
    return joined.withColumn(
        "category", F.coalesce(F.when(F.col("_listed") != "", F.col("_listed")), by_keywords)
    ).drop("_position", "_listed")


def _contains_any(c: F.Column, words: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(c.contains(w), F.lit(False))
    return cond


def attendance_view(shift_rows: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS,
                    directory: DataFrame | None = None) -> DataFrame:
    """Yesterday's shift attendance with org parts, category, workforce type and local times.

    ``directory`` optionally lists job titles with a fixed category.
    """
    rows = with_job_category(shift_rows.where(F.col("is_yesterday")), directory)
    org = path_segment("path", 2)
    lower_org = F.lower(org)
    workforce = (F.when(_contains_any(lower_org, OWN_WORKFORCE_KEYWORDS), "own")
                 .when(_contains_any(lower_org, OUTSTAFF_KEYWORDS), "outstaff")
                 .otherwise("subcontractor"))
    shift_back = F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    entry_local = F.col("entry") - shift_back
    return rows.select(
        "full_name", "shift", "work_date",
        F.trim(path_segment("path", 1)).alias("site"), org.alias("org"),
        path_tail("path", 3, 5).alias("section"),
        "category",
        workforce.alias("workforce_type"),
        F.coalesce(F.col("path").endswith("Dismissed"), F.lit(False)).alias("dismissed"),
        entry_local.alias("entry_local"), (F.col("exit") - shift_back).alias("exit_local"),
        F.year(entry_local).alias("entry_year"),
        F.col("error").isNotNull().alias("failed_check"),
        "position_name", "function_name", "outstaff", "path")


def attendance_extract(sequence_rows: DataFrame) -> DataFrame:
    """Yesterday's sequence attendance with trimmed org parts and workforce type."""
    rows = sequence_rows.where(F.col("is_yesterday"))
    org = F.trim(path_segment("path", 2))
    workforce = (F.when(_contains_any(F.lower(org), OWN_WORKFORCE_KEYWORDS), "own")
                 .when(F.col("outstaff") == 1, "outstaff").otherwise("subcontractor"))
    return rows.select(
        "entry_event_id", "exit_event_id", "part", "full_name",
        F.trim(path_segment("path", 1)).alias("site"), org.alias("org"),
        F.trim(path_segment("path", 3)).alias("section"),
        workforce.alias("workforce_type"), job_category("position_name").alias("category"),
        "shift", "work_date", "entry", "exit", "error", "hhmm", "hours")


def _ranked_sites(counts: DataFrame, measure: str) -> DataFrame:
    """Add the site's total of ``measure`` and the dense rank of sites by it."""
    site_totals = counts.groupBy("site").agg(F.sum(measure).cast("long").alias("site_total"))
    ranked = site_totals.withColumn("site_rank", F.dense_rank().over(
        Window.orderBy(F.col("site_total").desc(), F.col("site").asc())))
    return counts.join(ranked, "site")


def site_headcount(view: DataFrame) -> DataFrame:
    counts = view.groupBy("site", "workforce_type", "shift").agg(
        F.count_distinct("full_name").alias("people"))
    return _ranked_sites(counts, "people").select(
        "site", "workforce_type", "shift", "people", "site_total",
        F.col("site_rank").cast("int"))


def failed_gate_checks(view: DataFrame) -> DataFrame:
    counts = view.groupBy("site", "workforce_type", "shift").agg(
        F.count_if(F.col("failed_check")).alias("failures"))
    return _ranked_sites(counts, "failures").select(
        "site", "workforce_type", "shift", "failures", "site_total",
        F.col("site_rank").cast("int"))


# ------------------------------------------------------------- analysis ---

def late_gate_events(gate_events: DataFrame, min_delay_seconds: int = 86400) -> DataFrame:
    """Events that reached the log more than ``min_delay_seconds`` after they happened."""
    late = gate_events.where(
        F.col("received_at") > F.col("moment") + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), F.lit(min_delay_seconds)))
    return dedupe_events(late.select("event_id", "moment", "received_at", "person_id",
                                     "system_code")).withColumn(
        "delay_seconds", seconds_between("moment", "received_at"))


def approx_daily_visitors(gate_events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct card holders per system and day from mergeable HLL sketches.

    Sketches are built map-side and merged in the shuffle, so no distinct
    person list is ever shuffled or held per group.  With ``lg_config_k``
    16 the relative standard error is about 0.4%, and small groups stay in
    the sketch's exact coupon mode.
    """
    rows = gate_events.where(F.col("transaction_type").isin(list(DIRECTIONS))
                             & F.col("person_id").isNotNull())
    return (rows.groupBy("system_code", F.to_date("moment").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k))
                 .alias("visitors")))


def site_of(path_col: str = "path") -> F.Column:
    return F.trim(path_segment(path_col, 1))


def visit_duration_quantiles(sequence_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of complete visit hours per site and month."""
    rows = sequence_rows.where(F.col("entry").isNotNull() & F.col("exit").isNotNull())
    return (rows.groupBy(site_of().alias("site"), F.trunc("work_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
                 F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours")))


def monthly_hours_by_site(sequence_rows: DataFrame) -> DataFrame:
    rows = sequence_rows.where(F.col("entry").isNotNull() & F.col("exit").isNotNull())
    return (rows.groupBy(site_of().alias("site"), F.trunc("work_date", "month").alias("month"),
                         "shift")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.count_distinct("full_name").alias("people"),
                 F.sum("hours").alias("hours")))


def org_subtree_headcount(feed: DataFrame, paths_with_chain: DataFrame,
                          people: DataFrame) -> DataFrame:
    """Distinct people with feed events per unit's subtree, and in the unit itself.

    ``feed`` needs only ``person_id``.  It is reduced to distinct cards before
    any join, so a busy card contributes one row.
    """
    present = (feed.select("person_id").distinct()
               .join(people.select("person_id", "org_id"), "person_id"))
    # Each card holder has one unit, so counts per unit add up to those of the units above.
    own = present.groupBy("org_id").agg(F.count_distinct("person_id").alias("own_people"))
    in_subtree = (subtree_pairs(paths_with_chain).withColumnRenamed("id", "org_id").join(own, "org_id")
                  .groupBy("ancestor").agg(F.sum("own_people").alias("people")))
    units = paths_with_chain.select("id", "path", "depth")
    return (units.join(in_subtree, units["id"] == in_subtree["ancestor"], "left")
            .join(own, units["id"] == own["org_id"], "left")
            .select("id", "path", "depth",
                    F.coalesce("people", F.lit(0)).cast("long").alias("people"),
                    F.coalesce("own_people", F.lit(0)).cast("long").alias("own_people")))


def people_on_site(feed: DataFrame) -> DataFrame:
    """Card holders still inside: their last normal gate event of the period is an entry.

    One row per site with the count and the newest such entry.
    """
    last = feed.groupBy("person_id").agg(
        F.max_by(F.struct("direction", "moment", "path"), F.struct("moment", "event_id"))
        .alias("e"))
    inside = last.where(F.col("e.direction") == "in")
    return (inside.groupBy(site_of("e.path").alias("site"))
            .agg(F.count(F.lit(1)).alias("people"), F.max("e.moment").alias("latest_entry")))


def last_passes(passes: DataFrame) -> DataFrame:
    """The last event of each card by time, then event id.

    Tasks reduce their own events first, so a busy card costs one row per task
    in the shuffle.
    """
    event = F.struct("event_id", "moment", "direction")
    return (passes.groupBy("person_id")
            .agg(F.max_by(event, F.struct("moment", "event_id")).alias("e")).select("person_id", "e.*"))


def shared_full_names(people: DataFrame) -> DataFrame:
    """Full names held by at least two card holders, with their ids in order."""
    named = people.select(
        concat_strict("last_name", "first_name", "middle_name", sep=" ").alias("full_name"),
        "person_id").where(F.col("full_name").isNotNull())
    return (named.groupBy("full_name")
            .agg(F.count_distinct("person_id").alias("holders"),
                 F.array_sort(F.collect_set("person_id")).alias("person_ids"))
            .where(F.col("holders") >= 2))


# ------------------------------------------------------------------ jobs ---

def _inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, *SOURCE_TABLES)


_PATHS_WRITTEN: dict[tuple, str] = {}


def paths_table(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                refresh: bool = False) -> DataFrame:
    """The org paths (with ancestor chains) of ``source_dir`` as a written table.

    The tree is flattened and written once per application and source folder,
    and again when the source's files change (or with ``refresh``); the attendance jobs then read that table.
    """
    store = store or default_store(spark)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), store.root,
           table_state(spark, source_dir, "org_units"))
    if refresh or key not in _PATHS_WRITTEN:
        nodes = _inputs(spark, source_dir)["org_units"]
        _PATHS_WRITTEN[key] = store.replace("org_unit_paths", hierarchy_paths(nodes, ROOTS))
    return spark.read.parquet(_PATHS_WRITTEN[key])


def feed_for(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    t = _inputs(spark, source_dir)
    return gate_event_feed(t["gate_events"], t["people"], paths_table(spark, source_dir), **options)


def yesterday_shifts_for(spark, source_dir) -> DataFrame:
    """The rows of ``shift_attendance`` that have its yesterday flag.

    The newest work date comes from one row per card; then only the events
    around the day before it are grouped.
    """
    t = _inputs(spark, source_dir)
    holders = card_holders(t["people"], paths_table(spark, source_dir))
    newest = (assign_shifts(gate_passes(t["gate_events"])).groupBy("person_id")
              .agg(F.max("work_date").alias("newest"))
              .join(holders, "person_id", "left_semi").agg(F.max("newest")).first()[0])
    day = (newest or PERIOD_START.date()) - dt.timedelta(days=1)
    # A work date ends with the exits of the next morning.
    start = dt.datetime.combine(day, dt.time())
    feed = feed_for(spark, source_dir, start=max(start, PERIOD_START),
                    end=min(start + dt.timedelta(days=2), PERIOD_END))
    return shift_rows(assign_shifts(feed).where(F.col("work_date") == F.lit(day))).withColumn("is_yesterday", F.lit(True))


def yesterday_sequences_for(spark, source_dir, as_of: dt.date = AS_OF) -> DataFrame:
    """Interval parts of the events since two days before ``as_of``.

    A part that begins yesterday belongs to an entry of yesterday or the day
    before, and only the next event decides how that entry is paired.
    """
    start = dt.datetime.combine(as_of - dt.timedelta(days=2), dt.time())
    return sequence_rows(split_intervals_at_midnight(pair_gate_events(
        feed_for(spark, source_dir, start=max(start, PERIOD_START)))), as_of)


def shift_rows_for(spark, source_dir) -> DataFrame:
    return shift_attendance(assign_shifts(feed_for(spark, source_dir)))


def split_for(spark, source_dir) -> DataFrame:
    return split_intervals_at_midnight(pair_gate_events(feed_for(spark, source_dir)))


def sequence_rows_for(spark, source_dir) -> DataFrame:
    return sequence_attendance(split_for(spark, source_dir))


def org_unit_paths_job(spark, source_dir):
    """Flattens the org tree, writes it as an atomic replace and returns it."""
    return paths_table(spark, source_dir, refresh=True).select("id", "root_id", "depth", "path")


def gate_event_feed_job(spark, source_dir):
    return feed_for(spark, source_dir)


def assign_shifts_job(spark, source_dir):
    return assign_shifts(feed_for(spark, source_dir)).select(
        "event_id", "direction", "moment", "shift", "work_date")


def shift_attendance_job(spark, source_dir):
    """Writes the shift attendance table as an atomic replace and returns it."""
    return default_store(spark).replace_and_read("shift_attendance",
                                                 shift_rows_for(spark, source_dir))


def pair_gate_events_job(spark, source_dir):
    return pair_gate_events(feed_for(spark, source_dir))


def split_intervals_at_midnight_job(spark, source_dir):
    return split_for(spark, source_dir)


def sequence_attendance_job(spark, source_dir):
    """Writes the sequence attendance table as an atomic replace and returns it."""
    return default_store(spark).replace_and_read("sequence_attendance",
                                                 sequence_rows_for(spark, source_dir))


def attendance_nightly_load_job(spark, source_dir):
    """Rebuilds the org paths, then both attendance tables from them; returns the row count of each.

    Every table is an atomic replace, so a stopped load can simply be run again.
    """
    paths = paths_table(spark, source_dir, refresh=True)
    written = default_store(spark).replace_many({"shift_attendance": shift_rows_for(spark, source_dir),
                                                 "sequence_attendance": sequence_rows_for(spark, source_dir)})
    counts = [table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, table in {"org_unit_paths": paths, **written}.items()]
    return counts[0].union(counts[1]).union(counts[2])


def attendance_view_job(spark, source_dir):
    return attendance_view(yesterday_shifts_for(spark, source_dir))


def attendance_extract_job(spark, source_dir):
    return attendance_extract(yesterday_sequences_for(spark, source_dir))


def site_headcount_job(spark, source_dir):
    return site_headcount(attendance_view(yesterday_shifts_for(spark, source_dir)))


def failed_gate_checks_job(spark, source_dir):
    return failed_gate_checks(attendance_view(yesterday_shifts_for(spark, source_dir)))


def dedupe_gate_events_job(spark, source_dir):
    """Writes the deduplicated log as an atomic replace and returns it."""
    events = _inputs(spark, source_dir)["gate_events"]
    return default_store(spark).replace_and_read("gate_events_deduped", dedupe_events(events))


def late_gate_events_job(spark, source_dir):
    return late_gate_events(_inputs(spark, source_dir)["gate_events"])


def approx_daily_visitors_job(spark, source_dir):
    return approx_daily_visitors(_inputs(spark, source_dir)["gate_events"])


def visit_duration_quantiles_job(spark, source_dir):
    return visit_duration_quantiles(sequence_rows(split_for(spark, source_dir)))


def monthly_hours_by_site_job(spark, source_dir):
    return monthly_hours_by_site(sequence_rows(split_for(spark, source_dir)))


def org_subtree_headcount_job(spark, source_dir):
    t = _inputs(spark, source_dir)
    paths = paths_table(spark, source_dir)
    return org_subtree_headcount(gate_passes(t["gate_events"]), paths, t["people"])


def people_on_site_job(spark, source_dir):
    t = _inputs(spark, source_dir)
    holders = card_holders(t["people"], paths_table(spark, source_dir))
    return people_on_site(last_passes(gate_passes(t["gate_events"])).join(holders, "person_id"))


def shared_full_names_job(spark, source_dir):
    return shared_full_names(_inputs(spark, source_dir)["people"])
