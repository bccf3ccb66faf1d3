"""What complete visits (an entry and the exit that closes it) say about duties, crowds and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitebook.functions import seconds_between
from sitebook.operators.intervals import neighbours, pair_events, running_count, split_at_midnight
from sitebook.plans.attendance import feed_for, site_of
from sitebook.plans.wearables import activity_by_assignment
from sitebook.sources.tables import read_tables

SHORT_ABSENCE_SECONDS = 4 * 3600


def complete_visits(feed: DataFrame, *attrs: str) -> DataFrame:
    """Visits with both sides: full_name, entry_event_id, entry, exit and ``attrs`` of the entry event."""
    pairs = pair_events(feed, attrs=attrs)
    return pairs.where(F.col("entry").isNotNull() & F.col("exit").isNotNull()).drop("exit_event_id")


def duty_periods(visits: DataFrame, absence: int = SHORT_ABSENCE_SECONDS) -> DataFrame:
    """Visits joined over absences of up to ``absence`` seconds, with the rest before each duty.

    Visits of one person never overlap, so the exit before a visit is the latest so far.
    Duties are numbered by a running count over days, so a card with very many
    visits is spread over tasks.
    """
    day, order = F.to_date("entry"), ["entry", "entry_event_id"]
    rest = seconds_between("_prev.exit", "entry")
    rows = (neighbours(visits, "full_name", order, ["exit"], day)
            .withColumn("rest", F.when(F.col("_prev").isNull() | (rest > absence), F.coalesce(rest, F.lit(-1))))
            .select("full_name", *order, "exit", "rest"))
    rows = running_count(rows, "full_name", order, F.col("rest").isNotNull(), day, "duty")
    return rows.groupBy("full_name", "duty").agg(
        F.min("entry").alias("duty_start"), F.max("exit").alias("duty_end"), F.count("*").alias("visits"),
        F.sum(seconds_between("entry", "exit")).alias("on_site_seconds"),
        F.nullif(F.max("rest"), F.lit(-1)).alias("rest_seconds")).drop("duty")


def site_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Most people on site at one moment, and since when, for each site and date.

    Entries and exits are summed per second before they are added up in time
    order, so a site's day has at most 86,400 rows however busy it is.
    """
    site = F.coalesce(site_of(), F.lit(""))
    last_day = F.to_date(F.col("exit") - F.expr("INTERVAL 1 MICROSECOND"))
    days = (visits.where("exit > entry").select(
        site.alias("site"), "full_name", "entry", "exit",
        F.explode(F.sequence(F.to_date("entry"), last_day)).alias("work_date")))
    midnight = F.col("work_date").cast("timestamp_ntz")
    days = days.select("site", "work_date", "full_name", F.greatest("entry", midnight).alias("start"),
                       F.when(F.to_date("exit") == F.col("work_date"), F.col("exit")).alias("end"))
    people = days.groupBy("site", "work_date").agg(F.count_distinct("full_name").alias("people"))
    steps = days.select("site", "work_date", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))))).where("moment is not null")
    steps = steps.groupBy("site", "work_date", "moment").agg(F.sum("change").alias("change"))
    of_day = Window.partitionBy("site", "work_date")
    level = F.sum("change").over(of_day.orderBy("moment"))
    peaks = (steps.withColumn("level", level).withColumn("peak", F.max("level").over(of_day)).where("level = peak")
             .groupBy("site", "work_date").agg(F.max("peak").alias("peak"), F.min("moment").alias("peak_from")))
    return people.join(peaks, ["site", "work_date"]).select("site", "work_date", "people", "peak", "peak_from")


def cross_site_hours(visits: DataFrame, gate_sites: DataFrame) -> DataFrame:
    """Monthly hours and people of each home site behind the gates of every site.

    ``visits`` carry the ``territory_id`` of the entry's gate, ``gate_sites``
    names the ``site`` of each; a gate without a site counts under NULL.
    """
    parts = split_at_midnight(visits).select(
        F.coalesce(site_of(), F.lit("")).alias("home_site"), "full_name", "territory_id",
        F.trunc(F.to_date("entry"), "month").alias("month"), (seconds_between("entry", "exit") / 3600.0).alias("hours"))
    sites = gate_sites.select("territory_id", F.col("site").alias("gate_site"))
    away = F.coalesce(F.col("gate_site") != F.col("home_site"), F.lit(False))
    return (parts.join(sites, "territory_id", "left").groupBy("home_site", "gate_site", "month")
            .agg(F.count_distinct("full_name").alias("people"), F.sum("hours").alias("hours"))
            .select("home_site", "gate_site", "month", away.alias("away"), "people", "hours"))


def watch_time_on_site(activity: DataFrame, visits: DataFrame) -> DataFrame:
    """Recorded activity beside the time between the gates, per person and day with a watch.

    Both sides have one row per person and day before they are joined.
    """
    worn = activity.groupBy("work_date", "employee_id").agg(
        F.max("work_seconds").alias("work_seconds"), F.max("total_seconds").alias("total_seconds"))
    present = visits.groupBy(F.to_date("entry").alias("work_date"), F.col("person_id").alias("employee_id")).agg(
        F.count("*").alias("visits"), F.sum(seconds_between("entry", "exit")).alias("on_site_seconds"))
    on_site = F.when(F.col("on_site_seconds") != 0, F.col("on_site_seconds"))
    return (worn.join(present, ["work_date", "employee_id"], "left").fillna(0, ["visits", "on_site_seconds"])
            .select("work_date", "employee_id", "work_seconds", "total_seconds", "visits", "on_site_seconds",
                    (on_site - F.col("total_seconds")).alias("unrecorded_seconds"),
                    (F.col("work_seconds") / on_site).alias("work_share")))


# ------------------------------------------------------------------ jobs ---

def duty_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duty_periods(complete_visits(feed_for(spark, source_dir)))


def site_peak_occupancy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return site_peak_occupancy(complete_visits(feed_for(spark, source_dir), "path"))


def watch_time_on_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "watch_assignments", "activity_log", "people")
    return watch_time_on_site(activity_by_assignment(t["watch_assignments"], t["activity_log"], t["people"]),
                              complete_visits(feed_for(spark, source_dir), "person_id"))
