"""Duties and crowds on made-up visits with known answers, and one very busy card."""

from __future__ import annotations

import datetime as dt
import random

from sitebook.plans import visits

DDL = "full_name string, entry_event_id long, entry timestamp_ntz, exit timestamp_ntz, path string"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{text}:00")


def test_duties_join_short_absences(spark):
    rows = [("A", 1, at("01 08:00"), at("01 12:00"), "S"), ("A", 2, at("01 13:00"), at("01 18:00"), "S"),
            ("A", 3, at("01 22:30"), at("01 23:00"), "S"), ("a", 4, at("01 08:00"), at("03 08:00"), None)]
    got = sorted(map(tuple, visits.duty_periods(spark.createDataFrame(rows, DDL)).collect()))
    assert got == [("A", at("01 08:00"), at("01 18:00"), 2, 32400, None), ("A", at("01 22:30"), at("01 23:00"), 1, 1800, 16200),
                   ("a", at("01 08:00"), at("03 08:00"), 1, 172800, None)]


def test_duties_of_a_busy_card_equal_a_plain_loop(spark):
    rng, rows, expected = random.Random(4), [], []
    for name, n in (("busy", 3000), ("calm", 40)):
        now = dt.datetime(2025, 1, 1)
        for i in range(n):
            start = now + dt.timedelta(minutes=rng.choice((0, 5, 239, 240, 241, 600)))
            now = start + dt.timedelta(minutes=rng.choice((0, 30, 400, 3000) if i % 50 == 0 else (0, 30, 60)))
            rows.append((name, i, start, now, "S"))
            rest = None if i == 0 else (start - expected[-1][2]).total_seconds()
            if rest is None or rest > 14400:
                expected.append([name, start, now, 0, 0, rest])
            duty = expected[-1]
            duty[2], duty[3], duty[4] = now, duty[3] + 1, duty[4] + (now - start).total_seconds()
    rng.shuffle(rows)
    got = visits.duty_periods(spark.createDataFrame(rows, DDL).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_peak_occupancy(spark):
    rows = [("A", 1, at("01 08:00"), at("01 12:00"), "S / x"), ("B", 2, at("01 11:00"), at("01 15:00"), "S"),
            ("C", 3, at("01 12:00"), at("01 13:00"), " S /y"), ("D", 4, at("02 20:00"), at("04 00:00"), None),
            ("E", 5, at("01 09:00"), at("01 09:00"), "S")]
    got = sorted(map(tuple, visits.site_peak_occupancy(spark.createDataFrame(rows, DDL)).collect()))
    day = dt.date(2025, 3, 1)
    assert got == [("", dt.date(2025, 3, 2), 1, 1, at("02 20:00")), ("", dt.date(2025, 3, 3), 1, 1, at("03 00:00")),
                   ("S", day, 3, 2, at("01 11:00"))]
    assert visits.site_peak_occupancy(spark.createDataFrame([], DDL)).count() == 0
