"""Holidays in the calendar, demand on them, and estimated durations (all trips are made up for the test)."""

import datetime as dt
from collections import Counter

import numpy as np

from tests.rows import raw_frame, row
from tripyard.operators.cleaning import to_facts
from tripyard.operators.dimensions import dim_date
from tripyard.operators.durations import estimate_trip_minutes
from tripyard.operators.holidays import holiday_demand, mark_holidays

IN_2024 = ["01-01", "01-15", "02-19", "05-27", "06-19", "07-04", "09-02", "10-14", "11-11", "11-28", "12-25"]
IN_2020 = ["01-01", "01-20", "02-17", "05-25", "07-04", "09-07", "10-12", "11-11", "11-26", "12-25"]


def trip(start, minutes=10, **changes):
    name = f"green_tripdata_{start:%Y-%m}.parquet"
    return row(source_file=name, lpep_pickup_datetime=start, lpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **changes)


def test_holidays_of_two_years(spark):
    marked = mark_holidays(dim_date(spark)).where("is_holiday AND year IN (2020, 2024)").collect()
    assert {str(r.full_date) for r in marked} == {f"2024-{d}" for d in IN_2024} | {f"2020-{d}" for d in IN_2020}
    assert mark_holidays(dim_date(spark)).columns == dim_date(spark).columns


def test_holidays_against_the_days_around_them(spark):
    random = np.random.default_rng(5)
    # From the second day of 2024 to mid October, with few trips, so that many days have none.
    first, last = dt.date(2024, 1, 2), dt.date(2024, 10, 14)
    days = [first, last - dt.timedelta(days=1)] + [first + dt.timedelta(days=int(n)) for n in random.integers(0, 286, 250)]
    facts = to_facts(raw_frame(spark, [trip(dt.datetime(d.year, d.month, d.day, 12)) for d in days]))
    last, trips = max(days), Counter(days)
    holidays = {dt.date.fromisoformat(f"2024-{d}") for d in IN_2024}
    want = {}
    for day in holidays:
        if first <= day <= last:
            around = [day + dt.timedelta(days=n) for n in (-28, -21, -14, -7, 7, 14, 21, 28)]
            around = [trips[d] for d in around if first <= d <= last and d not in holidays]
            usual = sum(around) / len(around) if around else None
            want[day] = (trips[day], usual, (trips[day] - usual) * 100 / usual if usual else None)
    got = {r.day: tuple(r)[1:] for r in holiday_demand(facts, mark_holidays(dim_date(spark))).collect()}
    assert got == want and len(got) >= 6


def test_a_lone_holiday_has_nothing_usual(spark):
    facts = to_facts(raw_frame(spark, [trip(dt.datetime(2024, 7, 4, 12))]))
    calendar = mark_holidays(dim_date(spark))
    assert [tuple(r) for r in holiday_demand(facts, calendar).collect()] == [(dt.date(2024, 7, 4), 1, None, None)]
    assert holiday_demand(facts.limit(0), calendar).collect() == []


def test_durations_come_from_earlier_months(spark):
    early = [trip(dt.datetime(2024, 1, 10, 8, n), minutes=20 + n % 3) for n in range(40)]  # busy mornings
    early += [trip(dt.datetime(2024, 1, 10, 22, n), minutes=8) for n in range(50)]
    now = [trip(dt.datetime(2024, 2, 7, 8), 50), trip(dt.datetime(2024, 2, 7, 22), 50), trip(dt.datetime(2024, 2, 7, 4), 50), trip(dt.datetime(2024, 2, 7, 5), 50, trip_distance=40.0)]
    estimated = {r.pickup_time_key: r.estimated_minutes for r in estimate_trip_minutes(to_facts(raw_frame(spark, early + now))).collect()}
    pace = (sum(20 + n % 3 for n in range(40)) + 400) / 180
    assert estimated == {800: 21.0, 2200: 8.0, 400: 8.0, 500: 40 * pace}


def test_durations_without_history(spark):
    rows = [trip(dt.datetime(2024, 1, 10, 8), trip_distance=4.0), trip(dt.datetime(2024, 1, 10, 9), trip_distance=0.001)]
    facts = to_facts(raw_frame(spark, rows))
    assert {(r.trip_distance_miles, r.estimated_minutes) for r in estimate_trip_minutes(facts).collect()} == {(4.0, 20.0), (0.0, 1.0)}
    assert estimate_trip_minutes(facts.limit(0)).collect() == []
