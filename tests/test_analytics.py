"""Analytical queries over a few trips, with every result row worked by hand (all trips are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import raw_frame, row
from tripyard.operators import analytics, quality
from tripyard.operators.cleaning import to_facts
from tripyard.plans.warehouse import Warehouse

# Two zones share a name, zone 132 is an airport, and 900 is in no lookup.
ZONES = [(74, "Bronx", "Hill", "Boro Zone"), (75, "Bronx", "Hill", "Boro Zone"), (132, "Queens", "JFK Airport", "Airports")]

# Pickup, minutes, pickup zone, dropoff zone, miles, fare, passengers, vendor, payment and rate code.
TRIPS = [
    ("2024-01-15 08:44", 10, 74, 75, 2.0, 10.0, 1.0, 1, 1.0, 1.0),  # a Monday
    ("2024-01-15 18:00", 20, 75, 132, 8.0, 30.0, 2.0, 2, 1.0, 2.0),
    ("2024-01-20 23:50", 30, 132, 74, 10.0, 40.01, 1.0, 2, 2.0, 2.0),  # a Saturday
    ("2024-03-02 12:00", 11, 900, 74, 1.0, 5.0, None, 6, 9.0, 99.0),  # a Saturday
    ("2024-03-04 03:00", 5, None, 75, 0.5, 5.0, 4.0, 1, 5.0, 1.0),
]


def warehouse_of(spark):
    rows = []
    for start, minutes, pickup, dropoff, miles, fare, passengers, vendor, payment, rate in TRIPS:
        at = dt.datetime.fromisoformat(start)
        rows.append(row(
            source_file=f"green_tripdata_{start[:7]}.parquet", lpep_pickup_datetime=at, lpep_dropoff_datetime=at + dt.timedelta(minutes=minutes), PULocationID=pickup,
            DOLocationID=dropoff, trip_distance=miles, fare_amount=fare, total_amount=fare + 2, passenger_count=passengers, VendorID=vendor, payment_type=payment, RatecodeID=rate,
        ))
    zones = spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string")
    return Warehouse.with_defaults(spark, to_facts(raw_frame(spark, rows), loaded_at=dt.datetime(2024, 4, 1)), zones=zones)


EXPECTED = {
    "weekend_vs_weekday": [(False, "Weekday", 3, 45, 15, 35 / 3), (True, "Weekend", 2, 45.01, 22.505, 20.5)],
    "monthly_trends": [(2024, 1, "January", 3, 80.01, 20 / 3, 4), (2024, 3, "March", 2, 10, 0.75, 4)],
    "seasonal_trends": [("Winter", 3, 80.01, 26.67, 20 / 3), ("Spring", 2, 10, 5, 0.75)],
    "top_revenue_days": [
        (dt.date(2024, 1, 20), "Saturday", 1, 40.01, 40.01), (dt.date(2024, 1, 15), "Monday", 2, 40, 20),
        (dt.date(2024, 3, 2), "Saturday", 1, 5, 5), (dt.date(2024, 3, 4), "Monday", 1, 5, 5),
    ],
    # February has no trips, so March is compared with January.
    "month_over_month": [(2024, 1, 3, 80.01, 26.67, 20 / 3, None, None), (2024, 3, 2, 10, 5, 0.75, -1, -33.33)],
    "rush_hour_demand": [("Afternoon", False, 1, 5), ("Evening", True, 1, 30), ("Morning", True, 1, 10), ("Night", False, 2, 22.505)],
    "business_hours_efficiency": [(False, 16.25, 5.125), (True, 11, 1)],
    # Zones of one name merge, and the trip without a pickup zone drops out.
    "top_pickup_zones": [("Hill", "Bronx", 2, 40, 5, 20), ("JFK Airport", "Queens", 1, 40.01, 10, 40.01), ("Zone 900", "Unknown", 1, 5, 1, 5)],
    "top_dropoff_zones": [("Hill", "Bronx", 4, 60.01), ("JFK Airport", "Queens", 1, 30)],
    "airport_trips": [("Non-Airport", 2, 7.5, 1.5, 10.5), ("From Airport", 1, 40.01, 10, 30), ("To Airport", 1, 30, 8, 20)],
    # Payment 5 and the unlisted 9 are both unknown.
    "payment_distribution": [("Credit card", True, 2, 40, 40, 20), ("Unknown", False, 2, 40, 10, 5), ("Cash", False, 1, 20, 40.01, 40.01)],
    "vendor_comparison": [("Creative Mobile Technologies", 2, 15, 7.5, 1.25, 7.5, 2.5), ("VeriFone Inc.", 2, 70.01, 35.005, 9, 25, 1.5)],
    "rate_code_usage": [("JFK", 2, 40, 35.005, 9), ("Standard rate", 2, 40, 7.5, 1.25), ("Unknown", 1, 20, 5, 1)],
    "passenger_distribution": [(1, 2, 50, 25.005, 6), (2, 1, 25, 30, 8), (4, 1, 25, 5, 0.5)],
    # Revenue per mile and per minute are means of each trip's own ratio.
    "distance_efficiency": [
        ("< 1 mile", 1, 10, 1, 0.5, 5, 5), ("1-5 miles", 2, 5, (1 + 5 / 11) / 2, 1.5, 10.5, 7.5),
        ("5-10 miles", 1, 3.75, 1.5, 8, 20, 30), ("10+ miles", 1, 4.001, 40.01 / 30, 10, 30, 40.01),
    ],
    "orphan_time_keys": [(0,)],
    "trip_metrics": [(5, 4.3, 15.2, 18.002)],
    "table_counts": [("dim_location", 4), ("dim_time", 96), ("fact_trips", 5)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows_worked_by_hand(spark, name):
    build = getattr(analytics, name, None) or getattr(quality, name)
    got = [tuple(float(value) if isinstance(value, Decimal) else value for value in r) for r in build(warehouse_of(spark)).collect()]
    assert len(got) == len(EXPECTED[name])
    for actual, wanted in zip(got, EXPECTED[name]):
        assert len(actual) == len(wanted)
        for a, b in zip(actual, wanted):
            assert a == (pytest.approx(b) if isinstance(b, (int, float)) and not isinstance(b, bool) else b)
