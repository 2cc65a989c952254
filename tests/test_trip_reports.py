"""Subtotals, revenue components, occupancy, routes, zone history and forecasts (all trips are made up for the test)."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import raw_frame, row
from tripyard.operators.analytics import COMPONENTS, revenue_by_component, revenue_subtotals
from tripyard.operators.cleaning import to_facts, to_wide_facts
from tripyard.operators.dimensions import zone_locations
from tripyard.operators.forecast import forecast_zone_demand
from tripyard.operators.occupancy import peak_trips_under_way
from tripyard.plans.history import change_locations, location_history, revenue_by_borough_then, start_history
from tripyard.plans.routes import refresh_route_summaries, routes_over_month_ranges
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.plans.warehouse import Warehouse
from tripyard.plans.wide import LOADED_MONTHS, create_wide_warehouse, load_wide_months, wide_table_counts
from tripyard.sources.raw import read_raw_trips
from tripyard.sources.tables import TripSources

ZONES = [(74, "Brooklyn", "Hill", "Boro Zone"), (75, "Queens", "Lake", "Boro Zone")]


def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string")


def new_folder():
    return tempfile.mkdtemp(prefix="tripyard-wh-")


def at(start, minutes=10, **changes):
    name = f"green_tripdata_{start:%Y-%m}.parquet"
    return row(source_file=name, lpep_pickup_datetime=start, lpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **changes)


def test_every_subtotal(spark):
    keys = [(1, 1.0, 1.0), (1, 1.0, 1.0), (2, 5.0, 1.0), (2, 9.0, 99.0), (7, 2.0, 2.0)]
    rows = [row(VendorID=v, payment_type=p, RatecodeID=r, fare_amount=1.0 + i) for i, (v, p, r) in enumerate(keys)]
    wh = Warehouse.with_defaults(spark, to_facts(raw_frame(spark, rows)))
    got = {tuple(r)[:3]: (r.trips, r.revenue) for r in revenue_subtotals(wh).collect()}
    vendors = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 7: "Unknown"}
    payments, rates = {1: "Credit card", 2: "Cash", 5: "Unknown", 9: "Unknown"}, {1: "Standard rate", 2: "JFK", 99: "Unknown"}
    want = {}
    for i, (v, p, r) in enumerate(keys):
        for name in product((vendors[v], "All"), (payments[p], "All"), (rates[r], "All")):
            trips, revenue = want.get(name, (0, 0))
            want[name] = (trips + 1, revenue + 1 + i)
    assert got == want and got["All", "All", "All"] == (5, Decimal(15))
    assert revenue_subtotals(Warehouse.with_defaults(spark, wh.facts.limit(0))).collect() == []


def test_components_add_up(spark):
    rows = [
        row(fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=None, tolls_amount=float("nan"), improvement_surcharge=0.3, total_amount=12.0),
        row(fare_amount=0.1, extra=0.0, mta_tax=0.0, tip_amount=0.0, improvement_surcharge=0.0, ehail_fee=1.25, total_amount=0.0),
        at(dt.datetime(2024, 2, 1), total_amount=-1.0, tip_amount=-2.0), at(dt.datetime(2024, 3, 1), total_amount=0.0),
    ]
    got = {(r.pickup_month, r.component): (r.revenue, r.percentage) for r in revenue_by_component(to_wide_facts(raw_frame(spark, rows))).collect()}
    assert len(got) == 27
    january = {name: str(got[202401, name][0]) for name in (*COMPONENTS, "unexplained")}
    assert january == {
        "fare_amount": "10.10", "extra": "0.50", "mta_tax": "0.50", "tip_amount": "0.00", "tolls_amount": "0.00", "ehail_fee": "1.25",
        "improvement_surcharge": "0.30", "congestion_surcharge": "0.00", "unexplained": "-0.65",
    }
    assert got[202401, "fare_amount"][1] == 84.17 and got[202401, "unexplained"][1] == -5.42  # -5.41666..
    assert got[202402, "tip_amount"] == (Decimal("-2.00"), 200.0)
    assert got[202403, "fare_amount"] == (Decimal("10.00"), None)


def test_peaks_equal_a_count_at_every_second(spark):
    random = np.random.default_rng(6)
    start = dt.datetime(2024, 1, 10, 21)
    trips = [(int(random.integers(74, 76)), start + dt.timedelta(seconds=int(random.integers(0, 400)) * 30), int(random.integers(2, 500)) * 30) for _ in range(80)]
    trips += [(90, dt.datetime(2024, 1, 12, 23), 3600), (90, dt.datetime(2024, 1, 13), 60), (None, start, 60), (None, start + dt.timedelta(seconds=60), 60)]
    rows = [row(PULocationID=zone, lpep_pickup_datetime=t, lpep_dropoff_datetime=t + dt.timedelta(seconds=s)) for zone, t, s in trips]
    under_way = Counter()
    for zone, t, seconds in trips:
        for second in range(0, seconds, 30):
            under_way[zone or -1, t + dt.timedelta(seconds=second)] += 1
    want = {}
    for (zone, t), n in sorted(under_way.items()):
        if n > want.get((zone, t.date()), (0,))[0]:
            want[zone, t.date()] = (n, t)
    got = peak_trips_under_way(to_wide_facts(raw_frame(spark, rows))).collect()
    assert {(r.pickup_location_id, r.day): (r.peak_trips, r.peak_at) for r in got} == want and len(got) == len(want)


def test_route_ranges_come_from_summaries(spark):
    store = WarehouseStore.create(spark, new_folder())
    months = {m: [(a, b) for a in range(1, 20 * m) for b in range(m, m + 9)] for m in (1, 2, 4)}
    rows = {m: [at(dt.datetime(2024, m, 5), PULocationID=a, DOLocationID=b) for a, b in pairs] for m, pairs in months.items()}
    store.replace_months(to_facts(raw_frame(spark, [one for own in rows.values() for one in own])))
    refresh_route_summaries(store)
    # Answers no longer need the facts, and a month loaded again changes only its own ranges.
    store.replace_months(to_facts(raw_frame(spark, rows[4][:5])))
    before = {(r.first_month, r.last_month): (r.trips, r.routes_estimate) for r in routes_over_month_ranges(store).collect()}
    assert set(before) == {(202401, 202401), (202401, 202402), (202401, 202404), (202402, 202402), (202402, 202404), (202404, 202404)}
    for (first, last), (trips, routes) in before.items():
        held = [pairs for m, pairs in months.items() if first <= 202400 + m <= last]
        assert trips == sum(map(len, held)) and routes == pytest.approx(len(set().union(*held)), rel=0.05)
    refresh_route_summaries(store, [202404])
    after = {(r.first_month, r.last_month): (r.trips, r.routes_estimate) for r in routes_over_month_ranges(store).collect()}
    assert after[202404, 202404] == (5, pytest.approx(5, rel=0.05))
    assert all(after[key] == before[key] for key in before if key[1] < 202404)
    store.empty_month(202402)
    refresh_route_summaries(store)
    assert routes_over_month_ranges(store).count() == 3


def test_renamed_boroughs_change_later_trips_only(spark):
    store = WarehouseStore.create(spark, new_folder())
    locations = zone_locations(zones(spark))
    start_history(store, locations)
    start_history(store, locations)
    renamed = locations.where("location_key = 74").withColumn("borough", F.lit("Kings"))
    day = dt.date(2024, 1, 15)
    assert change_locations(store, renamed, day) == 1 and change_locations(store, renamed, day) == 0
    days = [1, 14, 15, 31]
    facts = to_facts(raw_frame(spark, [at(dt.datetime(2024, 1, d, 23), PULocationID=zone) for d in days for zone in (74, 75, None)]))
    report = lambda: {(r.pickup_month, r.borough): (r.trips, int(r.revenue)) for r in revenue_by_borough_then(facts, location_history(store)).collect()}
    assert report() == {(202401, "Brooklyn"): (2, 20), (202401, "Kings"): (2, 20), (202401, "Queens"): (4, 40)}
    # A change to the past splits the version it falls into; the first change applied again does nothing.
    assert change_locations(store, renamed.withColumn("borough", F.lit("Breuckelen")), dt.date(2024, 1, 10)) == 1
    assert change_locations(store, renamed, day) == 0
    assert report() == {(202401, "Brooklyn"): (1, 10), (202401, "Breuckelen"): (1, 10), (202401, "Kings"): (2, 20), (202401, "Queens"): (4, 40)}
    versions = sorted((str(r.valid_from), str(r.valid_to)) for r in location_history(store).where("location_key = 74").collect())
    assert versions == [("1600-01-01", "2024-01-09"), ("2024-01-10", "2024-01-14"), ("2024-01-15", "9999-12-31")]


def test_wide_warehouse_survives_a_stop(spark):
    folder, name = new_folder(), "wide_" + tempfile.mkdtemp().rsplit("/", 1)[1].replace("-", "_")
    store = create_wide_warehouse(spark, folder, zones(spark), name)
    january = [at(dt.datetime(2024, 1, d), PULocationID=zone) for d in (3, 4) for zone in (74, 75, 300, None)]
    february = [at(dt.datetime(2024, 2, 3), VendorID=6, DOLocationID=74)]
    assert load_wide_months(store, raw_frame(spark, january)) == [202401]
    # A stop after the days of a month were written leaves no record of it.
    spark.sql(f"TRUNCATE TABLE {store.name(LOADED_MONTHS)}")
    store = create_wide_warehouse(spark, folder, zones(spark), name)
    assert load_wide_months(store, raw_frame(spark, january + february)) == [202401, 202402]
    assert load_wide_months(store, raw_frame(spark, january + february)) == []
    counts = {r.table_name: (r.records, r.unmatched_facts) for r in wide_table_counts(store).collect()}
    assert counts == {
        "fact_trips": (9, None), "dim_vendor": (2, 0), "dim_rate_code": (7, 0), "dim_payment_type": (6, 0), "dim_trip_type": (3, 0),
        "dim_location": (2, 4), "dim_date": (4748, 0), "dim_time": (96, 0),
    }


def test_forecast_beats_the_naive_one_and_ignores_its_month(spark):
    sources = TripSources.in_folder(data_dir("sf0.01"))
    facts = to_facts(read_raw_trips(spark, sources, keep_origin=True)).checkpoint()
    locations = zone_locations(sources.read_zones(spark))
    got = {(r.location_key, r.day): (r.actual_trips, r.forecast_trips) for r in forecast_zone_demand(facts, locations).collect()}
    assert len(got) == 265 * 31 and min(forecast for _, forecast in got.values()) >= 0
    daily = {(r[0], r[1]): r[2] for r in facts.groupBy("pickup_location_key", "pickup_date_key").count().collect()}
    trips = lambda zone, day: daily.get((zone, int(f"{day:%Y%m%d}")), 0)
    assert all(actual == trips(*key) for key, (actual, _) in got.items())
    naive = sum((trips(zone, day - dt.timedelta(days=35)) - actual) ** 2 for (zone, day), (actual, _) in got.items())
    assert sum((forecast - actual) ** 2 for actual, forecast in got.values()) <= 0.75 * naive
    latest = facts.agg(F.max("pickup_month")).first()[0]
    without = forecast_zone_demand(facts.where(F.col("pickup_month") < latest), locations, latest).collect()
    assert {(r.location_key, r.day): (r.actual_trips, pytest.approx(r.forecast_trips)) for r in without} == {key: (None, one) for key, (_, one) in got.items()}


def test_forecast_without_history(spark):
    locations = zone_locations(zones(spark))
    facts = to_facts(raw_frame(spark, [at(dt.datetime(2024, 2, 5))]))
    got = forecast_zone_demand(facts, locations).collect()
    assert len(got) == 2 * 29 and {r.forecast_trips for r in got} == {0.0} and sum(r.actual_trips for r in got) == 1
    assert forecast_zone_demand(facts.limit(0), locations).collect() == []
