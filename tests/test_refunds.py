"""Refunded trips leave the fact (all trips are made up for the test)."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.rows import raw_frame, row
from tripyard.operators.cleaning import to_facts
from tripyard.operators.joins import flag_possible
from tripyard.plans.refunds import VOIDED, void_refunded_trips
from tripyard.plans.store import FACT, WarehouseStore

FEB = dt.datetime(2024, 2, 3, 9)


def refund(**changes):
    trip = {"fare_amount": 10.0, "total_amount": 12.3, **changes}
    total = trip["total_amount"]
    return row(**trip | {"fare_amount": -trip["fare_amount"], "total_amount": None if total is None else -total, "payment_type": 3.0, "tip_amount": 0.0})


def february(**changes):
    return {"source_file": "green_tripdata_2024-02.parquet", "lpep_pickup_datetime": FEB, "lpep_dropoff_datetime": FEB + dt.timedelta(minutes=9), **changes}


def load(spark, rows):
    raw = raw_frame(spark, rows)
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.replace_months(to_facts(raw))
    return store, raw


def test_each_refund_voids_one_trip(spark):
    rows = [
        row(), row(), row(), refund(), refund(),  # two of three equal trips
        row(PULocationID=None, total_amount=None), refund(PULocationID=None, total_amount=None),  # null fits null
        row(PULocationID=80), refund(PULocationID=80, total_amount=12.0),  # another total
        row(PULocationID=81, total_amount=0.0), refund(PULocationID=81, total_amount=0.0), refund(PULocationID=81, total_amount=0.0),
        row(PULocationID=82, fare_amount=float("nan")), refund(PULocationID=83),  # no valid trip
        row(**february()), refund(**february()),  # a month that loses all its trips
    ]
    store, raw = load(spark, rows)
    want = {(202401, 6, 4, Decimal("60.00"), Decimal("20.00")), (202402, 1, 1, Decimal("10.00"), Decimal("0.00"))}
    assert {tuple(r) for r in void_refunded_trips(store, raw).collect()} == want
    left = {r.trip_id for r in store.table(FACT).collect()}
    assert len(left) == 2
    assert {tuple(r) for r in void_refunded_trips(store, raw).collect()} == want
    assert {r.trip_id for r in store.table(FACT).collect()} == left

    # A month that is loaded anew brings its voided trips back, until the next run.
    store.replace_months(to_facts(raw))
    assert {tuple(r) for r in void_refunded_trips(store, raw).collect()} == want
    assert {r.trip_id for r in store.table(FACT).collect()} == left and store.table(VOIDED).count() == 5


def test_a_used_refund_voids_no_later_trip(spark):
    first = raw_frame(spark, [row(), refund()])
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.replace_months(to_facts(first))
    void_refunded_trips(store, first)
    for part in range(6):  # ids of later trips fall before and after that of the voided one
        first = first.unionByName(raw_frame(spark, [row()]).withColumn("origin_file", F.lit(f"later-{part}")))
    store.replace_months(to_facts(first))
    [result] = void_refunded_trips(store, first).collect()
    assert (result.loaded_trips, result.voided_trips) == (7, 1)


def test_no_refunds_and_no_trips(spark):
    store, raw = load(spark, [row()])
    assert [tuple(r)[1:3] for r in void_refunded_trips(store, raw).collect()] == [(1, 0)]
    store, raw = load(spark, [refund()])
    assert void_refunded_trips(store, raw).collect() == []


def test_only_possible_matches_are_joined(spark):
    rows = spark.range(100_000).selectExpr("nullif(id, 0) AS a", "IF(id % 2 = 0, 0.0D, -0.0D) AS b")
    keys = spark.range(0, 100_000, 100).selectExpr("nullif(id, 0) AS a", "-0.0D AS b")
    flagged = flag_possible(rows, keys, ["a", "b"])
    assert flagged.where("possible AND coalesce(a, 0) % 100 = 0").count() == 1000
    assert flagged.where("possible").count() < 1100 and flagged.count() == 100_000
