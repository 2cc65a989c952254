"""Rejected and misfiled rows, worked by hand (all trips are made up for the test)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import raw_frame, row
from tripyard.operators.cleaning import to_facts
from tripyard.operators.quality import trip_filter_audit
from tripyard.plans.quarantine import QUARANTINE, quarantine_rejected_rows
from tripyard.plans.recovery import misfiled_trips, recover_misfiled_trips
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.sources.raw import read_raw_trips
from tripyard.sources.tables import TripSources

JAN, FEB = "green_tripdata_2024-01.parquet", "green_tripdata_2024-02.parquet"


def trip(day, month=1, minutes=10, **changes):
    start = dt.datetime(2024, month, day, 12)
    return row(lpep_pickup_datetime=start, lpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **changes)


def new_store(spark):
    return WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))


def test_every_reason_is_kept(spark):
    rows = [
        trip(5),
        row(lpep_pickup_datetime=None),
        trip(5, month=2, trip_distance=0.0, fare_amount=float("nan")),
        trip(5, minutes=1440),
        trip(5, minutes=0),
        trip(5, minutes=0),
        trip(5, fare_amount=None, minutes=1439),
    ]
    store = new_store(spark)
    for _ in range(2):  # the second run changes nothing
        found = quarantine_rejected_rows(store, raw_frame(spark, rows))
        assert sorted(r.reasons for r in found.collect()) == [
            ["bad_duration"], ["bad_duration"], ["bad_duration"], ["bad_fare"], ["missing_pickup", "bad_duration"], ["out_of_month", "bad_distance", "bad_fare"],
        ]
    quarantine_rejected_rows(store, raw_frame(spark, [trip(5, month=2, source_file=FEB, fare_amount=-1.0)]))
    assert store.table(QUARANTINE).count() == 7
    quarantine_rejected_rows(store, raw_frame(spark, [trip(5)]))  # January comes again without faults
    assert [r.source_file for r in store.table(QUARANTINE).collect()] == [FEB]


def test_quarantine_and_facts_add_up_to_the_delivery(spark):
    sources = TripSources.in_folder(data_dir("sf0.001"))
    raw = read_raw_trips(spark, sources)
    counts = quarantine_rejected_rows(new_store(spark), raw).groupBy("source_file").count()
    audit = trip_filter_audit(spark, sources).select("source_file", (F.col("out_of_month") + F.col("bad_values")).alias("count")).where("count > 0")
    assert sorted(counts.collect()) == sorted(audit.collect())


def test_misfiled_trips_are_recovered_once(spark):
    rows = [
        trip(10),
        trip(28, source_file=FEB),  # late: belongs to January, which lacks it
        trip(28, source_file=FEB),  # the same record again counts as well
        trip(29, source_file=FEB, tip_amount=None, PULocationID=900),  # its own zone needs a placeholder
        trip(30, source_file=FEB, tip_amount=None), trip(30, tip_amount=None),  # January has it
        trip(31, source_file=FEB, tip_amount=None), trip(31, tip_amount=0.0),  # differs from January's by a null
        trip(20, source_file=FEB),  # too long ago
        trip(30, source_file=FEB, fare_amount=0.0),  # not valid
        trip(1, month=2),  # early: belongs to February
        trip(7, month=2), trip(8, month=2),  # the last day that counts, and the first that does not
        trip(2, month=3, source_file=FEB),  # March was never delivered
        trip(10, month=2, source_file=FEB),
    ]
    raw = raw_frame(spark, rows)
    assert misfiled_trips(raw, days=0).count() == 0
    store = new_store(spark)
    store.setup(spark.createDataFrame([(74, "Bronx", "Hill", "Boro Zone")], "LocationID int, Borough string, Zone string, service_zone string"))
    store.replace_months(to_facts(raw))
    loaded = store.table(FACT).count()
    for _ in range(2):
        got = recover_misfiled_trips(store, raw)
        assert sorted((r.pickup_month, r.pickup_date_key, r.source_file) for r in got.collect()) == [
            (202401, 20240128, FEB), (202401, 20240128, FEB), (202401, 20240129, FEB), (202401, 20240131, FEB), (202402, 20240201, JAN), (202402, 20240207, JAN),
        ]
        fact = store.table(FACT)
        assert fact.count() == fact.select("trip_id").distinct().count() == loaded + 6
    assert store.table("dim_location").where("location_id = 900").count() == 1
