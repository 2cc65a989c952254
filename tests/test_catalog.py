"""Published warehouses, opened by sessions that know only their location."""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile

import pytest

from tests.conftest import data_dir
from tests.rows import raw_frame, row
from tripyard.operators import analytics, quality
from tripyard.operators.cleaning import to_facts
from tripyard.plans.catalog import VIEW_QUERIES, open_warehouse, publish_warehouse, published, published_counts
from tripyard.plans.loading import backfill
from tripyard.plans.store import WarehouseStore
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.tables import TripSources

# Run by a process of its own, with nothing but the location.
READER = """
import json, sys
from pyspark.sql import SparkSession
from tripyard.plans.catalog import open_warehouse, published_counts
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
store = open_warehouse(spark, sys.argv[1], "later")
print("counts", json.dumps([list(row) for row in published_counts(store).collect()]))
"""


def test_later_session_sees_names_and_later_loads(spark):
    sources = TripSources.in_folder(data_dir("sf0.001"))
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))
    backfill(spark, sources, store, "2024-01", "2024-02")
    location = publish_warehouse(store)
    assert publish_warehouse(store) == location
    assert published(spark, location).count() == 12

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", READER, location], capture_output=True, text=True, cwd=root, timeout=300)
    line = next(line for line in done.stdout.splitlines() if line.startswith("counts "))
    counts = {name: (kind, n) for name, kind, n in json.loads(line[7:])}
    assert len(counts) == 12 and counts["fact_trips"] == ("table", store.table("fact_trips").count())
    assert counts["vw_data_quality_orphans"] == ("view", 4)

    later = open_warehouse(spark.newSession(), location)
    trips = lambda: later.table("vw_payment_analysis").groupBy().sum("total_trips").first()[0]
    before = trips()
    backfill(later.spark, sources, later, "2024-03", "2024-03")
    assert trips() == later.table("fact_trips").count() > before
    # Months of another session are found when the warehouse is opened again.
    backfill(spark, sources, store, "2024-04", "2024-04")
    again = open_warehouse(later.spark, location, later.database)
    assert {r[0] for r in again.table("fact_trips").select("pickup_month").distinct().collect()} == {202401, 202402, 202403, 202404}
    assert {r.object_name for r in published_counts(again).collect()} == set(counts)


def test_views_give_the_rows_of_their_queries(spark):
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    zones = spark.createDataFrame([(74, "Bronx", "Hill", "Boro Zone"), (75, "Bronx", "Hill", "Boro Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    store.setup(zones)
    rows = [row(), row(PULocationID=75, payment_type=2.0, tip_amount=None), row(PULocationID=None, VendorID=6, payment_type=5.0), row(payment_type=9.0, trip_distance=0.5)]
    rows += [row(lpep_pickup_datetime=dt.datetime(2024, 1, 20, 1), lpep_dropoff_datetime=dt.datetime(2024, 1, 20, 2))] * 4
    store.replace_months(to_facts(raw_frame(spark, rows)))
    view = open_warehouse(spark, publish_warehouse(store))
    wh = Warehouse.from_tables(spark, store.database)
    builders = (analytics.trip_summary_by_date, analytics.trip_summary_by_location, analytics.payment_analysis_view, quality.orphan_keys)
    for name, build in zip(VIEW_QUERIES, builders):
        want = build(wh)
        got = view.table(name)
        assert got.dtypes == want.dtypes, name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name
    # Worked by hand: 5 trips by card, 1 in cash, 2 unknown.
    assert {r.payment_name: r.percentage for r in view.table("vw_payment_analysis").collect()} == {"Credit card": 62.5, "Cash": 12.5, "Unknown": 25.0}


def test_nothing_published(spark):
    with pytest.raises(LookupError):
        open_warehouse(spark, tempfile.mkdtemp())
