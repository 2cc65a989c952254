"""Physical plans: no Python in the hot path, broadcast dimension joins, pruning and pushdown."""

import datetime as dt
import tempfile

import pytest

from tests.conftest import data_dir
from tripyard import jobs
from tripyard.operators import analytics as A
from tripyard.operators.cleaning import to_facts
from tripyard.plans.store import WarehouseStore
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.raw import read_raw_trips
from tripyard.sources.tables import TripSources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize(
    "name",
    ["daily_trends", "popular_routes", "executive_top_zones", "spatial_flow", "payment_distribution",
     "orphan_keys", "trip_filter_audit", "clean_trip_facts", "vendor_performance", "demand_heatmap"],
)
def test_no_python_in_plans(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_month_filter_prunes_stored_fact(spark, folder):
    sources = TripSources.in_folder(folder)
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))
    store.replace_months(to_facts(read_raw_trips(spark, sources, keep_origin=True), dt.datetime(2025, 1, 1)))
    wh = Warehouse.from_tables(spark, store.database)
    df = A.daily_trends(wh, 2024)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in text and "202401" in text
    stored = {(r.full_date, r.total_trips) for r in df.collect()}
    virtual = {(r.full_date, r.total_trips) for r in A.daily_trends(Warehouse.from_sources(spark, sources), 2024).collect()}
    assert stored == virtual


def test_month_read_pushes_file_filter(spark, folder):
    df = jobs.read_month(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "EqualTo(source_file,green_tripdata_2024-03.parquet)" in text


def test_query_scans_read_only_needed_columns(spark, folder):
    df = jobs.payment_distribution(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "tip_amount" not in text.split("ReadSchema")[1].split("\n")[0]
