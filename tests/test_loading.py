"""Stored-warehouse jobs: setup, monthly loads, backfills, request replay, summaries, reset."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators.cleaning import to_facts
from tripyard.plans import loading as L
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.sources.archive import archive_month, read_archived
from tripyard.sources.raw import MissingMonthError, read_month, read_raw_trips
from tripyard.sources.staging import stage_month
from tripyard.sources.tables import TripSources

LOADED_AT = dt.datetime(2025, 1, 1)
FIXED = [
    "vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key", "rate_code_key",
    "pickup_date_key", "pickup_time_key", "dropoff_time_key", "passenger_count", "trip_duration_minutes",
    "trip_distance_miles", "fare_amount", "tip_amount", "total_amount", "source_file", "pickup_month",
]


@pytest.fixture(scope="module")
def sources():
    return TripSources.in_folder(data_dir("sf0.001"))


def new_store(spark, sources, seeded=True):
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    if seeded:
        store.setup(sources.read_zones(spark))
    return store


def expected_facts(spark, sources, months=None):
    facts = to_facts(read_raw_trips(spark, sources, keep_origin=True), LOADED_AT)
    if months is not None:
        facts = facts.filter(F.col("pickup_month").isin(months))
    return facts


def same_fixed_rows(a, b):
    return sorted(a.select(*FIXED).collect()) == sorted(b.select(*FIXED).collect())


def test_setup_seeds_once(spark, sources):
    store = new_store(spark, sources, seeded=False)
    counts = {r.table_name: r.records for r in store.setup(sources.read_zones(spark)).collect()}
    assert counts == {
        "dim_vendor": 3, "dim_payment_type": 7, "dim_rate_code": 7, "dim_trip_type": 3,
        "dim_date": 4748, "dim_time": 96, "dim_location": 265, "fact_trips": 0,
    }
    again = {r.table_name: r.records for r in store.setup(sources.read_zones(spark)).collect()}
    assert again == counts


def test_monthly_load_refuses_reload(spark, sources):
    store = new_store(spark, sources)
    first = L.monthly_load(spark, sources, store, "2024-03", archive_root=tempfile.mkdtemp(), loaded_at=LOADED_AT).first()
    assert first.status == "loaded" and first.facts_written == first.fact_total > 0
    assert first.raw_rows == read_month(spark, sources, "2024-03").count()
    second = L.monthly_load(spark, sources, store, "2024-03", loaded_at=LOADED_AT).first()
    assert second.status == "skipped_duplicate" and second.facts_written == 0 and second.new_locations == 0
    assert second.fact_total == first.fact_total
    assert same_fixed_rows(store.table(FACT), expected_facts(spark, sources, [202403]))
    assert store.staging_tables() == []
    with pytest.raises(MissingMonthError):
        L.monthly_load(spark, sources, store, "2031-01")


def test_backfill_restart_and_overwrite(spark, sources):
    store = new_store(spark, sources)
    # A run stopped after two months, then the whole range again.
    partial = {r.year_month: r.status for r in L.backfill(spark, sources, store, "2020-11", "2020-12", loaded_at=LOADED_AT).collect()}
    assert partial == {"2020-11": "loaded", "2020-12": "loaded"}
    full = L.backfill(spark, sources, store, "2020-10", "2021-02", loaded_at=LOADED_AT).orderBy("year_month").collect()
    assert [(r.year_month, r.status) for r in full] == [
        ("2020-10", "loaded"), ("2020-11", "skipped_duplicate"), ("2020-12", "skipped_duplicate"),
        ("2021-01", "loaded"), ("2021-02", "loaded"),
    ]
    months = [202010, 202011, 202012, 202101, 202102]
    assert same_fixed_rows(store.table(FACT), expected_facts(spark, sources, months))
    again = L.backfill(spark, sources, store, "2020-10", "2021-02", overwrite=True, loaded_at=LOADED_AT).collect()
    assert all(r.status == "loaded" for r in again)
    assert same_fixed_rows(store.table(FACT), expected_facts(spark, sources, months))
    missing = L.backfill(spark, sources, store, "2031-01", "2031-02").collect()
    assert [r.status for r in missing] == ["missing", "missing"]
    assert L.backfill(spark, sources, store, "2021-02", "2021-01").count() == 0


def _replay_by_hand(requests, delivered, month_facts):
    """Sequential replay of requests over an empty fact, one request at a time."""
    state = {}
    out = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        m = int(r.year_month.replace("-", ""))
        if m not in delivered:
            out[r.request_id] = ("missing", 0)
        elif state.get(m, False) and not r.overwrite:
            out[r.request_id] = ("skipped_duplicate", 0)
        else:
            n = month_facts.get(m, 0)
            out[r.request_id] = ("loaded", n)
            state[m] = n > 0
    return out, {m for m, loaded in state.items() if loaded}


def test_run_load_requests_matches_sequential_replay(spark, sources):
    store = new_store(spark, sources)
    requests = sources.read_load_requests(spark)
    outcomes, loaded = L.run_load_requests(spark, sources, store, requests, loaded_at=LOADED_AT)
    got = {r.request_id: (r.status, r.facts_written) for r in outcomes.collect()}
    raw = read_raw_trips(spark, sources)
    delivered = {r[0] for r in raw.select("file_month").distinct().collect()}
    facts = expected_facts(spark, sources)
    month_facts = {r[0]: r[1] for r in facts.groupBy("pickup_month").count().collect()}
    expected, final_months = _replay_by_hand(requests.collect(), delivered, month_facts)
    assert got == expected
    assert same_fixed_rows(store.table(FACT), expected_facts(spark, sources, sorted(final_months)))
    # Shuffled request order gives the same final fact.
    store2 = new_store(spark, sources)
    L.run_load_requests(spark, sources, store2, requests.orderBy(F.rand(7)), loaded_at=LOADED_AT)
    assert same_fixed_rows(store2.table(FACT), store.table(FACT))


def test_refresh_zone_summary_equals_direct_aggregate(spark, sources):
    store = new_store(spark, sources)
    _, loaded = L.run_load_requests(spark, sources, store, sources.read_load_requests(spark), loaded_at=LOADED_AT)
    L.refresh_zone_summary(store, loaded)
    L.refresh_zone_summary(store, loaded)
    direct = store.table(FACT).groupBy("pickup_month", "pickup_location_key").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue"),
        F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
    )
    assert sorted(L.zone_summary(store).collect()) == sorted(direct.collect())
    # Emptying a month and refreshing it leaves no stale rows.
    month = loaded[0]
    store.empty_month(month)
    L.refresh_zone_summary(store, [month])
    assert L.zone_summary(store).filter(F.col("pickup_month") == month).count() == 0


def test_stage_archive_and_reset(spark, sources):
    store = new_store(spark, sources)
    rows = read_month(spark, sources, "2024-03", keep_origin=True)
    n = rows.count()
    assert stage_month(store, rows, "2024-03", "overwrite").first().records == n
    assert stage_month(store, rows, "2024-03", "append").first().records == 2 * n
    assert stage_month(store, rows, "2024-03", "overwrite").first().records == n
    root = tempfile.mkdtemp(prefix="tripyard-archive-")
    stamp, archived = archive_month(rows, root, "2024-03", stamp="20250101_000000")
    archive_month(rows, root, "2024-03", stamp="20250102_000000")
    archive_month(rows, root, "2024-03", stamp="20250102_000000")  # a second copy in the same second
    back = read_archived(spark, root, "2024-03")
    assert archived == n and back.count() == n
    assert sorted(to_facts(back, LOADED_AT).select("trip_id").collect()) == sorted(
        to_facts(rows, LOADED_AT).select("trip_id").collect()
    )
    assert read_archived(spark, root, "1999-01") is None
    assert archive_month(rows, "/proc/not-writable/archive", "2024-03") == (None, None)
    L.backfill(spark, sources, store, "2024-01", "2024-03", loaded_at=LOADED_AT)
    before = store.table(FACT).agg(F.count(F.lit(1)), F.min("pickup_date_key"), F.max("pickup_date_key")).first()
    reset = L.reset_warehouse(store).first()
    assert (reset.staging_dropped, reset.fact_rows_before, reset.fact_rows_after) == (1, before[0], 0)
    assert (reset.min_date_key_before, reset.max_date_key_before) == (before[1], before[2])
    assert store.table("dim_time").count() == 96
    empty = L.reset_warehouse(store).first()
    assert tuple(empty) == (0, 0, None, None, 0)


def test_report_workbook_to_csv_folders(spark, sources):
    from tripyard.plans.publishing import write_report_workbook
    from tripyard.plans.warehouse import Warehouse

    store = new_store(spark, sources, seeded=False)
    out = tempfile.mkdtemp(prefix="tripyard-reports-")
    result = write_report_workbook(Warehouse.from_sources(spark, sources), store, path=out, fmt="csv").collect()
    assert len(result) == 13 and len({r.section for r in result}) == 8
    kpis = [r for r in result if r.report_name == "executive_kpis"][0]
    assert kpis.records == 1 and kpis.section == "Executive KPIs"


def test_monthly_files_as_delivered(spark, sources, tmp_path):
    """Monthly files without a source_file column, one per month, in both layouts."""
    import pyarrow.parquet as pq

    folder = tmp_path / "delivered"
    folder.mkdir()
    for path, month in ((sources.current[0], "2024-03"), (sources.legacy[0], "2020-01")):
        table = pq.read_table(path)
        name = f"green_tripdata_{month}.parquet"
        rows = table.filter(pq.ParquetFile(path).read().column("source_file").to_pandas().eq(name).values)
        pq.write_table(rows.drop(["source_file"]), folder / name)
    delivered = TripSources.from_monthly_files(spark, str(folder), zones=sources.zones)
    assert len(delivered.current) == 1 and len(delivered.legacy) == 1
    got = read_raw_trips(spark, delivered)
    expected = read_raw_trips(spark, sources).filter(
        F.col("source_file").isin("green_tripdata_2024-03.parquet", "green_tripdata_2020-01.parquet")
    )
    assert sorted(got.collect()) == sorted(expected.collect())
    assert read_month(spark, delivered, "2020-01").count() == expected.filter(F.col("file_month") == 202001).count()
