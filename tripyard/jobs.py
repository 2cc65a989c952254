"""Runnable jobs over a folder of delivered inputs.

Each function takes a Spark session and the folder holding the input tables
(``green_trips``, ``green_trips_legacy``, ``taxi_zones``, ``load_requests``;
see ``TripSources.in_folder``) and returns a DataFrame. Query jobs clean the
delivered rows into the fact on the fly and answer from it; jobs that write
(setup, loads, staging, archives, reports) build a fresh warehouse database
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import analytics as A
from tripyard.operators import approx as X
from tripyard.operators import dimensions as D
from tripyard.operators import quality as Q
from tripyard.operators import reports as R
from tripyard.operators.cleaning import to_facts, to_wide_facts
from tripyard.operators import durations, forecast, holidays, occupancy
from tripyard.operators import outliers as O
from tripyard.plans import catalog as C
from tripyard.plans import history as H
from tripyard.plans import loading as L
from tripyard.plans import quarantine, recovery, routes, wide
from tripyard.plans.publishing import publish_views as publish, write_report_workbook
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.plans.warehouse import Warehouse
from tripyard.session import scratch_location
from tripyard.sources.archive import archive_month, read_archived
from tripyard.sources.raw import read_month as read_one_month
from tripyard.sources.raw import read_raw_trips as read_all_raw
from tripyard.sources.raw import select_raw_columns
from tripyard.sources.staging import stage_month as stage_one_month
from tripyard.sources.tables import TripSources

# Month used by the single-month jobs, and the range of the backfill job
# (it spans one undelivered month at each end).
EXAMPLE_MONTH = "2024-03"
BACKFILL_RANGE = ("2018-12", "2025-01")
# Range added by the calendar-extension job.
EXTEND_RANGE = ("2019-01-01", "2035-12-31")
# Day from which the zone-history job calls boroughs by their counties.
COUNTIES_FROM = dt.date(2022, 6, 15)


def _sources(folder: str) -> TripSources:
    return TripSources.in_folder(folder)


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse over the files that a folder holds now."""
    return Warehouse.from_sources(spark, _sources(folder))


def _loaded_store(spark: SparkSession, folder: str, purpose: str) -> WarehouseStore:
    """A fresh warehouse with every delivered month and all of its zones."""
    store = _fresh_store(spark, folder, purpose)
    store.replace_months(to_facts(read_all_raw(spark, _sources(folder), keep_origin=True)))
    store.add_locations(D.infer_locations(store.table(FACT), store.table("dim_location"), known_id="location_id"))
    return store


def _fresh_store(spark: SparkSession, folder: str, purpose: str, seeded: bool = True) -> WarehouseStore:
    store = WarehouseStore.create(spark, scratch_location(spark, purpose))
    if seeded:
        store.setup(_sources(folder).read_zones(spark))
    return store


# ------------------------------------------------------------------ inputs


def read_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered trip row of both layouts in the unified raw schema."""
    return read_all_raw(spark, _sources(folder))


def read_month(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rows of one month, whichever layout delivered it."""
    return select_raw_columns(read_one_month(spark, _sources(folder), EXAMPLE_MONTH))


def clean_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every delivered row and write the fact partitioned by month; returns the stored fact."""
    store = _fresh_store(spark, folder, "facts", seeded=False)
    raw = read_all_raw(spark, _sources(folder), keep_origin=True)
    store.replace_months(to_facts(raw))
    return store.table(FACT)


def wide_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Project valid trips into the wide layout and write it partitioned by pickup day."""
    from tripyard.plans.publishing import write_wide_facts

    path = scratch_location(spark, "wide-facts")
    raw = read_all_raw(spark, _sources(folder), keep_origin=True)
    return write_wide_facts(spark, to_wide_facts(raw), path)


def stage_month(spark: SparkSession, folder: str) -> DataFrame:
    """Copy one month's raw rows to its staging table; one row with the table's row count."""
    store = _fresh_store(spark, folder, "staging", seeded=False)
    rows = read_one_month(spark, _sources(folder), EXAMPLE_MONTH)
    return stage_one_month(store, rows, EXAMPLE_MONTH, mode="overwrite")


def archive_and_reread(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a month as a compressed, time-stamped copy and read it back."""
    sources = _sources(folder)
    root = scratch_location(spark, "archive")
    delivered = read_one_month(spark, sources, EXAMPLE_MONTH, keep_origin=True)
    stamp, archived_rows = archive_month(delivered, root, EXAMPLE_MONTH)
    reread = read_archived(spark, root, EXAMPLE_MONTH) if stamp else None
    if reread is None:
        reread = delivered
    return spark.createDataFrame(
        [(EXAMPLE_MONTH, archived_rows, reread.count(), stamp)],
        "year_month string, archived_rows bigint, reread_rows bigint, archive_stamp string",
    )


def profile_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: row count, column list, earliest and latest pickup."""
    return Q.profile_raw(spark, _sources(folder))


def trip_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows out of month, rows with bad values, rows kept."""
    return Q.trip_filter_audit(spark, _sources(folder))


def out_of_month_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: out-of-month rows split into null, late, early and far-off pickups."""
    return Q.out_of_month_breakdown(spark, _sources(folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows that exactly repeat another row of the same file."""
    return Q.duplicate_raw_rows(spark, _sources(folder))


# ------------------------------------------------------------------ dimensions


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor dimension seed."""
    return D.dim_vendor(spark)


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type dimension seed."""
    return D.dim_payment_type(spark)


def dim_rate_code(spark: SparkSession, folder: str) -> DataFrame:
    """The rate code dimension seed."""
    return D.dim_rate_code(spark)


def dim_trip_type(spark: SparkSession, folder: str) -> DataFrame:
    """The trip type dimension seed of the wide layout."""
    return D.dim_trip_type(spark)


def wide_dimension_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The wide layout's vendor, rate code and payment type seeds."""
    return D.wide_dimension_seeds(spark)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension, 2018-01-01 to 2030-12-31."""
    return D.dim_date(spark)


def extend_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The default calendar extended to 2035-12-31."""
    return D.extend_dim_date(D.dim_date(spark), *EXTEND_RANGE)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The clock dimension: 96 quarter hours."""
    return D.dim_time(spark)


def zones_to_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The wide layout's location rows from the zone lookup."""
    return D.zones_to_locations(_sources(folder).read_zones(spark))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension: lookup zones plus placeholders for ids valid trips use."""
    return _warehouse(spark, folder).location_dimension()


def infer_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder location rows for zone ids valid trips use but the lookup lacks."""
    wh = _warehouse(spark, folder)
    return D.infer_locations(wh.facts, wh.zones)


def boroughs_to_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Rename boroughs to counties, reading the stored location dimension and writing a new table."""
    store = _fresh_store(spark, folder, "counties", seeded=False)
    store.add_locations(_warehouse(spark, folder).location_dimension())
    renamed = D.boroughs_to_counties(store.table("dim_location"))
    renamed.write.format("parquet").saveAsTable(store.name("dim_location_county"))
    return store.table("dim_location_county")


def insert_missing_members(spark: SparkSession, folder: str) -> DataFrame:
    """Add seed and placeholder members to a renamed location dimension, keeping existing rows."""
    store = _fresh_store(spark, folder, "members", seeded=False)
    wh = _warehouse(spark, folder)
    zone_ids = wh.zones.select(F.col("LocationID").cast("int").alias("location_key"))
    renamed_seed = D.boroughs_to_counties(D.zone_locations(wh.zones)).join(zone_ids, "location_key", "left_semi")
    store.add_locations(renamed_seed)
    store.add_locations(wh.location_dimension())
    return store.table("dim_location")


def assign_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key every raw zone id, inserting keyed placeholder rows for ids the dimension lacks."""
    store = _fresh_store(spark, folder, "location-keys", seeded=False)
    sources = _sources(folder)
    store.add_locations(D.zone_locations(sources.read_zones(spark)))
    raw = read_all_raw(spark, sources)
    ids = (
        raw.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("location_id"))
        .filter(F.col("location_id").isNotNull())
        .distinct()
    )
    mapping, new_rows = D.assign_location_keys(ids, store.table("dim_location"))
    mapping = mapping.checkpoint(eager=True)
    store.add_locations(new_rows)
    return mapping.orderBy("location_id")


# ------------------------------------------------------------------ queries


def _query(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_warehouse(spark, folder))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


daily_trends = _query(A.daily_trends)
weekend_vs_weekday = _query(A.weekend_vs_weekday)
monthly_trends = _query(A.monthly_trends)
seasonal_trends = _query(A.seasonal_trends)
top_revenue_days = _query(A.top_revenue_days)
month_over_month = _query(A.month_over_month)
trip_summary_by_date = _query(A.trip_summary_by_date)
rush_hour_demand = _query(A.rush_hour_demand)
business_hours_efficiency = _query(A.business_hours_efficiency)
top_pickup_zones = _query(A.top_pickup_zones)
top_dropoff_zones = _query(A.top_dropoff_zones)
popular_routes = _query(A.popular_routes)
airport_trips = _query(A.airport_trips)
trip_summary_by_location = _query(A.trip_summary_by_location)
zone_revenue_by_county = _query(A.zone_revenue_by_county)
payment_distribution = _query(A.payment_distribution)
payment_analysis_view = _query(A.payment_analysis_view)
vendor_comparison = _query(A.vendor_comparison)
rate_code_usage = _query(A.rate_code_usage)
passenger_distribution = _query(A.passenger_distribution)
distance_efficiency = _query(A.distance_efficiency)
hourly_zone_demand = _query(A.hourly_zone_demand)
tip_rate_by_payment = _query(A.tip_rate_by_payment)
tip_rate_by_zone = _query(A.tip_rate_by_zone)
revenue_subtotals = _query(A.revenue_subtotals)

executive_kpis = _query(R.executive_kpis)
executive_top_zones = _query(R.executive_top_zones)
demand_summary = _query(R.demand_summary)
demand_heatmap = _query(R.demand_heatmap)
revenue_by_zone = _query(R.revenue_by_zone)
revenue_by_vendor = _query(R.revenue_by_vendor)
efficiency_summary = _query(R.efficiency_summary)
efficiency_by_zone = _query(R.efficiency_by_zone)
spatial_flow = _query(R.spatial_flow)
passenger_mix_report = _query(R.passenger_mix_report)
payment_report = _query(R.payment_report)
revenue_by_rate_code = _query(R.revenue_by_rate_code)
vendor_performance = _query(R.vendor_performance)

approx_trip_percentiles = _query(X.approx_trip_percentiles)
approx_distinct_routes = _query(X.approx_distinct_routes)

orphan_keys = _query(Q.orphan_keys)
load_completeness = _query(Q.load_completeness)
orphan_time_keys = _query(Q.orphan_time_keys)
trip_metrics = _query(Q.trip_metrics)
table_counts = _query(Q.table_counts)
fact_coverage = _query(Q.fact_coverage)
constraint_violations = _query(Q.constraint_violations)


# ------------------------------------------------------------------ warehouse jobs


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the star schema and seed every empty dimension; row counts per table."""
    store = WarehouseStore.create(spark, scratch_location(spark, "setup"))
    return store.setup(_sources(folder).read_zones(spark))


def monthly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one delivered month end to end into a fresh warehouse."""
    store = _fresh_store(spark, folder, "monthly-load")
    return L.monthly_load(
        spark, _sources(folder), store, EXAMPLE_MONTH, stage=True, archive_root=scratch_location(spark, "archive")
    )


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a month range into a fresh warehouse; one status row per month."""
    store = _fresh_store(spark, folder, "backfill")
    return L.backfill(spark, _sources(folder), store, *BACKFILL_RANGE)


def run_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the load-request table on an empty warehouse; one outcome row per request."""
    store = _fresh_store(spark, folder, "requests")
    sources = _sources(folder)
    outcomes, _ = L.run_load_requests(spark, sources, store, sources.read_load_requests(spark))
    return outcomes


def refresh_monthly_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the load requests, keeping the month-by-zone summary in step; returns the summary."""
    store = _fresh_store(spark, folder, "zone-summary")
    sources = _sources(folder)
    _, loaded = L.run_load_requests(spark, sources, store, sources.read_load_requests(spark))
    L.refresh_zone_summary(store, loaded)
    return L.zone_summary(store).orderBy("pickup_month", "pickup_location_key")


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month, then drop staging tables and empty the fact."""
    store = _fresh_store(spark, folder, "reset")
    raw = read_all_raw(spark, _sources(folder), keep_origin=True)
    store.replace_months(to_facts(raw))
    return L.reset_warehouse(store)


def report_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Write the thirteen report tables in eight sections; one row per report."""
    store = _fresh_store(spark, folder, "reports", seeded=False)
    return write_report_workbook(_warehouse(spark, folder), store)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four warehouse views; one row per view with its row count."""
    return publish(_warehouse(spark, folder))


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a loaded warehouse and count every name from another session that knows only its location."""
    location = C.publish_warehouse(_loaded_store(spark, folder, "published"))
    return C.published_counts(C.open_warehouse(spark.newSession(), location))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row that the load rejects, stored with all its reasons."""
    store = _fresh_store(spark, folder, "quarantine", seeded=False)
    return quarantine.quarantine_rejected_rows(store, read_all_raw(spark, _sources(folder)))


def recover_misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load every month, then add the trips that came in a neighbouring month's file; returns those."""
    store = _loaded_store(spark, folder, "recovery")
    return recovery.recover_misfiled_trips(store, read_all_raw(spark, _sources(folder), keep_origin=True))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose fare per mile lies far outside their month's usual range."""
    return O.fare_outliers(to_facts(read_all_raw(spark, _sources(folder), keep_origin=True)))


def load_wide_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide-layout warehouse, load every delivered month and check its tables."""
    sources = _sources(folder)
    store = wide.create_wide_warehouse(spark, scratch_location(spark, "wide-warehouse"), sources.read_zones(spark))
    wide.load_wide_months(store, read_all_raw(spark, sources, keep_origin=True))
    return wide.wide_table_counts(store)


def revenue_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Charged revenue of each month by fare, taxes, surcharges, tolls and tips."""
    return A.revenue_by_component(to_wide_facts(read_all_raw(spark, _sources(folder), keep_origin=True)))


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips of every pickup zone on each day of the latest month, from earlier months."""
    store = _loaded_store(spark, folder, "forecast")
    return forecast.forecast_zone_demand(store.table(FACT), store.table("dim_location"))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at once, and when, for each pickup zone and day."""
    return occupancy.peak_trips_under_way(to_wide_facts(read_all_raw(spark, _sources(folder), keep_origin=True)))


def routes_over_month_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct routes of every range of months, from stored monthly summaries."""
    store = _loaded_store(spark, folder, "routes")
    routes.refresh_route_summaries(store)
    return routes.routes_over_month_ranges(store)


def track_zone_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per month and borough, with boroughs renamed to counties for later trips only."""
    store = _loaded_store(spark, folder, "zone-history")
    H.start_history(store, store.table("dim_location"))
    H.change_locations(store, D.boroughs_to_counties(store.table("dim_location")), COUNTIES_FROM)
    return H.revenue_by_borough_then(store.table(FACT), H.location_history(store))


def estimate_trip_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated and actual duration of every trip of the latest month, learned from earlier months."""
    return durations.estimate_trip_minutes(_loaded_store(spark, folder, "durations").table(FACT))


def holiday_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the holidays in the stored calendar, then compare the trips on each with its weekday's usual ones."""
    store = _loaded_store(spark, folder, "holidays")
    store.replace_dimension("dim_date", holidays.mark_holidays(store.table("dim_date")))
    return holidays.holiday_demand(store.table(FACT), store.table("dim_date"))
