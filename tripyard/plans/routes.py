"""Distinct routes over any range of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.plans.store import FACT, WarehouseStore, overwrite_partitions

ROUTE_SUMMARIES = "monthly_route_summaries"
#: Size of a sketch as a power of two: 2**14 registers, a standard error of 0.8 percent.
SKETCH_SIZE = 14


def refresh_route_summaries(store: WarehouseStore, months: list[int] | None = None) -> None:
    """Summarise the facts of the given months, by default all: their number and a mergeable sketch of their routes.

    Each month's summary is replaced whole; a month whose facts are gone has none. Other months stay as they are.
    """
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.name(ROUTE_SUMMARIES)} (trips bigint, routes binary, pickup_month int) USING parquet PARTITIONED BY (pickup_month)"
    )
    stored = {row[0] for row in store.table(ROUTE_SUMMARIES).select("pickup_month").distinct().collect()}
    wanted = sorted(stored | store.loaded_months() if months is None else set(months))
    facts = store.table(FACT).where(F.col("pickup_month").isin(wanted))
    # Both keys in one number: a route and its way back differ.
    route = F.shiftleft(F.col("pickup_location_key").cast("long"), 32) + F.col("dropoff_location_key")
    summary = facts.groupBy("pickup_month").agg(F.count("*").alias("trips"), F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"))
    overwrite_partitions(summary.select("trips", "routes", "pickup_month"), store.name(ROUTE_SUMMARIES))
    for month in sorted((stored & set(wanted)) - store.loaded_months(wanted)):
        store.empty_month(month, ROUTE_SUMMARIES)
    store.refresh(ROUTE_SUMMARIES)


def routes_over_month_ranges(store: WarehouseStore) -> DataFrame:
    """Trips and estimated distinct routes of every range of summarised months: first_month, last_month, trips, routes_estimate.

    Only summaries are read. From each first month on, the sketches of later months are merged one after the other.
    """
    summaries = store.table(ROUTE_SUMMARIES)
    months = sorted(row[0] for row in summaries.select("pickup_month").distinct().collect())
    starts = F.filter(F.array(*[F.lit(month) for month in months]).cast("array<int>"), lambda month: month <= F.col("pickup_month"))
    ranges = summaries.withColumn("first_month", F.explode(starts))
    so_far = Window.partitionBy("first_month").orderBy("pickup_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select(
        "first_month",
        F.col("pickup_month").alias("last_month"),
        F.sum("trips").over(so_far).alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(so_far)).cast("double").alias("routes_estimate"),
    )
