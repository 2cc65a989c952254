"""Approximate aggregates for very large facts: mergeable sketches that run as
partial aggregates, so a hot zone or month never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import measures as M
from tripyard.plans.warehouse import Warehouse

# percentile_approx accuracy: relative rank error 1/accuracy. 1,000 keeps each
# returned value's rank within 0.1% of the group size.
PERCENTILE_ACCURACY = 1000

# approx_count_distinct relative standard deviation. 1% keeps estimates well
# inside a 5% error bound.
DISTINCT_RSD = 0.01


def approx_trip_percentiles(wh: Warehouse, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of fare and duration per pickup zone.

    Values are taken from each group's own facts; trip counts are exact.
    """
    fare = F.col("fare_amount").cast("double")
    dur = F.col("trip_duration_minutes").cast("double")
    per_key = wh.facts.groupBy("pickup_location_key").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(fare, [0.5, 0.9], accuracy).alias("_fare"),
        F.percentile_approx(dur, [0.5, 0.9], accuracy).alias("_dur"),
    )
    named = wh.attach_location(per_key, "pickup_location_key", attributes=("zone_name",))
    return M.sort_small(named.select(
        F.col("pickup_location_key").cast("int").alias("location_key"),
        "zone_name",
        F.col("trips").cast("bigint").alias("trips"),
        F.col("_fare")[0].alias("fare_p50"),
        F.col("_fare")[1].alias("fare_p90"),
        F.col("_dur")[0].alias("duration_p50"),
        F.col("_dur")[1].alias("duration_p90"),
    ), "location_key")


def approx_distinct_routes(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup, dropoff) key pairs per month, with the exact trip count."""
    route = F.struct("pickup_location_key", "dropoff_location_key")
    return (
        M.sort_small(wh.facts.groupBy("pickup_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.approx_count_distinct(route, rsd).cast("double").alias("routes_estimate"),
        ), "pickup_month")
    )
