"""The most trips under way at once, per pickup zone and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_trips_under_way(wide: DataFrame) -> DataFrame:
    """Per pickup zone and day: peak_trips, the most trips under way at one instant, and peak_at, the first such instant.

    A trip is under way from its pickup until just before its dropoff and counts for its pickup zone on every day it touches.

    Starts and ends are summed per instant before the shuffle. The running sum is taken within
    each hour, and hours start from the sum of all earlier ones, so a busy zone's day is spread over many tasks.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    last_day = F.to_date(dropoff - F.expr("INTERVAL '0.000001' SECOND"))
    days = F.explode(F.sequence(F.to_date(pickup), last_day))
    trips = wide.where(pickup < dropoff).select("pickup_location_id", pickup.alias("start"), dropoff.alias("end"), days.alias("day"))
    opens = F.struct(F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"))
    closes = F.when(F.to_date("end") == F.col("day"), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = trips.select("pickup_location_id", "day", F.explode(F.array_compact(F.array(opens, closes))).alias("event"))
    instants = changes.groupBy("pickup_location_id", "day", F.hour("event.at").alias("hour"), "event.at").agg(F.sum("event.change").alias("change"))

    zone_day = ["pickup_location_id", "day"]
    earlier = Window.partitionBy(*zone_day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(*zone_day, "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(*zone_day, "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy(*zone_day, "hour").orderBy("at"))
    under_way = instants.withColumn("so_far", so_far).join(hours, [*zone_day, "hour"]).withColumn("trips", F.col("before") + F.col("so_far"))
    # The earliest of equal peaks: among equal counts the smaller time is the larger negative one.
    per_hour = under_way.groupBy(*zone_day, "trips").agg(F.min("at").alias("at"))
    peak = per_hour.groupBy(*zone_day).agg(F.max("trips").alias("peak_trips"), F.max_by("at", "trips").alias("peak_at"))
    return peak.select("pickup_location_id", "day", F.col("peak_trips").cast("bigint").alias("peak_trips"), "peak_at")
