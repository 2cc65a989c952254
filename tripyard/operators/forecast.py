"""Expected trips of every pickup zone on each day of a month, from earlier months.

Each zone has its own weekly pattern: its mean trips on each weekday, recent days weighing more.
Few trips make a poor pattern, so it leans on the zone's overall level and the weekly
pattern of all zones, as if those had been seen for some more days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.dimensions import date_range
from tripyard.operators.joins import broadcast_checked

#: Days after which a past day weighs a third of the latest one.
FADING_DAYS = 112.0
#: Days that the pattern of all zones counts for.
SHARED_DAYS = 10.0


def _day(date_key: str) -> Column:
    key = F.col(date_key)
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)


def forecast_zone_demand(facts: DataFrame, locations: DataFrame, month: int | None = None) -> DataFrame:
    """Trips of every location on each day of ``month`` (YYYYMM): location_key, day, actual_trips, forecast_trips.

    The month is the latest one with facts unless given; without facts there is none and no row. Only facts
    of earlier months are learned from. actual_trips is null throughout if the month has no facts.
    The forecast is 0 where a zone has no earlier trips.
    """
    spark = facts.sparkSession
    if month is None:
        month = facts.agg(F.max("pickup_month")).first()[0]
        if month is None:
            return spark.createDataFrame([], "location_key int, day date, actual_trips bigint, forecast_trips double")
    first_day = dt.date(month // 100, month % 100, 1)
    start = F.lit(first_day)
    grid = locations.select("location_key", F.explode(F.sequence(start, F.last_day(start))).alias("day"))

    known = facts.where("pickup_location_key > 0")
    daily = known.groupBy(F.col("pickup_location_key").alias("location_key"), "pickup_month", "pickup_date_key").agg(F.count("*").alias("trips"))
    daily = daily.select("location_key", "pickup_month", _day("pickup_date_key").alias("day"), "trips")
    past = daily.where(F.col("pickup_month") < month)

    weight = F.exp(-F.datediff(start, "day") / FADING_DAYS)
    weekday = F.weekday("day").alias("weekday")
    # A day without trips counts too, so weights add up over the calendar, not over the trips.
    first = past.agg(F.min("day")).first()[0]
    if first is None:
        forecast = grid.withColumn("forecast_trips", F.lit(0.0))
    else:
        calendar = date_range(spark, first, first_day - dt.timedelta(days=1)).select(F.col("full_date").alias("day"))
        weights = calendar.groupBy(weekday).agg(F.sum(weight).alias("days"))
        by_zone = past.groupBy("location_key", weekday).agg(F.sum(F.col("trips") * weight).alias("seen"))
        total_days = F.lit(calendar.agg(F.sum(weight)).first()[0])
        level = by_zone.groupBy("location_key").agg((F.sum("seen") / total_days).alias("level"))
        shared = by_zone.groupBy("weekday").agg(F.sum("seen").alias("all_seen")).join(weights, "weekday", "right")
        all_trips = F.lit(by_zone.agg(F.sum("seen")).first()[0])
        shared = shared.select("weekday", "days", (F.coalesce("all_seen", F.lit(0.0)) / F.col("days") / (all_trips / total_days)).alias("pattern"))
        grid = grid.withColumn("weekday", F.weekday("day")).join(F.broadcast(shared), "weekday", "left")
        grid = grid.fillna({"days": 0.0, "pattern": 1.0})  # a weekday that history lacks
        grid = grid.join(level, "location_key", "left").join(by_zone, ["location_key", "weekday"], "left").fillna(0.0, ["level", "seen"])
        expected = (F.col("seen") + SHARED_DAYS * F.col("level") * F.col("pattern")) / (F.col("days") + SHARED_DAYS)
        forecast = grid.select("location_key", "day", expected.alias("forecast_trips"))
    actual = broadcast_checked(daily.where(F.col("pickup_month") == month).select("location_key", "day", F.col("trips").alias("actual_trips")))
    has_facts = not facts.where(F.col("pickup_month") == month).isEmpty()
    trips = F.coalesce("actual_trips", F.lit(0)) if has_facts else F.lit(None)
    return forecast.join(actual[0], ["location_key", "day"], "left").select("location_key", "day", trips.cast("bigint").alias("actual_trips"), "forecast_trips")
