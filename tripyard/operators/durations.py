"""How long a trip will take, estimated at its start from past trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import broadcast_checked
from tripyard.session import ensure_checkpoint_dir

#: Distance steps for each doubling of the distance.
STEPS = 6
#: Past trips from which the usual duration of a distance and hour is trusted.
ENOUGH = 30
#: Minutes a mile where there are no past trips.
MINUTES_A_MILE = 5.0


def _distance_step() -> Column:
    return F.floor(F.log2(F.greatest(F.col("trip_distance_miles"), F.lit(0.0)) + 0.25) * STEPS).cast("int")


def estimate_trip_minutes(facts: DataFrame, month: int | None = None) -> DataFrame:
    """Estimated and actual minutes of every trip of ``month`` (YYYYMM), the latest one with facts unless given.

    An estimate is the median duration of earlier months' trips of about the same distance, in the same hour, on
    a working day or a weekend. Where those are few it is the median at that distance, or else follows from the
    overall minutes a mile, which are fixed if there are no earlier months. It is never under one minute.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    if month is None:
        month = facts.agg(F.max("pickup_month")).first()[0] or 0
    key = F.col("pickup_date_key")
    weekend = F.weekday(F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)) >= 5
    trips = facts.withColumns({"step": _distance_step(), "hour": (F.col("pickup_time_key") / 100).cast("int"), "weekend": weekend})
    past = trips.where(F.col("pickup_month") < month)
    # Durations are whole minutes below a day, so a median keeps at most 1,439 counts.
    cells = ["step", "hour", "weekend"]
    usual = past.groupingSets([cells, ["step"]], *cells).agg(
        F.median("trip_duration_minutes").alias("minutes"), F.count("*").alias("trips"), F.grouping("hour").alias("all_hours")
    ).where(F.col("trips") >= ENOUGH).checkpoint()
    by_hour = usual.where("all_hours = 0").select(*cells, F.col("minutes").alias("at_hour"))
    by_step = usual.where("all_hours = 1").select("step", F.col("minutes").alias("at_step"))
    pace = past.agg(F.try_divide(F.sum("trip_duration_minutes"), F.sum("trip_distance_miles"))).first()[0] or MINUTES_A_MILE
    now = trips.where(F.col("pickup_month") == month)
    now = now.join(broadcast_checked(by_hour)[0], cells, "left").join(broadcast_checked(by_step)[0], "step", "left")
    estimate = F.greatest(F.coalesce("at_hour", "at_step", F.col("trip_distance_miles") * pace), F.lit(1.0))
    return now.select(
        "trip_id", "pickup_location_key", "dropoff_location_key", "pickup_date_key", "pickup_time_key", "trip_distance_miles",
        F.col("trip_duration_minutes").alias("actual_minutes"), estimate.alias("estimated_minutes"),
    )
