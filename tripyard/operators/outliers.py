"""Trips whose fare per mile lies far outside their month's usual range.

Quartiles are exact, yet no task sorts or holds a whole month: values are counted by
range, the range that holds the quartile is kept and divided again, until only one value is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir

#: Ranges that the values of a group are counted in at once.
RANGES = 4096


def exact_quantiles(counted: DataFrame, group: str, value: str, n: str, quarters: dict[str, int]) -> DataFrame:
    """Exact quantiles of each group: ``group`` and one column per name in ``quarters``.

    ``counted`` holds how often (``n``) each finite value occurs in a group. The quantile of
    q quarters is the value at position ceil(q * total / 4) in ascending order, repeats counted.
    The result has one row per group, and so has everything that is sent to all tasks.
    """
    ensure_checkpoint_dir(counted.sparkSession)
    values = counted.select(F.col(group).alias("group"), F.col(value).alias("value"), F.col(n).alias("n"))
    names = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(q).alias("q")) for name, q in quarters.items()]))
    total = values.groupBy("group").agg(F.sum("n").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
    rank = F.ceil(F.col("total") * F.col("of.q") / 4)
    sought = total.withColumn("of", names).select("group", "of.name", rank.alias("rank"), F.lit(0).cast("long").alias("below"), "low", "high").checkpoint()
    place = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES
    in_order = Window.partitionBy("group", "name").orderBy("range")
    while not sought.where("low < high").isEmpty():
        within = values.join(F.broadcast(sought), "group").where(F.col("value").between(F.col("low"), F.col("high")))
        within = within.withColumn("range", F.when(F.col("low") < F.col("high"), F.least(F.floor(place), F.lit(RANGES - 1))).otherwise(0))
        ranges = within.groupBy("group", "name", "rank", "below", "range").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        ranges = ranges.withColumn("up_to", F.col("below") + F.sum("n").over(in_order))
        holding = ranges.where((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("n") < F.col("rank")))
        sought = holding.select("group", "name", "rank", (F.col("up_to") - F.col("n")).alias("below"), "low", "high").checkpoint()
    return sought.groupBy(F.col("group").alias(group)).pivot("name", list(quarters)).agg(F.first("low"))


def fare_outliers(facts: DataFrame, k: float = 3.0) -> DataFrame:
    """Facts whose fare per mile is below low_limit = q1 / (q3/q1)^k or above high_limit = q3 * (q3/q1)^k of their month.

    q1 and q3 are the month's exact quartiles over trips with a distance. Limits are ratios, as fares per mile spread
    by factors. A value equal to a limit is not listed; a month whose q1 is 0 has no limits.
    """
    rated = facts.where("trip_distance_miles > 0").withColumn("fare_per_mile", F.col("fare_amount").cast("double") / F.col("trip_distance_miles"))
    ensure_checkpoint_dir(facts.sparkSession)
    counted = rated.groupBy("pickup_month", "fare_per_mile").agg(F.count("*").alias("n")).checkpoint()
    quartiles = exact_quantiles(counted, "pickup_month", "fare_per_mile", "n", {"q1": 1, "q3": 3}).where("q1 > 0")
    spread = F.pow(F.col("q3") / F.col("q1"), F.lit(float(k)))
    limits = quartiles.select("pickup_month", (F.col("q1") / spread).alias("low_limit"), (F.col("q3") * spread).alias("high_limit"))
    far = (F.col("fare_per_mile") < F.col("low_limit")) | (F.col("fare_per_mile") > F.col("high_limit"))
    return rated.join(F.broadcast(limits), "pickup_month").where(far).select(
        "trip_id", "pickup_month", "source_file", "vendor_key", "pickup_location_key", "dropoff_location_key", "trip_duration_minutes",
        "trip_distance_miles", "fare_amount", "fare_per_mile", "low_limit", "high_limit",
    )
