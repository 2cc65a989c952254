"""Trips whose charge was refunded, taken out of the stored fact.

A refund arrives as a row of its own, equal to the trip but with the charge negated. The load rejects
that row, since its fare is not positive, and so keeps a trip that earned nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.cleaning import DROPOFF, PICKUP, keep_rows, trip_id
from tripyard.operators.joins import broadcast_checked, flag_possible
from tripyard.plans.store import FACT, WarehouseStore, overwrite_partitions
from tripyard.session import ensure_checkpoint_dir

VOIDED = "voided_trips"
#: What a refund shares with its trip, apart from the fare and the total, which are negated.
SAME = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance")
CHARGES = ("fare_amount", "total_amount")


def refunded_trips(raw: DataFrame, voided: DataFrame) -> DataFrame:
    """Ids of the valid trips in ``raw`` that its refunds void, those in ``voided`` included.

    Each refund voids one trip of those that it fits, null fitting null. Trips that are voided already come
    first, so a refund that has been used voids no other trip later; the rest follow by id.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    keys = [*SAME, *CHARGES]
    refunds = raw.where("fare_amount < 0").select(*SAME, *[(-F.col(c)).alias(c) for c in CHARGES])
    refunds = refunds.groupBy(*keys).agg(F.count("*").alias("refunds")).withColumn("charge", F.monotonically_increasing_id()).checkpoint()
    trips = flag_possible(keep_rows(raw), refunds, keys).where("possible").select(trip_id().alias("trip_id"), *keys).alias("t")
    fits = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    fitting = trips.join(broadcast_checked(refunds)[0].alias("r"), fits).select("trip_id", "charge", "refunds")
    known = voided.select("trip_id", F.lit(True).alias("known"))
    order = Window.partitionBy("charge").orderBy(F.col("known").desc_nulls_last(), "trip_id")
    return fitting.join(known, "trip_id", "left").withColumn("place", F.row_number().over(order)).where("place <= refunds").select("trip_id")


def void_refunded_trips(store: WarehouseStore, raw: DataFrame) -> DataFrame:
    """Move refunded trips from the stored fact to the table ``voided_trips``; trips and revenue per month, with and without them.

    ``raw`` holds the delivered rows, refunds included, with the columns that trip ids are made of. Voided
    trips are stored before the fact is rewritten, month by month, so a run that stops half way is
    completed by the next, and running again voids no more. A month that is
    loaded anew gets its voided trips back; run this again after it.
    """
    fact = store.table(FACT)
    store.spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(VOIDED)} LIKE {store.name(FACT)}")
    voided = store.table(VOIDED)
    new = refunded_trips(raw, voided).join(voided, "trip_id", "left_anti").checkpoint()
    leaving = flag_possible(fact, new, ["trip_id"]).where("possible").join(new, "trip_id", "left_semi")
    leaving.select(*fact.columns).write.insertInto(store.name(VOIDED))
    store.refresh(VOIDED)

    key = ["trip_id", "pickup_month"]
    ids = store.table(VOIDED).select(*key)
    flagged = flag_possible(fact, ids, key)
    months = [r[0] for r in flagged.where("possible").join(ids, key, "left_semi").select("pickup_month").distinct().collect()]
    if months:
        flagged = flagged.where(F.col("pickup_month").isin(months))
        # Only trips that may be voided are compared and moved; the others are written by the tasks that read them.
        compared = flagged.where("possible").join(ids, key, "left_anti").select(*fact.columns).hint("rebalance", "pickup_month")
        left = flagged.where("NOT possible").select(*fact.columns).unionByName(compared)
        some_left = {r[0] for r in left.select("pickup_month").distinct().collect()}
        overwrite_partitions(left, store.name(FACT))
        for month in set(months) - some_left:
            store.empty_month(month)
        store.refresh(FACT)
    return refunds_by_month(store)


def refunds_by_month(store: WarehouseStore) -> DataFrame:
    """Loaded and voided trips of each month, with the fares of all loaded trips and of those that are left."""
    kept = store.table(FACT).select("pickup_month", "fare_amount", F.lit(False).alias("voided"))
    both = kept.unionByName(store.table(VOIDED).select("pickup_month", "fare_amount", F.lit(True).alias("voided")))
    revenue = lambda fares: F.coalesce(F.sum(fares), F.lit(0)).cast("decimal(20,2)")
    return both.groupBy("pickup_month").agg(
        F.count("*").alias("loaded_trips"),
        F.count_if("voided").alias("voided_trips"),
        revenue(F.col("fare_amount")).alias("loaded_revenue"),
        revenue(F.when(~F.col("voided"), F.col("fare_amount"))).alias("net_revenue"),
    )
