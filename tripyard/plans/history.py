"""Location attributes as they were on the day of a trip.

The history of the location dimension is a stored table with the first and last day of each version. Every
change writes a whole new history beside the earlier ones, which is small and leaves no half-written state;
readers take the latest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import broadcast_checked
from tripyard.plans.store import WarehouseStore
from tripyard.schemas import DIM_LOCATION, LOCATION_COLUMNS

HISTORY = "dim_location_history"
#: Days that stand for "always before" and "until further notice".
FIRST_DAY, LAST_DAY = dt.date(1600, 1, 1), dt.date(9999, 12, 31)
_COLUMNS = [*LOCATION_COLUMNS, "valid_from", "valid_to"]


def location_history(store: WarehouseStore) -> DataFrame:
    """Every version of every location with the first (valid_from) and last day (valid_to) it holds for."""
    stored = store.table(HISTORY)
    return stored.where(F.col("edition") == (stored.agg(F.max("edition")).first()[0] or 0)).select(*_COLUMNS)


def _store(store: WarehouseStore, history: DataFrame) -> None:
    edition = (store.table(HISTORY).agg(F.max("edition")).first()[0] or 0) + 1
    history.coalesce(1).withColumn("edition", F.lit(edition)).select(*_COLUMNS, "edition").write.insertInto(store.name(HISTORY))


def start_history(store: WarehouseStore, locations: DataFrame) -> None:
    """Create the history with the given locations, each valid on all days; an existing history stays as it is."""
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in DIM_LOCATION.fields)
    store.spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(HISTORY)} ({ddl}, valid_from date, valid_to date, edition int) USING parquet PARTITIONED BY (edition)")
    if store.table(HISTORY).isEmpty():
        _store(store, locations.withColumns({"valid_from": F.lit(FIRST_DAY), "valid_to": F.lit(LAST_DAY)}))


def change_locations(store: WarehouseStore, locations: DataFrame, day: dt.date) -> int:
    """Record the state of some locations from ``day`` on; returns how many got a new version.

    The version that holds on that day ends the day before if any column differs, and the new one holds as long as it did. A change
    on the first day of a version replaces it. New locations hold for all earlier days too; locations that
    ``locations`` lacks keep their versions. The same change again does nothing.
    """
    history, at = location_history(store), F.lit(day)
    state = F.struct(*LOCATION_COLUMNS)
    new = locations.select("location_key", state.alias("new"))
    joined = history.join(new, "location_key", "left")
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(state) & at.between(F.col("valid_from"), F.col("valid_to"))
    split = joined.withColumn("changed", changed)
    unknown = new.join(history.select("location_key"), "location_key", "left_anti")
    count = split.where("changed").count() + unknown.count()
    if count:
        before = split.where(~F.col("changed") | (F.col("valid_from") < at)).withColumn("valid_to", F.when(F.col("changed"), F.date_sub(at, 1)).otherwise(F.col("valid_to")))
        after = split.where("changed").select("new.*", at.alias("valid_from"), "valid_to")
        first = unknown.select("new.*", F.lit(FIRST_DAY).alias("valid_from"), F.lit(LAST_DAY).alias("valid_to"))
        _store(store, before.select(*_COLUMNS).unionByName(after.select(*_COLUMNS)).unionByName(first))
    return count


def revenue_by_borough_then(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Trips and fare revenue per month and borough, each trip under the borough its pickup zone had that day.

    Facts are summed per zone and day first. The history is joined by zone, and by the day within its version.
    """
    key = F.col("pickup_date_key")
    day = F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)
    daily = facts.groupBy("pickup_month", F.col("pickup_location_key").alias("location_key"), day.alias("day")).agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))
    versions = broadcast_checked(history.select("location_key", "borough", "valid_from", "valid_to"))[0]
    then = daily.join(versions, "location_key").where(F.col("day").between(F.col("valid_from"), F.col("valid_to")))
    return then.groupBy("pickup_month", "borough").agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
