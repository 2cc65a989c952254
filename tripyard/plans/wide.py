"""The wide-layout warehouse: timestamps and every amount, stored by pickup day and loaded month by month.

A month's trips fill the days of that month and no others, so writing them replaces whole days. Which
months are complete is recorded after their days are written. A month that was stopped half way has no record; the next
run writes it again over what is there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import dimensions as D
from tripyard.operators.cleaning import to_wide_facts
from tripyard.operators.joins import broadcast_checked
from tripyard.plans.store import FACT, WarehouseStore, overwrite_partitions
from tripyard.schemas import WIDE_FACT_TRIPS

LOADED_MONTHS = "loaded_months"
#: Rush hours of the wide layout's clock.
RUSH_HOURS = ((7, 10), (16, 19))

#: Key of each dimension and the fact's references to it.
REFERENCES = {
    "dim_vendor": ("vendor_id", ("vendor_id",)),
    "dim_rate_code": ("rate_code_id", ("rate_code_id",)),
    "dim_payment_type": ("payment_type_id", ("payment_type_id",)),
    "dim_trip_type": ("trip_type_id", ("trip_type_id",)),
    "dim_location": ("location_id", ("pickup_location_id", "dropoff_location_id")),
    "dim_date": ("date_key", ("pickup_date_key", "dropoff_date_key")),
    "dim_time": ("time_key", ("pickup_time_key", "dropoff_time_key")),
}


def _seeds(spark: SparkSession, zones: DataFrame) -> dict[str, DataFrame]:
    members = D.wide_dimension_seeds(spark)

    def seed(dimension: str, *more: str) -> DataFrame:
        own = members.where(F.col("dimension") == dimension)
        return own.select(F.col("id").alias(f"{dimension}_id"), "name", "description", *more, "is_active")

    return {
        "dim_vendor": seed("vendor"),
        "dim_rate_code": seed("rate_code"),
        "dim_payment_type": seed("payment_type", "is_electronic"),
        "dim_trip_type": D.dim_trip_type(spark),
        "dim_location": D.zones_to_locations(zones),
        "dim_date": D.dim_date(spark),
        "dim_time": D.dim_time(spark, RUSH_HOURS),
    }


def create_wide_warehouse(spark: SparkSession, location: str, zones: DataFrame, database: str | None = None) -> WarehouseStore:
    """Create what is absent of the wide warehouse at ``location``, and seed the dimensions that are empty."""
    store = WarehouseStore(spark, database or f"tripyard_wide_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}` LOCATION '{location}'")
    ddl = lambda schema: ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(FACT)} ({ddl(WIDE_FACT_TRIPS)}) USING parquet PARTITIONED BY (pickup_date_key)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(LOADED_MONTHS)} (month int, loaded_at timestamp) USING parquet")
    for name, rows in _seeds(spark, zones).items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(name)} ({ddl(rows.schema)}) USING parquet")
        store.seed_if_empty(name, rows)
    return store


def load_wide_months(store: WarehouseStore, raw: DataFrame) -> list[int]:
    """Store the valid trips of every month in ``raw`` that is not stored yet; returns those months."""
    stored = store.table(LOADED_MONTHS).select(F.col("month").alias("file_month"))
    delivered = raw.where("file_month IS NOT NULL").select("file_month").distinct()
    months = sorted(row[0] for row in delivered.join(stored, "file_month", "left_anti").collect())
    if months:
        wide = to_wide_facts(raw.where(F.col("file_month").isin(months)))
        overwrite_partitions(wide.select(*store.table(FACT).columns).hint("rebalance", "pickup_date_key"), store.name(FACT))
        record = store.spark.createDataFrame([(month,) for month in months], "month int").coalesce(1)
        record.withColumn("loaded_at", F.current_timestamp()).write.insertInto(store.name(LOADED_MONTHS))
    return months


def wide_table_counts(store: WarehouseStore) -> DataFrame:
    """One row per table: table_name, records, and for dimensions unmatched_facts.

    Those are the facts of which a reference is not null and has no row in the dimension. All dimensions are checked in one pass over the fact.
    """
    facts, missing = store.table(FACT).select(*[column for _, columns in REFERENCES.values() for column in columns]), {}
    counts = {}
    for dimension, (key, columns) in REFERENCES.items():
        counts[dimension] = store.table(dimension).count()
        keys = broadcast_checked(store.table(dimension).select(key).distinct())[0]
        unmatched = F.lit(False)
        for column in columns:
            facts = facts.join(keys.select(F.col(key).alias(column), F.lit(True).alias(f"{column}_found")), column, "left")
            unmatched = unmatched | (F.col(column).isNotNull() & F.col(f"{column}_found").isNull())
        missing[dimension] = unmatched
    found = facts.agg(F.count("*").alias(FACT), *[F.count_if(unmatched).alias(name) for name, unmatched in missing.items()]).first()
    rows = [(FACT, found[FACT], None), *[(name, counts[name], found[name]) for name in REFERENCES]]
    return store.spark.createDataFrame(rows, "table_name string, records bigint, unmatched_facts bigint").orderBy("table_name")
