"""Published names of a stored warehouse, for later sessions that know only its location.

Publishing stores the definitions of all tables and views in a small dataset beside
the tables. ``open_warehouse`` reads it and makes the names known to its own session, so no catalog service
has to outlive the session that published. Views are stored as queries, never as rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.plans.store import DIMENSIONS, FACT, WarehouseStore

DEFINITIONS = "published_definitions"
_COLUMNS = "object_name string, kind string, definition string, partition_column string, version int"

# Means come from exact sums: amounts are decimals, distances whole hundredths of a mile.
_MEAN_DISTANCE = "sum(CAST(rint(trip_distance_miles * 100) AS BIGINT)) / CAST(count(*) * 100 AS DOUBLE) AS avg_distance"

VIEW_QUERIES = {
    "vw_trip_summary_by_date": f"""
        SELECT full_date, day_name, is_weekend, count(*) AS total_trips,
               CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
               CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_fare, {_MEAN_DISTANCE},
               sum(CAST(trip_duration_minutes AS BIGINT)) / CAST(count(*) AS DOUBLE) AS avg_duration,
               sum(CAST(passenger_count AS BIGINT)) AS total_passengers
        FROM fact_trips JOIN dim_date ON date_key = pickup_date_key
        GROUP BY full_date, day_name, is_weekend""",
    "vw_trip_summary_by_location": f"""
        SELECT zone_name, borough, count(*) AS total_trips,
               CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, {_MEAN_DISTANCE}
        FROM fact_trips JOIN dim_location ON location_key = pickup_location_key
        WHERE location_id <> -1
        GROUP BY zone_name, borough""",
    # The share of all trips is rounded to two places, halves up, in whole numbers.
    "vw_payment_analysis": """
        SELECT payment_name, is_electronic, total_trips, total_revenue, avg_tip,
               (20000 * total_trips + all_trips) div (2 * all_trips) / 100D AS percentage
        FROM (SELECT payment_name, is_electronic, count(*) AS total_trips,
                     CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
                     CAST(sum(tip_amount) AS DOUBLE) / count(*) AS avg_tip, sum(count(*)) OVER () AS all_trips
              FROM fact_trips f JOIN dim_payment_type p ON p.payment_type_key = f.payment_type_key
              GROUP BY payment_name, is_electronic)""",
    "vw_data_quality_orphans": """
        SELECT stack(4, 'Missing Vendor', vendors, 'Missing Pickup Location', pickups,
                        'Missing Dropoff Location', dropoffs, 'Missing Payment Type', payments) AS (issue_type, issue_count)
        FROM (SELECT count_if(v.vendor_key IS NULL) AS vendors, count_if(a.location_key IS NULL) AS pickups,
                     count_if(b.location_key IS NULL) AS dropoffs, count_if(p.payment_type_key IS NULL) AS payments
              FROM fact_trips f
              LEFT JOIN dim_vendor v ON v.vendor_key = f.vendor_key
              LEFT JOIN dim_location a ON a.location_key = f.pickup_location_key
              LEFT JOIN dim_location b ON b.location_key = f.dropoff_location_key
              LEFT JOIN dim_payment_type p ON p.payment_type_key = f.payment_type_key)""",
}


def _location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _definitions(store: WarehouseStore) -> list[tuple]:
    out = []
    for name in (FACT, *DIMENSIONS):
        schema = store.table(name).schema
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        out.append((name, "table", columns, "pickup_month" if name == FACT else None))
    return out + [(name, "view", " ".join(query.split()), None) for name, query in VIEW_QUERIES.items()]


def published(spark: SparkSession, location: str) -> DataFrame | None:
    """The latest definition of every published name at a warehouse location; None if nothing was published."""
    path = f"{location.rstrip('/')}/{DEFINITIONS}"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    try:
        if files.load(path).select("path").isEmpty():
            return None
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return None
    latest = F.row_number().over(Window.partitionBy("object_name").orderBy(F.desc("version")))
    return spark.read.schema(_COLUMNS).parquet(path).withColumn("latest", latest).where("latest = 1").drop("latest")


def publish_warehouse(store: WarehouseStore) -> str:
    """Store the definitions of the warehouse's tables and views beside them; returns the location to open.

    Definitions that were published before and have not changed are not written again.
    """
    spark, location = store.spark, _location(store.spark, store.database)
    known = published(spark, location)
    before = {row.object_name: row for row in known.collect()} if known is not None else {}
    version = max((row.version for row in before.values()), default=0) + 1
    new = [one for one in _definitions(store) if one[0] not in before or one != tuple(before[one[0]])[:4]]
    if new:
        spark.createDataFrame([(*one, version) for one in new], _COLUMNS).coalesce(1).write.mode("append").parquet(f"{location}/{DEFINITIONS}")
    return location


def open_warehouse(spark: SparkSession, location: str, database: str | None = None) -> WarehouseStore:
    """Make every name published at ``location`` known to this session, in ``database`` (by default a new one).

    Opening again under the same name finds months that other sessions have loaded since.
    """
    known = published(spark, location)
    if known is None:
        raise LookupError(f"no published warehouse at {location}")
    store = WarehouseStore(spark, database or f"tripyard_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}` LOCATION '{location}'")
    objects = sorted(known.collect(), key=lambda row: (row.kind, row.object_name))  # tables before views
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(store.database)  # views look up their tables in the database they were made in
    try:
        for row in objects:
            if row.kind == "view":
                spark.sql(f"CREATE OR REPLACE VIEW {store.name(row.object_name)} AS {row.definition}")
                continue
            partitioned = f"PARTITIONED BY ({row.partition_column})" if row.partition_column else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {store.name(row.object_name)} ({row.definition}) USING parquet {partitioned} "
                f"LOCATION '{location.rstrip('/')}/{row.object_name}'"
            )
            if row.partition_column:
                spark.catalog.recoverPartitions(store.name(row.object_name))
            store.refresh(row.object_name)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return store


def published_counts(store: WarehouseStore) -> DataFrame:
    """One row per published name: object_name, kind and its number of rows."""
    known = published(store.spark, _location(store.spark, store.database))
    counts = [(row.object_name, row.kind, store.table(row.object_name).count()) for row in known.select("object_name", "kind").collect()]
    return store.spark.createDataFrame(counts, "object_name string, kind string, records bigint").orderBy("object_name")
