"""Small hand-built raw trip rows for rule tests (all values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tripyard.schemas import CURRENT_LAYOUT
from tripyard.sources.raw import conform_raw

BASE = {
    "source_file": "green_tripdata_2024-01.parquet",
    "VendorID": 1,
    "lpep_pickup_datetime": dt.datetime(2024, 1, 15, 8, 44, 0),
    "lpep_dropoff_datetime": dt.datetime(2024, 1, 15, 8, 54, 0),
    "store_and_fwd_flag": "N",
    "RatecodeID": 1.0,
    "PULocationID": 74,
    "DOLocationID": 75,
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.3,
    "total_amount": 12.3,
    "payment_type": 1.0,
    "trip_type": 1.0,
    "congestion_surcharge": 0.0,
}


def row(**changes):
    r = dict(BASE)
    r.update(changes)
    return tuple(r[f.name] for f in CURRENT_LAYOUT.fields)


def raw_frame(spark, rows):
    """Conformed raw rows with lineage columns: position = list index."""
    df = spark.createDataFrame(rows, CURRENT_LAYOUT)
    df = df.withColumn("origin_file", F.lit("test.parquet")).withColumn(
        "origin_row", F.monotonically_increasing_id()
    )
    return conform_raw(df)


def seconds_later(seconds, start=BASE["lpep_pickup_datetime"]):
    return start + dt.timedelta(seconds=seconds)
