"""Schemas of the raw trip layouts, the unified raw trip rows and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Amount columns shared by both delivered layouts, in file order.
AMOUNT_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Coded columns that arrive as floats or wide integers and become int.
CODE_COLUMNS = (
    "VendorID",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "payment_type",
    "trip_type",
)


def _layout(vendor, location, with_congestion: bool) -> T.StructType:
    fields = [
        T.StructField("source_file", T.StringType()),
        T.StructField("VendorID", vendor),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", location),
        T.StructField("DOLocationID", location),
        T.StructField("passenger_count", T.DoubleType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS]
    fields += [
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
    ]
    if with_congestion:
        fields.append(T.StructField("congestion_surcharge", T.DoubleType()))
    return T.StructType(fields)


# The current delivered layout (2021 onwards): int vendor and zone ids.
CURRENT_LAYOUT = _layout(T.IntegerType(), T.IntegerType(), with_congestion=True)

# The older delivered layout: float vendor, 64-bit zone ids, no congestion surcharge.
LEGACY_LAYOUT = _layout(T.DoubleType(), T.LongType(), with_congestion=False)

# One raw trip row after both layouts are combined.
RAW_TRIPS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_month", T.IntegerType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS]
    + [
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_TRIPS.fields)

# Lineage columns carried next to raw rows so that trip ids survive rewrites
# (archive copies, staging): the physical file a row was read from and its
# position in that file.
ORIGIN_FILE = "origin_file"
ORIGIN_ROW = "origin_row"

MONEY = T.DecimalType(10, 2)

FACT_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_key", T.IntegerType()),
        T.StructField("pickup_location_key", T.IntegerType()),
        T.StructField("dropoff_location_key", T.IntegerType()),
        T.StructField("payment_type_key", T.IntegerType()),
        T.StructField("rate_code_key", T.IntegerType()),
        T.StructField("pickup_date_key", T.IntegerType()),
        T.StructField("pickup_time_key", T.IntegerType()),
        T.StructField("dropoff_time_key", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_duration_minutes", T.IntegerType()),
        T.StructField("trip_distance_miles", T.DoubleType()),
        T.StructField("fare_amount", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("pickup_month", T.IntegerType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_TRIPS.fields)

WIDE_FACT_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("pickup_date_key", T.IntegerType()),
        T.StructField("pickup_time_key", T.IntegerType()),
        T.StructField("dropoff_date_key", T.IntegerType()),
        T.StructField("dropoff_time_key", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("trip_type_id", T.IntegerType()),
        T.StructField("trip_duration_minutes", T.IntegerType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_key", T.IntegerType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("is_airport", T.BooleanType()),
        T.StructField("is_downtown", T.BooleanType()),
        T.StructField("is_tourist_area", T.BooleanType()),
        T.StructField("is_boro_zone", T.BooleanType()),
        T.StructField("is_yellow_zone", T.BooleanType()),
    ]
)

LOCATION_COLUMNS = tuple(f.name for f in DIM_LOCATION.fields)

TAXI_ZONES = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

LOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("overwrite", T.BooleanType()),
    ]
)
