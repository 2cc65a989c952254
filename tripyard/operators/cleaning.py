"""Raw trip rows -> validated, keyed trip facts.

All rules run as one narrow stage (scan, filter, project): no shuffle, no
Python, and every row is handled where it was read.

A raw row becomes a fact when
  * its pickup lies in its file's month (a pickup is in month M exactly when
    its year and month are M's, so the test compares two integers per row),
  * trip_distance > 0 and fare_amount > 0 (NaN counts as missing), and
  * 0 < duration < 1440, the duration in minutes rounded half to even.
Repeated raw rows stay separate facts with different ids.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    PAYMENT_CODES,
    RATE_CODES,
    VENDOR_CODES,
    code_key,
    date_key,
    duration_minutes,
    location_key,
    money,
    month_number,
    nan_to_null,
    round_cents,
    time_key,
)
from tripyard.schemas import FACT_TRIPS, ORIGIN_FILE, ORIGIN_ROW, WIDE_FACT_TRIPS

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# Default inputs of the trip id: the delivered file, the physical file the row
# was read from and the row's position in it. Contents are never hashed, so
# identical trips keep distinct ids.
DEFAULT_ID_COLUMNS = ("source_file", ORIGIN_FILE, ORIGIN_ROW)


def in_file_month() -> Column:
    """True when the pickup is in the row's file month; false for null pickups or unknown months."""
    return F.coalesce(month_number(PICKUP) == F.col("file_month"), F.lit(False))


def trip_duration() -> Column:
    """Rounded trip duration in minutes of a raw row."""
    return duration_minutes(PICKUP, DROPOFF)


def valid_values() -> Column:
    """Distance and fare positive, rounded duration in (0, 1440); nulls and NaN fail."""
    # 0 < d < 1440 written as |d - 720| < 720 so the duration is evaluated
    # once per row inside the filter.
    rule = (
        (nan_to_null("trip_distance") > 0)
        & (nan_to_null("fare_amount") > 0)
        & (F.abs(trip_duration() - 720) < 720)
    )
    return F.coalesce(rule, F.lit(False))


def filter_month(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup lies in their file's month; null and stray pickups are dropped, not moved."""
    return raw.filter(in_file_month())


def filter_valid(raw: DataFrame) -> DataFrame:
    """Raw rows with positive distance and fare and a rounded duration in (0, 1440) minutes."""
    return raw.filter(valid_values())


def keep_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that become facts (both filters in one predicate, so one pass)."""
    return raw.filter(in_file_month() & valid_values())


def fill_codes(raw: DataFrame) -> DataFrame:
    """Dimension keys of the coded columns: listed codes kept, anything else -1; null passengers 0."""
    return raw.withColumns(
        {
            "vendor_key": code_key(F.coalesce("VendorID", F.lit(-1)), VENDOR_CODES),
            "pickup_location_key": location_key("PULocationID"),
            "dropoff_location_key": location_key("DOLocationID"),
            "payment_type_key": code_key(F.coalesce("payment_type", F.lit(-1)), PAYMENT_CODES),
            "rate_code_key": code_key(F.coalesce("RatecodeID", F.lit(-1)), RATE_CODES),
            "passenger_count": F.coalesce(F.col("passenger_count"), F.lit(0)),
        }
    )


OPTIONAL_AMOUNTS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)


def default_columns(raw: DataFrame) -> DataFrame:
    """Optional amounts added or null-filled with 0.0, and a missing trip type as -1."""
    present = set(raw.columns)
    filled = {c: _zero_if_missing(c, present) for c in OPTIONAL_AMOUNTS}
    filled["trip_type"] = F.coalesce(F.col("trip_type"), F.lit(-1)) if "trip_type" in present else F.lit(-1)
    return raw.withColumns(filled)


def trip_id(id_cols: Sequence[str] = DEFAULT_ID_COLUMNS) -> Column:
    """A 128-bit hex id derived from the row's lineage; stable across reruns."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in id_cols]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)


def _loaded_at(loaded_at: "Column | _dt.datetime | None") -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    return F.lit(loaded_at).cast("timestamp")


def to_facts(
    raw: DataFrame,
    loaded_at=None,
    id_cols: Sequence[str] = DEFAULT_ID_COLUMNS,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Facts of the kept raw rows, in the fact table's column order.

    ``raw`` must carry the columns named by ``id_cols`` (by default the
    lineage columns added by ``read_raw_trips(..., keep_origin=True)``).
    ``loaded_at`` is a timestamp, a Column, or None for the current time.
    ``derive`` is an optional ``DataFrame -> DataFrame`` applied to the kept
    raw rows before projection, for site-specific derived columns.
    """
    kept = keep_rows(raw)
    if derive is not None:
        kept = kept.transform(derive)
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    facts = fill_codes(kept).select(
        trip_id(id_cols).alias("trip_id"),
        "vendor_key",
        "pickup_location_key",
        "dropoff_location_key",
        "payment_type_key",
        "rate_code_key",
        date_key(pickup).alias("pickup_date_key"),
        time_key(pickup).alias("pickup_time_key"),
        time_key(dropoff).alias("dropoff_time_key"),
        "passenger_count",
        trip_duration().alias("trip_duration_minutes"),
        round_cents("trip_distance").alias("trip_distance_miles"),
        money("fare_amount").alias("fare_amount"),
        F.coalesce(money("tip_amount"), F.lit(0).cast("decimal(10,2)")).alias("tip_amount"),
        F.coalesce(money("total_amount"), F.lit(0).cast("decimal(10,2)")).alias("total_amount"),
        F.col("source_file"),
        _loaded_at(loaded_at).alias("loaded_at"),
        F.col("file_month").alias("pickup_month"),
    )
    return facts.select(*[F.col(f.name).cast(f.dataType) for f in FACT_TRIPS.fields])


def _zero_if_missing(name: str, columns) -> Column:
    if name not in columns:
        return F.lit(0.0)
    return F.coalesce(nan_to_null(name), F.lit(0.0))


def to_wide_facts(raw: DataFrame, id_cols: Sequence[str] = DEFAULT_ID_COLUMNS) -> DataFrame:
    """The kept rows projected into the wide fact layout.

    Unknown vendor and payment codes are null, unknown rate code and trip
    type 99; timestamps, the store-and-forward flag and every amount are kept.
    """
    kept = default_columns(keep_rows(raw))
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    vendor, payment, rate, trip_type = (F.col(c) for c in ("VendorID", "payment_type", "RatecodeID", "trip_type"))
    wide = kept.select(
        trip_id(id_cols).alias("trip_id"),
        F.when(vendor.isin(*VENDOR_CODES), vendor).alias("vendor_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        location_key("PULocationID").alias("pickup_location_id"),
        location_key("DOLocationID").alias("dropoff_location_id"),
        date_key(pickup).alias("pickup_date_key"),
        time_key(pickup).alias("pickup_time_key"),
        date_key(dropoff).alias("dropoff_date_key"),
        time_key(dropoff).alias("dropoff_time_key"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).alias("passenger_count"),
        round_cents("trip_distance").alias("trip_distance"),
        F.when(rate.isin(*RATE_CODES), rate).otherwise(F.lit(99)).alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        F.when(payment.isin(*PAYMENT_CODES), payment).alias("payment_type_id"),
        round_cents("fare_amount").alias("fare_amount"),
        *[F.col(c) for c in ("extra", "mta_tax", "tip_amount", "tolls_amount")],
        nan_to_null("ehail_fee").alias("ehail_fee"),
        *[F.col(c) for c in ("improvement_surcharge", "total_amount", "congestion_surcharge")],
        F.when(trip_type.isin(1, 2), trip_type).otherwise(F.lit(99)).alias("trip_type_id"),
        trip_duration().alias("trip_duration_minutes"),
    )
    return wide.select(*[F.col(f.name).cast(f.dataType) for f in WIDE_FACT_TRIPS.fields])


def filter_outcome() -> Column:
    """'out_of_month', 'bad_values' or 'kept' for a raw row, in the order the rules apply."""
    return (
        F.when(~in_file_month(), F.lit("out_of_month"))
        .when(~valid_values(), F.lit("bad_values"))
        .otherwise(F.lit("kept"))
    )
