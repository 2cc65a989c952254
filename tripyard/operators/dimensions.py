"""Dimension builders: code seeds, calendar, clock and locations.

Seeds and generated dimensions have sizes fixed by their parameters (3, 7 or
96 rows; one row per day of a date range), so they are safe to broadcast.
The location dimension is the zone lookup plus placeholder rows for zone ids
that valid trips use but the lookup lacks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import RESERVED_ZONE_IDS, date_key
from tripyard.schemas import DIM_LOCATION, LOCATION_COLUMNS

# Vendor seed: key = id, name, active. -1 is the unknown member.
VENDORS = [
    (1, "Creative Mobile Technologies", True),
    (2, "VeriFone Inc.", True),
    (-1, "Unknown", False),
]

# Payment type seed: key = id, name, electronic. 5 and -1 share the name 'Unknown'.
PAYMENT_TYPES = [
    (1, "Credit card", True),
    (2, "Cash", False),
    (3, "No charge", False),
    (4, "Dispute", False),
    (5, "Unknown", False),
    (6, "Voided trip", False),
    (-1, "Unknown", False),
]

# Rate code seed: key = id, description.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (-1, "Unknown"),
]

# Trip type seed of the wide layout: id, name, description, active.
TRIP_TYPES = [
    (1, "Street-hail", "Street-hail trip", True),
    (2, "Dispatch", "Dispatch trip", True),
    (99, "Unknown", "Unknown trip type", False),
]

# Wide layout seeds: dimension, id, name, description, electronic, active.
# The wide layout has no -1 member: unknown rate codes are 99 and unknown
# vendors and payment types have no row.
WIDE_SEEDS = [
    ("vendor", 1, "Creative Mobile Technologies, LLC", "CMT - Creative Mobile Technologies", None, True),
    ("vendor", 2, "VeriFone Inc.", "VeriFone taxi technology provider", None, True),
    ("rate_code", 1, "Standard rate", "Standard metered rate", None, True),
    ("rate_code", 2, "JFK", "JFK Airport flat fare", None, True),
    ("rate_code", 3, "Newark", "Newark Airport flat fare", None, True),
    ("rate_code", 4, "Nassau or Westchester", "Nassau or Westchester County rate", None, True),
    ("rate_code", 5, "Negotiated fare", "Negotiated fare", None, True),
    ("rate_code", 6, "Group ride", "Group ride", None, True),
    ("rate_code", 99, "Unknown", "Unknown or missing rate code", None, False),
    ("payment_type", 1, "Credit card", "Credit card payment", True, True),
    ("payment_type", 2, "Cash", "Cash payment", False, True),
    ("payment_type", 3, "No charge", "No charge trip", False, True),
    ("payment_type", 4, "Dispute", "Disputed trip", False, True),
    ("payment_type", 5, "Unknown", "Unknown payment type", False, False),
    ("payment_type", 6, "Voided trip", "Voided trip", False, False),
]

# Borough to county renaming; other boroughs keep their names.
BOROUGH_TO_COUNTY = {
    "Brooklyn": "Kings",
    "Manhattan": "New York",
    "Staten Island": "Richmond",
    "EWR": "Essex",
}

# Service zones that mark an airport in the warehouse location dimension.
AIRPORT_SERVICE_ZONES = ("Airports", "EWR")

DEFAULT_DATE_RANGE = (_dt.date(2018, 1, 1), _dt.date(2030, 12, 31))
DEFAULT_RUSH_HOURS = ((7, 9), (17, 19))
MONDAY_FIRST = "monday"
SUNDAY_FIRST = "sunday"


def dim_vendor(spark: SparkSession) -> DataFrame:
    """Vendor dimension: key = id, name, active flag; -1 is the unknown member."""
    return spark.createDataFrame(
        VENDORS, "vendor_key int, vendor_name string, is_active boolean"
    ).select("vendor_key", F.col("vendor_key").alias("vendor_id"), "vendor_name", "is_active")


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Payment type dimension: key = id, name, electronic flag."""
    return spark.createDataFrame(
        PAYMENT_TYPES, "payment_type_key int, payment_name string, is_electronic boolean"
    ).select(
        "payment_type_key",
        F.col("payment_type_key").alias("payment_type_id"),
        "payment_name",
        "is_electronic",
    )


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """Rate code dimension: key = id, description."""
    return spark.createDataFrame(RATE_CODES, "rate_code_key int, rate_code_desc string").select(
        "rate_code_key", F.col("rate_code_key").alias("rate_code_id"), "rate_code_desc"
    )


def dim_trip_type(spark: SparkSession) -> DataFrame:
    """Trip type dimension of the wide layout; 99 is the inactive unknown member."""
    return spark.createDataFrame(
        TRIP_TYPES, "trip_type_id int, trip_type_name string, description string, is_active boolean"
    )


def wide_dimension_seeds(spark: SparkSession) -> DataFrame:
    """Vendor, rate code and payment type seeds of the wide layout, one row per member."""
    return spark.createDataFrame(
        WIDE_SEEDS,
        "dimension string, id int, name string, description string, "
        "is_electronic boolean, is_active boolean",
    )


# ------------------------------------------------------------------ calendar


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_of_week(d: Column, week_start: str = MONDAY_FIRST) -> Column:
    """Monday 0 .. Sunday 6, or Sunday 0 .. Saturday 6 when the week starts on Sunday."""
    if week_start == MONDAY_FIRST:
        return F.weekday(d)
    if week_start == SUNDAY_FIRST:
        return F.dayofweek(d) - 1
    raise ValueError(f"week_start must be {MONDAY_FIRST!r} or {SUNDAY_FIRST!r}")


def season(month: Column) -> Column:
    """Meteorological season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def calendar_rows(days: DataFrame, week_start: str = MONDAY_FIRST) -> DataFrame:
    """Calendar attributes of a one-column frame of dates named ``full_date``."""
    d = F.col("full_date")
    weekday = F.weekday(d)
    return days.select(
        date_key(d).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_of_week(d, week_start).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        weekday.isin(5, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        season(F.month(d)).alias("season"),
        F.weekofyear(d).alias("week_of_year"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("month_key"),
    )


def date_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per day in [start, end] (none when start > end), generated in parallel."""
    start, end = _as_date(start), _as_date(end)
    n_days = max((end - start).days + 1, 0)
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )


def dim_date(
    spark: SparkSession,
    start=DEFAULT_DATE_RANGE[0],
    end=DEFAULT_DATE_RANGE[1],
    week_start: str = MONDAY_FIRST,
) -> DataFrame:
    """Calendar dimension, one row per day; 4,748 rows with the defaults."""
    return calendar_rows(date_range(spark, start, end), week_start)


def calendar_week_start(calendar: DataFrame) -> str:
    """Infer a calendar's week start from one of its rows (Monday when empty)."""
    row = calendar.select("full_date", "day_of_week").limit(1).collect()
    if not row:
        return MONDAY_FIRST
    monday_based = row[0]["full_date"].weekday()
    return MONDAY_FIRST if row[0]["day_of_week"] == monday_based else SUNDAY_FIRST


def extend_dim_date(
    calendar: DataFrame, start, end, week_start: str | None = None
) -> DataFrame:
    """The calendar plus a row for each day of [start, end] it lacks.

    Existing rows are kept unchanged; new rows use the calendar's week start.
    Adding a range twice equals adding it once.
    """
    spark = calendar.sparkSession
    week_start = week_start or calendar_week_start(calendar)
    new_days = date_range(spark, start, end).join(
        calendar.select("full_date"), "full_date", "left_anti"
    )
    return calendar.unionByName(calendar_rows(new_days, week_start))


# ------------------------------------------------------------------ clock


def dim_time(spark: SparkSession, rush_hours=DEFAULT_RUSH_HOURS) -> DataFrame:
    """96 quarter hours with part of day, business-hour and rush-hour flags."""
    slot = F.col("id")
    hour = (slot / 4).cast("int")
    minute = ((slot % 4) * 15).cast("int")
    rush = F.lit(False)
    for lo, hi in rush_hours:
        rush = rush | ((hour >= lo) & (hour < hi))
    return spark.range(96).select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.when((hour >= 5) & (hour < 12), "Morning")
        .when((hour >= 12) & (hour < 17), "Afternoon")
        .when((hour >= 17) & (hour < 21), "Evening")
        .otherwise("Night")
        .alias("time_of_day"),
        ((hour >= 9) & (hour < 17)).alias("is_business_hours"),
        rush.alias("is_rush_hour"),
        F.when(hour.isin(0, 12), 12).when(hour > 12, hour - 12).otherwise(hour).cast("int").alias("hour_12"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
    )


# ------------------------------------------------------------------ locations


def zones_to_locations(zones: DataFrame) -> DataFrame:
    """The wide layout's location rows: only service zone 'Airports' is an airport."""
    sz = F.col("service_zone")
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        sz.alias("service_zone"),
        (sz == "Airports").alias("is_airport"),
        (sz == "Boro Zone").alias("is_boro_zone"),
        (sz == "Yellow Zone").alias("is_yellow_zone"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    )


def zone_locations(zones: DataFrame) -> DataFrame:
    """The warehouse location rows of the zone lookup: key = id, names unchanged."""
    sz = F.col("service_zone")
    loc_id = F.col("LocationID").cast("int")
    return zones.select(
        loc_id.alias("location_key"),
        loc_id.alias("location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
        sz.alias("service_zone"),
        sz.isin(*AIRPORT_SERVICE_ZONES).alias("is_airport"),
        F.lit(False).alias("is_downtown"),
        F.lit(False).alias("is_tourist_area"),
        (sz == "Boro Zone").alias("is_boro_zone"),
        (sz == "Yellow Zone").alias("is_yellow_zone"),
    )


def placeholder_locations(ids: DataFrame, id_col: str = "location_id", key_col: str | None = None) -> DataFrame:
    """Placeholder location rows 'Zone <id>' in borough 'Unknown' for the given ids."""
    key = F.col(key_col or id_col).cast("int")
    loc_id = F.col(id_col).cast("int")
    false = F.lit(False)
    return ids.select(
        key.alias("location_key"),
        loc_id.alias("location_id"),
        F.concat(F.lit("Zone "), loc_id.cast("string")).alias("zone_name"),
        F.lit("Unknown").alias("borough"),
        F.lit(None).cast("string").alias("service_zone"),
        false.alias("is_airport"),
        false.alias("is_downtown"),
        false.alias("is_tourist_area"),
        false.alias("is_boro_zone"),
        false.alias("is_yellow_zone"),
    )


def used_zone_ids(facts: DataFrame) -> DataFrame:
    """Distinct pickup and dropoff keys of facts that could need a placeholder.

    Keys > 0 and not the lookup's reserved unknown ids. The explode feeds a
    partial aggregate, so each task ships at most one row per zone id.
    """
    ids = facts.select(
        F.explode(F.array("pickup_location_key", "dropoff_location_key")).alias("location_id")
    )
    return (
        ids.filter((F.col("location_id") > 0) & ~F.col("location_id").isin(*RESERVED_ZONE_IDS))
        .distinct()
    )


def infer_locations(facts: DataFrame, known: DataFrame, known_id: str = "LocationID") -> DataFrame:
    """Placeholder rows for zone ids that facts use and ``known`` lacks.

    ``known`` is the zone lookup (``LocationID``) or a location dimension
    (pass ``known_id="location_id"``). Both sides of the anti join are
    dimension-sized; the planner picks the join from their measured sizes.
    """
    known_ids = known.select(F.col(known_id).cast("int").alias("location_id"))
    missing = used_zone_ids(facts).join(known_ids, "location_id", "left_anti")
    return placeholder_locations(missing)


def dim_location(zones: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Lookup zones plus placeholders for ids the facts use; no row for key -1."""
    base = zone_locations(zones)
    if facts is None:
        return base
    return base.unionByName(infer_locations(facts, zones))


def boroughs_to_counties(locations: DataFrame) -> DataFrame:
    """Borough values renamed to county names; exact, case-sensitive, idempotent."""
    borough = F.col("borough")
    renamed = None
    for old, new in BOROUGH_TO_COUNTY.items():
        renamed = (F.when(borough == old, new) if renamed is None else renamed.when(borough == old, new))
    return locations.withColumn("borough", renamed.otherwise(borough))


def insert_missing(target: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged plus one candidate row per key the target lacks.

    Existing rows win. Both sides are dimension-sized.
    """
    new_rows = candidates.dropDuplicates([key]).join(target.select(key), key, "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


# ------------------------------------------------------------------ key allocation


def ordinal_index(df: DataFrame, order_col: str, name: str = "ordinal", bucket_bits: int = 16) -> DataFrame:
    """1-based position of each row when ordered by a distinct integer column.

    Rows are grouped into buckets of the high bits of the value; a small
    per-bucket count table (at most 2**(32 - bucket_bits) rows) gives each
    bucket its offset, and ``row_number`` runs within buckets in parallel.
    No single task has to see every row.
    """
    value = F.col(order_col).cast("long")
    bucketed = df.withColumn("_bucket", F.shiftright(value, bucket_bits))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(value))
    return (
        bucketed.withColumn("_pos", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )


def assign_location_keys(ids: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look up the location key of each zone id, allocating keys for unknown ids.

    ``ids`` has one column ``location_id`` (distinct ids). Ids found by
    ``location_id`` get their key; missing ids, in ascending order, get keys
    m+1, m+2, ... where m is the largest positive key (0 if none).
    Returns ``(mapping, new_rows)``: mapping has location_id, location_key,
    is_new; new_rows are the placeholder rows to add to the dimension.
    """
    existing = locations.select("location_id", "location_key").dropDuplicates(["location_id"])
    max_key = locations.agg(F.max(F.when(F.col("location_key") > 0, F.col("location_key")))).first()[0] or 0
    found = ids.join(existing, "location_id", "inner").select(
        "location_id", "location_key", F.lit(False).alias("is_new")
    )
    missing = ids.join(existing.select("location_id"), "location_id", "left_anti")
    allocated = ordinal_index(missing, "location_id").select(
        "location_id", (F.lit(max_key) + F.col("ordinal")).cast("int").alias("location_key")
    )
    mapping = found.unionByName(allocated.withColumn("is_new", F.lit(True)))
    new_rows = placeholder_locations(allocated, "location_id", "location_key")
    return mapping, new_rows


def empty_locations(spark: SparkSession) -> DataFrame:
    """An empty location dimension with its schema."""
    return spark.createDataFrame([], DIM_LOCATION).select(*LOCATION_COLUMNS)
