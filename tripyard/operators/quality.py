"""Data-quality checks: raw-file profiles, filter accounting, duplicates,
orphaned keys, load completeness and the audit of declared keys.

Each check is one aggregate over the fact or the raw rows; membership tests
against dimensions are broadcast joins, so every check is a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import measures as M
from tripyard.operators.cleaning import filter_outcome, in_file_month
from tripyard.operators.dimensions import zone_locations
from tripyard.plans.warehouse import Warehouse, flag_known, flag_known_location
from tripyard.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT
from tripyard.sources.tables import TripSources


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str, aggregated: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into one row per name, in the given order."""
    rows = F.array(
        *[F.struct(F.lit(i).alias("_i"), F.lit(n).alias(name_col), c.cast("bigint").alias(value_col)) for i, (n, c) in enumerate(pairs)]
    )
    return aggregated.select(F.inline(rows)).orderBy("_i").drop("_i")


# ------------------------------------------------------------------ raw inputs


def _layouts(spark: SparkSession, sources: TripSources):
    for paths, layout in ((sources.current, CURRENT_LAYOUT), (sources.legacy, LEGACY_LAYOUT)):
        if paths:
            yield paths, spark.read.schema(layout).parquet(*paths)


def profile_raw(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Per delivered file: row count, column list, earliest and latest pickup. Rejects nothing."""
    parts = []
    for paths, df in _layouts(spark, sources):
        # The column list comes from the files' own footers, not our layout.
        delivered = [c for c in spark.read.parquet(*paths).columns if c != "source_file"]
        parts.append(
            df.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min("lpep_pickup_datetime").alias("min_pickup"),
                F.max("lpep_pickup_datetime").alias("max_pickup"),
            ).select(
                "source_file",
                "row_count",
                F.array(*[F.lit(c) for c in delivered]).alias("columns"),
                "min_pickup",
                "max_pickup",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return M.sort_small(out, "source_file")


def trip_filter_audit(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Every raw row accounted for: out of its month, bad values, or kept as a fact."""
    from tripyard.sources.raw import read_raw_trips

    raw = read_raw_trips(spark, sources)
    outcome = filter_outcome()
    return (
        M.sort_small(raw.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(outcome == "out_of_month").alias("out_of_month"),
            F.count_if(outcome == "bad_values").alias("bad_values"),
            F.count_if(outcome == "kept").alias("kept"),
        ), "source_file")
    )


def out_of_month_breakdown(spark: SparkSession, sources: TripSources, window_days: int = 7) -> DataFrame:
    """Why rows fall outside their file's month, per delivered file.

    null_pickup: no pickup time; late_records: pickups in the ``window_days``
    days before the month (records delivered a month late); early_records:
    pickups in the ``window_days`` days after it; far_off: any other pickup
    outside the month (clock errors). They add up to out_of_month.
    """
    from tripyard.sources.raw import read_raw_trips

    raw = read_raw_trips(spark, sources)
    pickup = F.col("lpep_pickup_datetime")
    month_start = F.make_timestamp_ntz(
        (F.col("file_month") / 100).cast("int"), F.col("file_month") % 100, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    next_start = month_start + F.expr("INTERVAL 1 MONTH")
    window = F.expr(f"INTERVAL {int(window_days)} DAYS")
    out = ~in_file_month()
    # A file without a month in its name has no month start: its rows are neither late nor early.
    late = out & F.coalesce((pickup < month_start) & (pickup >= month_start - window), F.lit(False))
    early = out & F.coalesce((pickup >= next_start) & (pickup < next_start + window), F.lit(False))
    return (
        M.sort_small(raw.groupBy("source_file")
        .agg(
            F.count_if(out).alias("out_of_month"),
            F.count_if(out & pickup.isNull()).alias("null_pickup"),
            F.count_if(late).alias("late_records"),
            F.count_if(early).alias("early_records"),
            F.count_if(out & pickup.isNotNull() & ~late & ~early).alias("far_off"),
        ), "source_file")
    )


def duplicate_raw_rows(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Per delivered file: rows that exactly repeat another row of the same file.

    Rows are compared on every delivered column (null equals null, NaN equals
    NaN) by which columns are null and two 64-bit hashes of the others, so that
    a few bytes of each row are shuffled instead of all its columns. A file
    holding a large share of all rows is not a hot key; the per-file totals
    are then a partial aggregate.
    """
    parts = []
    for _, df in _layouts(spark, sources):
        nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
        hashes = [F.xxhash64(nulls, *df.columns), F.xxhash64(*reversed(df.columns), nulls)]
        copies = df.groupBy("source_file", *hashes).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.groupBy("source_file").agg(
                F.sum("_copies").cast("bigint").alias("raw_rows"),
                (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return M.sort_small(out, "source_file")


# ------------------------------------------------------------------ warehouse


def orphan_keys(wh: Warehouse) -> DataFrame:
    """Four rows: facts whose vendor, pickup zone, dropoff zone or payment type has no dimension row."""
    f = wh.facts.select("vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key")
    f = flag_known(f, wh, "vendor_key", "vendors", "vendor_key", "_v")
    f = flag_known_location(f, wh, "pickup_location_key", "_pu")
    f = flag_known_location(f, wh, "dropoff_location_key", "_do")
    f = flag_known(f, wh, "payment_type_key", "payment_types", "payment_type_key", "_p")
    counts = f.agg(
        F.count_if(~F.col("_v")).alias("v"),
        F.count_if(~F.col("_pu")).alias("pu"),
        F.count_if(~F.col("_do")).alias("do"),
        F.count_if(~F.col("_p")).alias("p"),
    )
    return _stack(
        [
            ("Missing Vendor", F.col("v")),
            ("Missing Pickup Location", F.col("pu")),
            ("Missing Dropoff Location", F.col("do")),
            ("Missing Payment Type", F.col("p")),
        ],
        "issue_type",
        "issue_count",
        counts,
    )


def load_completeness(wh: Warehouse) -> DataFrame:
    """Per delivered file with facts: fact count, unknown-key counts and load time span."""
    def unknown(c: str) -> Column:
        return F.count_if(F.col(c) == -1)

    return (
        M.sort_small(wh.facts.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            unknown("vendor_key").alias("missing_vendor"),
            unknown("pickup_location_key").alias("missing_pickup_location"),
            unknown("dropoff_location_key").alias("missing_dropoff_location"),
            unknown("payment_type_key").alias("missing_payment_type"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        ), "source_file")
    )


def orphan_time_keys(wh: Warehouse) -> DataFrame:
    """One row: facts whose pickup time key is missing from the clock dimension."""
    f = flag_known(wh.facts.select("pickup_time_key"), wh, "pickup_time_key", "times", "time_key", "_t")
    return f.agg(F.count_if(~F.col("_t")).cast("bigint").alias("orphaned_pickup_times"))


def trip_metrics(wh: Warehouse) -> DataFrame:
    """One row: trip count and unrounded mean distance, duration and fare."""
    s = wh.facts.agg(*M.additive_measures())
    return s.select(
        F.col(M.TRIPS).cast("bigint").alias("total_trips"),
        M.mean_distance().alias("avg_distance"),
        M.mean_of(M.DUR).alias("avg_duration"),
        M.mean_money().alias("avg_fare"),
    )


def fact_coverage(wh: Warehouse) -> DataFrame:
    """One row: number of facts and their first and last pickup date key."""
    return wh.facts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.min("pickup_date_key").cast("int").alias("min_date"),
        F.max("pickup_date_key").cast("int").alias("max_date"),
    )


def table_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the clock dimension, the location dimension and the fact."""
    spark = wh.spark
    counts = [
        ("dim_location", wh.location_dimension().count()),
        ("dim_time", wh.times.count()),
        ("fact_trips", wh.facts.count()),
    ]
    return M.sort_small(spark.createDataFrame(counts, "table_name string, records bigint"), "table_name")


def _key_rule(df: DataFrame, key: str) -> Column:
    """Null keys plus rows minus distinct non-null keys."""
    return F.count_if(F.col(key).isNull()) + F.count(key) - F.count_distinct(key)


def _unique_rule(df: DataFrame, key: str) -> Column:
    """Non-null rows minus distinct non-null values."""
    return F.count(key) - F.count_distinct(key)


def constraint_violations(wh: Warehouse) -> DataFrame:
    """Seventeen rules over the fact and dimensions: primary keys, unique ids, foreign keys."""
    # Placeholder locations are one row for each zone id that the lookup lacks, so where they are
    # derived only the lookup's rows can break a rule, and the fact need not be read for them.
    locations = wh.locations if wh.locations is not None else zone_locations(wh.zones)
    dims = [
        ("dim_date", wh.dates, "date_key", "full_date", "uq_dim_date_full_date"),
        ("dim_location", locations, "location_key", "location_id", "uq_dim_location_location_id"),
        ("dim_vendor", wh.vendors, "vendor_key", "vendor_id", "uq_dim_vendor_vendor_id"),
        ("dim_payment_type", wh.payment_types, "payment_type_key", "payment_type_id", "uq_dim_payment_type_id"),
        ("dim_rate_code", wh.rate_codes, "rate_code_key", "rate_code_id", "uq_dim_rate_code_id"),
    ]
    results = []
    for name, df, key, natural, uq_name in dims:
        results.append(
            df.agg(_key_rule(df, key).alias("v")).select(
                F.lit(f"pk_{name}").alias("rule_name"), F.col("v").cast("bigint").alias("violations")
            )
        )
    for name, df, key, natural, uq_name in dims:
        results.append(
            df.agg(_unique_rule(df, natural).alias("v")).select(
                F.lit(uq_name).alias("rule_name"), F.col("v").cast("bigint").alias("violations")
            )
        )
    # One pass over the fact answers its primary key and all six foreign keys.
    f = wh.facts.select(
        "trip_id", "vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key", "rate_code_key",
        "pickup_date_key",
    )
    f = flag_known(f, wh, "vendor_key", "vendors", "vendor_key", "_vendor")
    f = flag_known_location(f, wh, "pickup_location_key", "_pickup_location")
    f = flag_known_location(f, wh, "dropoff_location_key", "_dropoff_location")
    f = flag_known(f, wh, "payment_type_key", "payment_types", "payment_type_key", "_payment_type")
    f = flag_known(f, wh, "rate_code_key", "rate_codes", "rate_code_key", "_rate_code")
    f = flag_known(f, wh, "pickup_date_key", "dates", "date_key", "_pickup_date")
    fk_keys = [
        ("fk_vendor", "vendor_key", "_vendor"),
        ("fk_pickup_location", "pickup_location_key", "_pickup_location"),
        ("fk_dropoff_location", "dropoff_location_key", "_dropoff_location"),
        ("fk_payment_type", "payment_type_key", "_payment_type"),
        ("fk_rate_code", "rate_code_key", "_rate_code"),
        ("fk_pickup_date", "pickup_date_key", "_pickup_date"),
    ]
    fact_rules = f.agg(
        _key_rule(f, "trip_id").alias("pk_fact_trips"),
        *[F.count_if(F.col(k).isNotNull() & ~F.col(flag)).alias(rule) for rule, k, flag in fk_keys],
    )
    rules = [("pk_fact_trips", F.col("pk_fact_trips"))] + [(rule, F.col(rule)) for rule, _, _ in fk_keys]
    results.insert(0, _stack(rules, "rule_name", "violations", fact_rules))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
