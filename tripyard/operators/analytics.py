"""Analytical queries and view bodies over the warehouse.

Every query aggregates the fact per integer key first (partial aggregate
before the shuffle, so skewed keys are harmless), joins the small summary to
broadcast dimensions, and re-aggregates by dimension attributes. Unless a
query says otherwise, joins are inner, revenue is the sum of fare_amount and
nothing is rounded. Top-k queries break ties on their group columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import measures as M
from tripyard.plans.warehouse import Warehouse

N = M.TRIPS

#: Key of the payment type "Credit card".
CARD_PAYMENT = 1


def _count(name: str) -> Column:
    return F.col(N).cast("bigint").alias(name)


def _money_sum(name: str, total: str = M.FARE) -> Column:
    return F.col(total).cast("decimal(20,2)").alias(name)


def _by_date(wh: Warehouse, attributes, facts: DataFrame | None = None) -> DataFrame:
    summary = M.key_summary(wh.facts if facts is None else facts, ["pickup_date_key"])
    return wh.attach_date(summary, attributes)


def _by_pickup_zone(wh: Warehouse, attributes=("location_id", "zone_name", "borough")) -> DataFrame:
    summary = M.key_summary(wh.facts, ["pickup_location_key"])
    return wh.attach_location(summary, "pickup_location_key", attributes=attributes)


def _by_route(wh: Warehouse, attributes=("location_id", "zone_name", "borough")) -> DataFrame:
    summary = M.key_summary(wh.facts, ["pickup_location_key", "dropoff_location_key"])
    summary = wh.attach_location(summary, "pickup_location_key", "pickup_", attributes)
    return wh.attach_location(summary, "dropoff_location_key", "dropoff_", attributes)


def _share_of_result() -> Column:
    return M.round_share(F.col(N), M.share_window_total(N))


# ------------------------------------------------------------------ calendar


def daily_trends(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Trips, fare revenue, mean fare and mean distance per day of one year."""
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    facts = wh.facts.filter(
        F.col("pickup_month").between(year * 100 + 1, year * 100 + 12)
        & F.col("pickup_date_key").between(lo, hi)
    )
    days = _by_date(wh, ["full_date", "day_name", "is_weekend", "year"], facts).filter(F.col("year") == year)
    r = M.rollup(days, ["full_date", "day_name", "is_weekend"])
    return M.sort_small(r.select(
        "full_date",
        "day_name",
        "is_weekend",
        _count("total_trips"),
        _money_sum("daily_revenue"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
    ), "full_date")


def weekend_vs_weekday(wh: Warehouse) -> DataFrame:
    """Trips, fare revenue, mean fare and mean duration for weekday and weekend pickups."""
    r = M.rollup(_by_date(wh, ["is_weekend"]), ["is_weekend"])
    return M.sort_small(r.select(
        "is_weekend",
        F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type"),
        _count("total_trips"),
        _money_sum("total_revenue"),
        M.mean_money().alias("avg_fare"),
        M.mean_of(M.DUR).alias("avg_duration"),
    ), "is_weekend")


def monthly_trends(wh: Warehouse) -> DataFrame:
    """Trips, fare revenue, mean distance and passengers for every calendar month with trips."""
    r = M.rollup(_by_date(wh, ["year", "month", "month_name"]), ["year", "month", "month_name"])
    return M.sort_small(r.select(
        "year",
        "month",
        "month_name",
        _count("total_trips"),
        _money_sum("total_revenue"),
        M.mean_distance().alias("avg_distance"),
        F.col(M.PAX).cast("bigint").alias("total_passengers"),
    ), "year", "month")


def seasonal_trends(wh: Warehouse) -> DataFrame:
    """Trips, fare revenue, mean fare and mean distance per meteorological season, all years together."""
    r = M.rollup(_by_date(wh, ["season"]), ["season"])
    return M.sort_small(r.select(
        "season",
        _count("total_trips"),
        _money_sum("total_revenue"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
    ), F.desc("total_trips"), "season")


def top_revenue_days(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k days with the highest fare revenue, with trip count and mean fare; ties by date."""
    r = M.rollup(_by_date(wh, ["full_date", "day_name"]), ["full_date", "day_name"])
    return (
        r.select(
            "full_date",
            "day_name",
            _count("total_trips"),
            _money_sum("daily_revenue"),
            M.mean_money().alias("avg_fare"),
        )
        .orderBy(F.desc("daily_revenue"), "full_date")
        .limit(k)
    )


def month_over_month(wh: Warehouse) -> DataFrame:
    """Monthly trips and revenue with the change against the previous month that has data.

    The window runs over one row per month, so its single partition is tiny.
    """
    r = M.rollup(_by_date(wh, ["year", "month"]), ["year", "month"])
    monthly = r.select(
        "year",
        "month",
        _count("trips"),
        _money_sum("revenue"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
    )
    prev = F.lag("trips").over(Window.orderBy("year", "month"))
    change = F.col("trips") - prev
    return (
        M.sort_small(monthly.withColumn("trip_change", change.cast("bigint"))
        .withColumn("trip_change_pct", M.round_share(F.col("trip_change"), prev)), "year", "month")
    )


def trip_summary_by_date(wh: Warehouse) -> DataFrame:
    """Per-day summary over all years with the total charged amount as revenue."""
    r = M.rollup(_by_date(wh, ["full_date", "day_name", "is_weekend"]), ["full_date", "day_name", "is_weekend"])
    return M.sort_small(r.select(
        "full_date",
        "day_name",
        "is_weekend",
        _count("total_trips"),
        _money_sum("total_revenue", M.TOTAL),
        M.mean_money(M.TOTAL).alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
        M.mean_of(M.DUR).alias("avg_duration"),
        F.col(M.PAX).cast("bigint").alias("total_passengers"),
    ), "full_date")


# ------------------------------------------------------------------ clock


def rush_hour_demand(wh: Warehouse) -> DataFrame:
    """Trip counts and mean fare by part of day and rush-hour flag of the pickup quarter hour."""
    s = wh.attach_time(M.key_summary(wh.facts, ["pickup_time_key"]), ["time_of_day", "is_rush_hour"])
    r = M.rollup(s, ["time_of_day", "is_rush_hour"])
    return M.sort_small(r.select(
        "time_of_day", "is_rush_hour", _count("trips"), M.mean_money().alias("avg_fare")
    ), "time_of_day", "is_rush_hour")


def business_hours_efficiency(wh: Warehouse) -> DataFrame:
    """Mean duration and distance of trips picked up inside and outside business hours."""
    s = wh.attach_time(M.key_summary(wh.facts, ["pickup_time_key"]), ["is_business_hours"])
    r = M.rollup(s, ["is_business_hours"])
    return M.sort_small(r.select(
        "is_business_hours",
        M.mean_of(M.DUR).alias("avg_duration"),
        M.mean_distance().alias("avg_distance"),
    ), "is_business_hours")


# ------------------------------------------------------------------ places


def top_pickup_zones(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k pickup zones (name and borough) with most trips, with fare revenue, mean distance and fare."""
    zones = _by_pickup_zone(wh).filter(F.col("location_id") > 0)
    r = M.rollup(zones, ["zone_name", "borough"])
    return (
        r.select(
            "zone_name",
            "borough",
            _count("total_pickups"),
            _money_sum("total_revenue"),
            M.mean_distance().alias("avg_trip_distance"),
            M.mean_money().alias("avg_fare"),
        )
        .orderBy(F.desc("total_pickups"), "zone_name", "borough")
        .limit(k)
    )


def top_dropoff_zones(wh: Warehouse, k: int = 20) -> DataFrame:
    """The k dropoff zones (name and borough) with most trips, with their fare revenue."""
    summary = M.key_summary(wh.facts, ["dropoff_location_key"])
    zones = wh.attach_location(summary, "dropoff_location_key", attributes=("location_id", "zone_name", "borough"))
    r = M.rollup(zones.filter(F.col("location_id") > 0), ["zone_name", "borough"])
    return (
        r.select("zone_name", "borough", _count("total_dropoffs"), _money_sum("total_revenue"))
        .orderBy(F.desc("total_dropoffs"), "zone_name", "borough")
        .limit(k)
    )


def popular_routes(wh: Warehouse, min_trips: int = 100, k: int = 30) -> DataFrame:
    """The k most frequent pickup-to-dropoff zone pairs with at least ``min_trips`` trips, with mean distance, fare and duration."""
    routes = _by_route(wh).filter((F.col("pickup_location_id") > 0) & (F.col("dropoff_location_id") > 0))
    r = M.rollup(
        routes.select(
            F.col("pickup_zone_name").alias("pickup_zone"),
            F.col("dropoff_zone_name").alias("dropoff_zone"),
            F.col("pickup_borough"),
            F.col("dropoff_borough"),
            *M.ADDITIVE,
        ),
        ["pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough"],
    )
    return (
        r.filter(F.col(N) >= min_trips)
        .select(
            "pickup_zone",
            "dropoff_zone",
            "pickup_borough",
            "dropoff_borough",
            _count("trip_count"),
            M.mean_distance().alias("avg_distance"),
            M.mean_money().alias("avg_fare"),
            M.mean_of(M.DUR).alias("avg_duration"),
        )
        .orderBy(F.desc("trip_count"), "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
        .limit(k)
    )


def airport_trips(wh: Warehouse) -> DataFrame:
    """From-airport (wins when both ends are airports), to-airport and other trips."""
    routes = _by_route(wh, attributes=("is_airport",))
    kind = (
        F.when(F.col("pickup_is_airport"), "From Airport")
        .when(F.col("dropoff_is_airport"), "To Airport")
        .otherwise("Non-Airport")
    )
    r = M.rollup(routes.withColumn("trip_type", kind), ["trip_type"])
    return M.sort_small(r.select(
        "trip_type",
        _count("total_trips"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
        M.mean_of(M.DUR).alias("avg_duration"),
    ), F.desc("total_trips"), "trip_type")


def trip_summary_by_location(wh: Warehouse) -> DataFrame:
    """Trips, charged revenue (total_amount) and mean distance per pickup zone."""
    zones = _by_pickup_zone(wh).filter(F.col("location_id") != -1)
    r = M.rollup(zones, ["zone_name", "borough"])
    return M.sort_small(r.select(
        "zone_name",
        "borough",
        _count("total_trips"),
        _money_sum("total_revenue", M.TOTAL),
        M.mean_distance().alias("avg_distance"),
    ), F.desc("total_trips"), "zone_name", "borough")


def zone_revenue_by_county(wh: Warehouse) -> DataFrame:
    """Trips and charged revenue per county, boroughs renamed to counties."""
    from tripyard.operators.dimensions import boroughs_to_counties

    zones = boroughs_to_counties(_by_pickup_zone(wh, attributes=("borough",)))
    r = M.rollup(zones, ["borough"])
    return M.sort_small(r.select(
        "borough",
        _count("total_trips"),
        _money_sum("total_revenue", M.TOTAL),
        M.mean_distance().alias("avg_distance"),
    ), F.desc("total_trips"), "borough")


# ------------------------------------------------------------------ codes


def payment_distribution(wh: Warehouse) -> DataFrame:
    """Trips, share of trips, fare revenue and mean fare per payment method (names merge)."""
    s = wh.attach_payment(M.key_summary(wh.facts, ["payment_type_key"]), ["payment_name", "is_electronic"])
    r = M.rollup(s, ["payment_name", "is_electronic"])
    return M.sort_small(r.select(
        "payment_name",
        "is_electronic",
        _count("total_trips"),
        _share_of_result().alias("percentage"),
        _money_sum("total_revenue"),
        M.mean_money().alias("avg_fare"),
    ), F.desc("total_trips"), "payment_name", "is_electronic")


def payment_analysis_view(wh: Warehouse) -> DataFrame:
    """Trips, charged revenue (total_amount), mean tip and share of trips per payment method."""
    s = wh.attach_payment(M.key_summary(wh.facts, ["payment_type_key"]), ["payment_name", "is_electronic"])
    r = M.rollup(s, ["payment_name", "is_electronic"])
    return M.sort_small(r.select(
        "payment_name",
        "is_electronic",
        _count("total_trips"),
        _money_sum("total_revenue", M.TOTAL),
        M.mean_money(M.TIP).alias("avg_tip"),
        _share_of_result().alias("percentage"),
    ), F.desc("total_trips"), "payment_name", "is_electronic")


def vendor_comparison(wh: Warehouse) -> DataFrame:
    """Listed vendors compared on trips, fare revenue and mean fare, distance, duration and passengers."""
    s = wh.attach_vendor(M.key_summary(wh.facts, ["vendor_key"]), ["vendor_id", "vendor_name"])
    r = M.rollup(s.filter(F.col("vendor_id") > 0), ["vendor_name"])
    return M.sort_small(r.select(
        "vendor_name",
        _count("total_trips"),
        _money_sum("total_revenue"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
        M.mean_of(M.DUR).alias("avg_duration"),
        M.mean_of(M.PAX).alias("avg_passengers"),
    ), F.desc("total_trips"), "vendor_name")


def rate_code_usage(wh: Warehouse) -> DataFrame:
    """Trips, share of trips, mean fare and mean distance per rate code."""
    s = wh.attach_rate_code(M.key_summary(wh.facts, ["rate_code_key"]), ["rate_code_desc"])
    r = M.rollup(s, ["rate_code_desc"])
    return M.sort_small(r.select(
        "rate_code_desc",
        _count("total_trips"),
        _share_of_result().alias("percentage"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
    ), F.desc("total_trips"), "rate_code_desc")


def passenger_distribution(wh: Warehouse) -> DataFrame:
    """Trips by passenger count for trips with at least one passenger."""
    r = M.key_summary(wh.facts.filter(F.col("passenger_count") > 0), ["passenger_count"])
    return M.sort_small(r.select(
        "passenger_count",
        _count("total_trips"),
        _share_of_result().alias("percentage"),
        M.mean_money().alias("avg_fare"),
        M.mean_distance().alias("avg_distance"),
    ), "passenger_count")


# ------------------------------------------------------------------ efficiency

DISTANCE_BANDS = ("< 1 mile", "1-5 miles", "5-10 miles", "10+ miles")


def distance_band(distance: Column) -> Column:
    """Distance band of a trip: under 1 mile, 1-5, 5-10, or 10 miles and more."""
    return (
        F.when(distance < 1, DISTANCE_BANDS[0])
        .when(distance < 5, DISTANCE_BANDS[1])
        .when(distance < 10, DISTANCE_BANDS[2])
        .otherwise(DISTANCE_BANDS[3])
    )


def distance_efficiency(wh: Warehouse) -> DataFrame:
    """Revenue per mile and per minute as means of per-trip ratios, by distance band."""
    dist = F.col("trip_distance_miles")
    dur = F.col("trip_duration_minutes")
    fare = F.col("fare_amount").cast("double")
    facts = wh.facts.filter((dist > 0) & (dur > 0))
    r = facts.groupBy(distance_band(dist).alias("distance_category")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(fare / dist).alias("revenue_per_mile"),
        F.avg(fare / dur).alias("revenue_per_minute"),
        F.avg(dist).alias("avg_distance"),
        F.avg(dur.cast("double")).alias("avg_duration"),
        (F.sum("fare_amount").cast("double") / F.count(F.lit(1))).alias("avg_fare"),
    )
    order = F.array_position(F.array(*[F.lit(b) for b in DISTANCE_BANDS]), F.col("distance_category"))
    return M.sort_small(r, order)


# ------------------------------------------------------------------ added views


def hourly_zone_demand(wh: Warehouse) -> DataFrame:
    """Trips, fare revenue and mean fare per pickup zone and pickup hour (0-23).

    The hour is the pickup's own hour, from the quarter-hour time key. Zones
    sharing a name and borough merge; facts without a zone row drop out.
    """
    facts = wh.facts.withColumn("hour", (F.col("pickup_time_key") / 100).cast("int"))
    summary = M.key_summary(facts, ["pickup_location_key", "hour"])
    zones = wh.attach_location(summary, "pickup_location_key", attributes=("location_id", "zone_name", "borough"))
    r = M.rollup(zones.filter(F.col("location_id") > 0), ["zone_name", "borough", "hour"])
    return M.sort_small(r.select(
        "zone_name",
        "borough",
        "hour",
        _count("trips"),
        _money_sum("revenue"),
        M.mean_money().alias("avg_fare"),
    ), "zone_name", "borough", "hour")


def tip_rate_by_payment(wh: Warehouse) -> DataFrame:
    """Tips as a share of fares per payment method: trips, tip and fare totals, tip_rate_pct.

    tip_rate_pct = tip total * 100 / fare total, rounded to 2 places half
    away from zero (a ratio of sums, so large fares weigh more).
    """
    s = wh.attach_payment(M.key_summary(wh.facts, ["payment_type_key"]), ["payment_name", "is_electronic"])
    r = M.rollup(s, ["payment_name", "is_electronic"])
    return M.sort_small(r.select(
        "payment_name",
        "is_electronic",
        _count("trips"),
        _money_sum("tip_total", M.TIP),
        _money_sum("fare_total"),
        M.hundredths(F.col(M.TIP) * 1000000, F.col(M.FARE) * 100).alias("tip_rate_pct"),
    ), F.desc("trips"), "payment_name", "is_electronic")


def tip_rate_by_zone(wh: Warehouse) -> DataFrame:
    """Tips as a share of fares per pickup zone (name and borough), for trips paid by card.

    Only card tips are recorded, so other payments would lower the rate.
    tip_pct is a ratio of sums, rounded to 2 places; null where the fares add up to zero.
    """
    by_card = wh.facts.where(F.col("payment_type_key") == CARD_PAYMENT)
    summary = M.key_summary(by_card, ["pickup_location_key"])
    r = M.rollup(wh.attach_location(summary, "pickup_location_key", attributes=("zone_name", "borough")), ["zone_name", "borough"])
    return M.sort_small(r.select(
        "zone_name",
        "borough",
        _count("card_trips"),
        _money_sum("total_fare"),
        _money_sum("total_tip", M.TIP),
        M.hundredths(F.col(M.TIP) * 1000000, F.col(M.FARE) * 100).alias("tip_pct"),
    ), F.desc("card_trips"), "zone_name", "borough")


def revenue_subtotals(wh: Warehouse) -> DataFrame:
    """Trips and fare revenue by vendor, payment method and rate code with every subtotal, where 'All' stands for all values.

    Facts are summed per key combination once; all eight levels are built from those few sums.
    """
    names = ["vendor_name", "payment_name", "rate_code_desc"]
    s = M.key_summary(wh.facts, ["vendor_key", "payment_type_key", "rate_code_key"])
    s = wh.attach_rate_code(wh.attach_payment(wh.attach_vendor(s, ["vendor_name"]), ["payment_name"]), ["rate_code_desc"])
    levels = s.cube(*names).agg(
        F.sum(M.TRIPS).alias(M.TRIPS), F.sum(M.FARE).alias(M.FARE), *[F.grouping(name).alias(f"all_{name}") for name in names]
    )
    named = [F.when(F.col(f"all_{name}") == 1, "All").otherwise(F.col(name)).alias(name) for name in names]
    return M.sort_small(levels.select(*named, _count("trips"), _money_sum("revenue")), *names)


COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "congestion_surcharge")


def revenue_by_component(wide: DataFrame) -> DataFrame:
    """Charged revenue of each month by component, and what the components leave unexplained.

    Amounts count in whole cents, so a month's nine revenues add up to its total exactly. ``percentage`` is
    the share of that total, rounded to 2 places halves away from zero; null if the total is 0.
    """
    cents = lambda name: F.coalesce(F.rint(F.nanvl(name, F.lit(None)) * 100).cast("decimal(38,0)"), F.lit(0))
    months = wide.groupBy((F.col("pickup_date_key") / 100).cast("int").alias("pickup_month")).agg(
        *[F.sum(cents(name)).alias(name) for name in COMPONENTS], F.sum(cents("total_amount")).alias("total")
    )
    parts = [F.struct(F.lit(name).alias("component"), F.col(name).alias("cents")) for name in COMPONENTS]
    rest = F.col("total") - sum(F.col(name) for name in COMPONENTS)
    parts.append(F.struct(F.lit("unexplained").alias("component"), rest.cast("decimal(38,0)").alias("cents")))
    part = F.col("part.cents") * F.signum("total").cast("int")
    return M.sort_small(months.select("pickup_month", "total", F.explode(F.array(*parts)).alias("part")).select(
        "pickup_month",
        "part.component",
        (F.col("part.cents") / 100).cast("decimal(20,2)").alias("revenue"),
        M.hundredths(part * 10000, F.abs("total")).alias("percentage"),
    ), "pickup_month", "component")
