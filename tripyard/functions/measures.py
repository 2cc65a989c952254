"""Exact sums, means, shares and rounding, defined once for every query.

Queries aggregate in two steps: first per integer dimension key on the fact
(``key_summary``), then again per dimension attribute after joining the small
summary to the dimension (``rollup``). Both steps only add counts and exact
sums, so the final means are exact whatever the grouping path: money is
summed as decimal cents, distances as whole hundredths of a mile, minutes and
passengers as integers. Columns a query never reads are pruned by Catalyst
before the scan.

Rounded outputs are rounded half away from zero from the exact rational value
(``a / b`` with integer ``a`` and ``b``), computed with integer arithmetic, so
no binary floating-point tie can round the wrong way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the additive measures produced by key_summary.
TRIPS = "n_trips"
FARE = "fare_sum"  # decimal(20,2)
TOTAL = "total_sum"  # decimal(20,2)
TIP = "tip_sum"  # decimal(20,2)
DIST = "dist_hundredths"  # bigint, hundredths of a mile
DUR = "duration_sum"  # bigint minutes
PAX = "passenger_sum"  # bigint

ADDITIVE = (TRIPS, FARE, TOTAL, TIP, DIST, DUR, PAX)

_EXACT = "decimal(38,0)"


def distance_hundredths(c: Column | str = "trip_distance_miles") -> Column:
    """Stored distance (already rounded to 2 places) as whole hundredths of a mile."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * 100).try_cast("bigint")


def additive_measures() -> list[Column]:
    """The additive aggregates every summary carries."""
    return [
        F.count(F.lit(1)).alias(TRIPS),
        F.sum("fare_amount").alias(FARE),
        F.sum("total_amount").alias(TOTAL),
        F.sum("tip_amount").alias(TIP),
        F.sum(distance_hundredths()).alias(DIST),
        F.sum(F.col("trip_duration_minutes").cast("bigint")).alias(DUR),
        F.sum(F.col("passenger_count").cast("bigint")).alias(PAX),
    ]


def key_summary(facts: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Facts aggregated per integer key: trip count and exact sums.

    A partial aggregate runs before the shuffle, so a hot key (one pickup zone
    holding a large share of trips) costs one row per task, not a skewed
    partition.
    """
    return facts.groupBy(*keys).agg(*additive_measures())


def rollup(summary: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate a key summary (joined to dimension attributes) by other keys."""
    present = [m for m in ADDITIVE if m in summary.columns]
    return summary.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in present])


# ---------------------------------------------------------------- unrounded


def mean_money(total: str = FARE, n: str = TRIPS) -> Column:
    """Mean of a money column from its exact decimal sum; null when there are no rows."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


def mean_distance(dist: str = DIST, n: str = TRIPS) -> Column:
    """Mean distance in miles from the exact sum of hundredths."""
    return F.try_divide(F.col(dist).cast("double"), F.col(n).cast("double") * 100)


def mean_of(total: str, n: str = TRIPS) -> Column:
    """Mean of an integer measure (minutes, passengers)."""
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))


# ---------------------------------------------------------------- rounded


def round_half_away(numer: Column, denom: Column) -> Column:
    """numer / denom rounded to an integer, halves away from zero; null if denom is 0.

    Both arguments must be integer valued. Works on decimal(38,0), so sums of
    cents over very large tables do not overflow.
    """
    a = numer.cast(_EXACT)
    b = denom.cast(_EXACT)
    # floor((2|a| + b) / 2b) with an exact remainder: decimal division alone
    # would round its quotient before the floor.
    x = F.abs(a) * 2 + b
    y = b * 2
    q = ((x - x % y) / y).cast(_EXACT)
    return F.when(b > 0, F.when(a < 0, -q).otherwise(q))


def hundredths(numer: Column, denom: Column) -> Column:
    """numer / denom (a value in hundredths) rounded half away, as a 2-place double."""
    return (round_half_away(numer, denom).cast("double") / 100).alias("_")


def _cents(total: str) -> Column:
    return F.col(total) * 100


def round_mean_money(total: str = FARE, n: str = TRIPS) -> Column:
    """Mean of a money column, rounded to 2 places half away from zero."""
    return hundredths(_cents(total), F.col(n))


def round_mean_distance(dist: str = DIST, n: str = TRIPS) -> Column:
    """Mean distance, rounded to 2 places half away from zero."""
    return hundredths(F.col(dist), F.col(n))


def round_mean_of(total: str, n: str = TRIPS) -> Column:
    """Mean of an integer measure, rounded to 2 places half away from zero."""
    return hundredths(F.col(total) * 100, F.col(n))


def round_money(total: str = FARE) -> Column:
    """An exact money sum (already 2 places) as double."""
    return F.col(total).cast("double")


def round_share(part: Column, whole: Column) -> Column:
    """part * 100 / whole rounded to 2 places, halves away from zero."""
    return hundredths(part * 10000, whole)


def round_ratio_money_per_distance(total: str = FARE, dist: str = DIST) -> Column:
    """Money sum / distance sum (dollars per mile), rounded; null when the distance sum is 0."""
    return hundredths(_cents(total) * 100, F.col(dist))


def round_speed(dist: str = DIST, dur: str = DUR) -> Column:
    """(mean distance / mean minutes) * 60 from exact sums, rounded; miles per hour."""
    return hundredths(F.col(dist) * 60, F.col(dur))


def share_window_total(n: str = TRIPS) -> Column:
    """Sum of n over the whole (already aggregated, so small) result."""
    from pyspark.sql import Window

    return F.sum(n).over(Window.partitionBy())


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Order a small result whose size is bounded by dimension members.

    The result rows are sent to one task and sorted there, after whatever
    made them has run in parallel, which skips the
    sampling job and range shuffle of a global sort; only use it on results
    of at most a few hundred thousand rows (one row per day, zone, code...).
    """
    return df.repartition(1).sortWithinPartitions(*cols)
