"""United States federal holidays: the calendar's flag, and how demand on them departs from usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Holidays on a fixed date: month, day, first year.
FIXED = ((1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0))
#: Holidays on a weekday (Monday 0): month, weekday, first and last day of the month that it can fall on.
MOVING = ((1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31), (9, 0, 1, 7), (10, 0, 8, 14), (11, 3, 22, 28))
#: Days before and after a holiday that show what is usual on its weekday.
USUAL_DAYS = (-28, -21, -14, -7, 7, 14, 21, 28)


def is_holiday(day: Column) -> Column:
    """Whether a date is a federal holiday; substitute days for holidays on a weekend are none."""
    month, of_month = F.month(day), F.dayofmonth(day)
    found = F.lit(False)
    for m, d, since in FIXED:
        found = found | ((month == m) & (of_month == d) & (F.year(day) >= since))
    for m, weekday, first, last in MOVING:
        found = found | ((month == m) & (F.weekday(day) == weekday) & of_month.between(first, last))
    return found


def holiday_demand(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips on each holiday from the first to the last day with facts, against the same weekday in the four weeks around it.

    Returns day, trips, usual_trips and change_pct. Usual are the mean trips of those days, without holidays and
    days outside the facts' span; a day without trips counts as 0. usual_trips is null if no day is left,
    and change_pct if there is nothing to compare with. The calendar must cover the facts' days.
    """
    daily = facts.groupBy(F.col("pickup_date_key").alias("date_key")).agg(F.count("*").alias("trips"))
    span = daily.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    days = calendar.join(F.broadcast(span), F.col("date_key").between(F.col("first"), F.col("last")))
    days = days.join(daily, "date_key", "left").select(F.col("full_date").alias("day"), "is_holiday", F.coalesce("trips", F.lit(0)).alias("trips"))
    # Each ordinary day tells the holidays around it what is usual; a holiday tells only itself.
    tells = F.when(F.col("is_holiday"), F.array(F.lit(0))).otherwise(F.array(*[F.lit(n) for n in USUAL_DAYS]))
    told = days.select("is_holiday", "trips", F.explode(F.transform(tells, lambda n: F.date_add("day", n))).alias("day"))
    found = told.groupBy("day").agg(
        F.max(F.when(F.col("is_holiday"), F.col("trips"))).alias("trips"), F.avg(F.when(~F.col("is_holiday"), F.col("trips"))).alias("usual_trips")
    )
    change = F.when(F.col("usual_trips") != 0, (F.col("trips") - F.col("usual_trips")) * 100 / F.col("usual_trips"))
    return found.where("trips IS NOT NULL").withColumn("change_pct", change)


def mark_holidays(calendar: DataFrame) -> DataFrame:
    """The calendar with ``is_holiday`` set on every federal holiday."""
    return calendar.withColumn("is_holiday", is_holiday(F.col("full_date")))
