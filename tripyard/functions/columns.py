"""Row-level column rules of the warehouse, as built-in Spark expressions.

Every function returns a ``Column`` so the rules stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes each dimension lists; any other code maps to the unknown member -1.
VENDOR_CODES = (1, 2)
PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
RATE_CODES = (1, 2, 3, 4, 5, 6)

# Zone ids that the zone lookup reserves for unknown places; they never get
# a placeholder location row.
RESERVED_ZONE_IDS = (264, 265)

UNKNOWN_KEY = -1

def col(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes null, so that it fails comparisons like a missing value."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def truncate_code(c: Column | str) -> Column:
    """A code delivered as float or wide integer, truncated toward zero to int.

    Null, NaN and values outside the int range give null.
    """
    c = col(c)
    return nan_to_null(c.cast("double")).try_cast("int")


def code_key(c: Column | str, allowed) -> Column:
    """The code when the dimension lists it, else the unknown key -1."""
    c = col(c)
    return F.when(c.isin(*allowed), c).otherwise(F.lit(UNKNOWN_KEY))


def location_key(c: Column | str) -> Column:
    """A positive zone id is its own key (no upper bound); anything else is -1."""
    c = col(c)
    return F.when(c > 0, c).otherwise(F.lit(UNKNOWN_KEY))


def month_number(ts: Column | str) -> Column:
    """YYYYMM of a timestamp."""
    ts = col(ts)
    return F.year(ts) * 100 + F.month(ts)


def date_key(ts: Column | str) -> Column:
    """YYYYMMDD of a timestamp or date."""
    ts = col(ts)
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def time_key(ts: Column | str) -> Column:
    """HHMM of a timestamp with the minute floored to its quarter hour (08:44 -> 830)."""
    ts = col(ts)
    minute = F.minute(ts)
    return F.hour(ts) * 100 + minute - minute % 15


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Elapsed wall-clock minutes rounded half to even; 0 when either end is missing.

    30 s rounds to 0, 90 s and 150 s to 2. The difference of two naive
    timestamps is a day-time interval, taken without any time-zone or
    daylight-saving shift whatever the session time zone. Whole and half
    minutes are exact in binary floating point, so ``rint`` rounds ties to
    even exactly.
    """
    seconds = (col(dropoff) - col(pickup)).cast("interval second").cast("decimal(18,6)")
    minutes = F.rint(seconds.cast("double") / 60)
    return F.coalesce(minutes.try_cast("int"), F.lit(0))


def round_cents(c: Column | str) -> Column:
    """x rounded to 2 places the way NumPy does: rint(x * 100) / 100 (half to even on the scaled value)."""
    return F.rint(col(c) * 100) / 100


def money(c: Column | str) -> Column:
    """A double amount as decimal(10,2) cents; out-of-range amounts give null."""
    return round_cents(nan_to_null(c)).try_cast("decimal(10,2)")


FILE_PREFIX = "green_tripdata_"
FILE_SUFFIX = ".parquet"


def file_month(source_file: Column | str) -> Column:
    """YYYYMM read from a delivered file name green_tripdata_YYYY-MM.parquet; null for other names.

    Parsed with fixed-position substrings rather than a regular expression:
    it runs once per raw row, and substrings are several times cheaper.
    """
    s = col(source_file)
    start = len(FILE_PREFIX) + 1
    year = F.substring(s, start, 4).try_cast("int")
    month = F.substring(s, start + 5, 2).try_cast("int")
    well_formed = (
        s.startswith(FILE_PREFIX)
        & s.endswith(FILE_SUFFIX)
        & (F.length(s) == len(FILE_PREFIX) + 7 + len(FILE_SUFFIX))
        & (F.substring(s, start + 4, 1) == "-")
        & year.between(1000, 9999)
        & month.between(1, 12)
    )
    return F.when(well_formed, year * 100 + month)


def month_file_name(year_month: str) -> str:
    """Delivered file name of a month given as YYYY-MM."""
    return f"green_tripdata_{year_month}.parquet"


def parse_year_month(year_month: str) -> int:
    """'YYYY-MM' -> YYYYMM, validating the text."""
    parts = year_month.split("-")
    if len(parts) != 2 or len(parts[0]) != 4 or len(parts[1]) != 2:
        raise ValueError(f"expected YYYY-MM, got {year_month!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {year_month!r}")
    return year * 100 + month


def year_month_text(month: Column | str) -> Column:
    """YYYYMM int -> 'YYYY-MM' text."""
    m = col(month)
    return F.format_string("%04d-%02d", (m / 100).cast("int"), m % 100)
