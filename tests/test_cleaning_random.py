"""The cleaning rules against a plain-Python restatement, on random raw rows with odd values."""

import datetime as dt
import decimal
import math
import random

import numpy as np

from tests.rows import raw_frame, row
from tripyard.operators.cleaning import to_facts

NAN = float("nan")


def _months():
    return [(y, m) for y in (2019, 2020, 2024) for m in (1, 2, 3, 12)]


def random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        y, m = rnd.choice(_months())
        source = f"green_tripdata_{y:04d}-{m:02d}.parquet" if rnd.random() > 0.02 else "misnamed.parquet"
        base = dt.datetime(y, m, 1) + dt.timedelta(seconds=rnd.randint(-5 * 86400, 35 * 86400))
        if rnd.random() < 0.01:
            base = dt.datetime(rnd.choice([2002, 2041]), 6, 1, 12, 0)
        pickup = None if rnd.random() < 0.02 else base
        seconds = rnd.choice([30, 31, 90, 150, -300, 0, 86369, 86370, 86400 * 2, rnd.randint(1, 7200)])
        dropoff = None if rnd.random() < 0.02 else base + dt.timedelta(seconds=seconds)
        dist = rnd.choice([0.0, -1.0, None, NAN, 0.004, 0.005, 250000.0, round(rnd.uniform(0, 30), 3)])
        fare = rnd.choice([0.0, -5.0, None, NAN, 2.675, 1.005, round(rnd.uniform(2, 80), 3)])
        rows.append(
            row(
                source_file=source,
                lpep_pickup_datetime=pickup,
                lpep_dropoff_datetime=dropoff,
                VendorID=rnd.choice([1, 2, 6, None]),
                RatecodeID=rnd.choice([1.0, 2.7, 6.0, 99.0, None, NAN]),
                PULocationID=rnd.choice([74, 0, -3, 264, 300, None]),
                DOLocationID=rnd.choice([41, 0, 265, 1000, None]),
                passenger_count=rnd.choice([0.0, 1.0, 2.9, None, NAN]),
                payment_type=rnd.choice([0.0, 1.0, 5.0, 6.0, None]),
                trip_distance=dist,
                fare_amount=fare,
                tip_amount=rnd.choice([None, NAN, 1.005, -2.0, 3.0]),
                total_amount=rnd.choice([None, 12.345, 20.0]),
            )
        )
    return rows


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _code(v):
    v = _num(v)
    return None if v is None else int(math.trunc(v))


def _cents(v):
    return float(np.rint(v * 100) / 100)


def _money(v):
    v = _num(v)
    return None if v is None else decimal.Decimal(f"{_cents(v):.2f}")


def expected_fact(r):
    (source, vendor, pickup, dropoff, _, rate, pu, do, pax, dist, fare, _, _, tip, _, _, _, total, pay, _, _) = r
    if not (source.startswith("green_tripdata_") and len(source) == 30):
        return None
    month = int(source[15:19]) * 100 + int(source[20:22])
    if pickup is None or pickup.year * 100 + pickup.month != month:
        return None
    duration = 0 if dropoff is None else round((dropoff - pickup).total_seconds() / 60)
    dist, fare = _num(dist), _num(fare)
    if dist is None or fare is None or not (dist > 0 and fare > 0 and 0 < duration < 1440):
        return None
    vendor, rate, pay, pax = _code(vendor), _code(rate), _code(pay), _code(pax)
    pu, do = _code(pu), _code(do)

    def tkey(ts):
        return ts.hour * 100 + ts.minute - ts.minute % 15

    return (
        vendor if vendor in (1, 2) else -1,
        pu if pu is not None and pu > 0 else -1,
        do if do is not None and do > 0 else -1,
        pay if pay is not None and 1 <= pay <= 6 else -1,
        rate if rate is not None and 1 <= rate <= 6 else -1,
        pickup.year * 10000 + pickup.month * 100 + pickup.day,
        tkey(pickup),
        tkey(dropoff),
        pax if pax is not None else 0,
        duration,
        _cents(dist),
        _money(fare),
        _money(tip) if _money(tip) is not None else decimal.Decimal("0.00"),
        _money(total) if _money(total) is not None else decimal.Decimal("0.00"),
        month,
    )


COLUMNS = [
    "vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key", "rate_code_key",
    "pickup_date_key", "pickup_time_key", "dropoff_time_key", "passenger_count", "trip_duration_minutes",
    "trip_distance_miles", "fare_amount", "tip_amount", "total_amount", "pickup_month",
]


def test_random_rows_match_python_rules(spark):
    rows = random_rows(seed=20240115, n=3000)
    got = sorted(tuple(r) for r in to_facts(raw_frame(spark, rows)).select(*COLUMNS).collect())
    expected = sorted(e for e in (expected_fact(r) for r in rows) if e is not None)
    assert len(got) == len(expected) and len(got) > 100
    assert got == expected
