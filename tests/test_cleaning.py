"""Row rules of the cleaning step, on hand-built edge rows."""

import datetime as dt


from tests.rows import raw_frame, row, seconds_later
from tripyard.operators.cleaning import filter_outcome, to_facts, to_wide_facts

NAN = float("nan")


def facts_of(spark, rows):
    return to_facts(raw_frame(spark, rows), loaded_at=dt.datetime(2024, 2, 1))


def test_base_row_keys(spark):
    f = facts_of(spark, [row()]).collect()
    assert len(f) == 1
    r = f[0]
    assert (r.pickup_date_key, r.pickup_time_key, r.dropoff_time_key, r.trip_duration_minutes) == (20240115, 830, 845, 10)
    assert (r.vendor_key, r.rate_code_key, r.payment_type_key) == (1, 1, 1)
    assert (r.pickup_location_key, r.dropoff_location_key, r.pickup_month) == (74, 75, 202401)
    assert float(r.fare_amount) == 10.0 and r.trip_distance_miles == 2.0
    assert len(r.trip_id) == 32


def test_duration_rounds_half_to_even_before_filter(spark):
    secs = [30, 31, 90, 150, 86369, 86370, -300, 0]
    rows = [row(lpep_dropoff_datetime=seconds_later(s), VendorID=i + 1 if i < 2 else 2) for i, s in enumerate(secs)]
    got = sorted(r.trip_duration_minutes for r in facts_of(spark, rows).collect())
    # 30 s -> 0 (dropped), 31 s -> 1, 90 s -> 2, 150 s -> 2, 86369 s -> 1439, 86370 s -> 1440 (dropped)
    assert got == [1, 2, 2, 1439]


def test_missing_ends_and_month_boundaries(spark):
    rows = [
        row(lpep_dropoff_datetime=None),
        row(lpep_pickup_datetime=None),
        row(lpep_pickup_datetime=dt.datetime(2023, 12, 31, 23, 59, 59), lpep_dropoff_datetime=dt.datetime(2024, 1, 1, 0, 10)),
        row(lpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 55), lpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 5)),
        row(lpep_pickup_datetime=dt.datetime(2024, 2, 1, 0, 0), lpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 5)),
    ]
    f = facts_of(spark, rows).collect()
    assert len(f) == 1
    assert (f[0].pickup_date_key, f[0].pickup_time_key, f[0].dropoff_time_key) == (20240131, 2345, 0)


def test_bad_values_dropped_and_tiny_distance_kept(spark):
    rows = [
        row(trip_distance=0.0),
        row(trip_distance=-1.0),
        row(trip_distance=None),
        row(trip_distance=NAN),
        row(fare_amount=0.0),
        row(fare_amount=-5.0),
        row(fare_amount=NAN),
        row(trip_distance=0.004),
    ]
    f = facts_of(spark, rows).collect()
    assert len(f) == 1 and f[0].trip_distance_miles == 0.0


def test_unknown_codes_and_nulls(spark):
    rows = [
        row(VendorID=6, RatecodeID=99.0, payment_type=0.0),
        row(VendorID=None, RatecodeID=None, payment_type=None, passenger_count=None),
        row(PULocationID=0, DOLocationID=None),
        row(PULocationID=300),
        row(RatecodeID=2.7, passenger_count=NAN),
    ]
    f = facts_of(spark, rows).orderBy("pickup_location_key", "rate_code_key").collect()
    by_pu = {r.pickup_location_key: r for r in f}
    assert by_pu[-1].dropoff_location_key == -1
    assert by_pu[300].pickup_location_key == 300
    keys = sorted((r.vendor_key, r.rate_code_key, r.payment_type_key, r.passenger_count) for r in f)
    assert (-1, -1, -1, 0) in keys and (-1, -1, -1, 1) in keys and (1, 2, 1, 0) in keys


def test_repeated_rows_stay_separate_with_distinct_ids(spark):
    f = facts_of(spark, [row(), row(), row()]).collect()
    assert len(f) == 3 and len({r.trip_id for r in f}) == 3


def test_trip_ids_are_stable_across_reruns(spark):
    a = sorted(r.trip_id for r in facts_of(spark, [row(), row(VendorID=2)]).collect())
    b = sorted(r.trip_id for r in facts_of(spark, [row(), row(VendorID=2)]).collect())
    assert a == b


def test_missing_tip_and_total_become_zero(spark):
    f = facts_of(spark, [row(tip_amount=None, total_amount=NAN)]).collect()[0]
    assert float(f.tip_amount) == 0.0 and float(f.total_amount) == 0.0


def test_money_rounds_like_numpy(spark):
    import numpy as np

    values = [2.675, 1.005, 0.125, 10.015, 3.14159, 99.995, 0.285]
    rows = [row(fare_amount=v, trip_distance=v) for v in values]
    got = sorted((float(r.fare_amount), r.trip_distance_miles) for r in facts_of(spark, rows).collect())
    expected = sorted((float(np.rint(v * 100) / 100), float(np.rint(v * 100) / 100)) for v in values)
    assert got == expected


def test_filter_outcome_accounts_for_every_row(spark):
    rows = [row(), row(trip_distance=0.0), row(lpep_pickup_datetime=None), row(source_file="other.parquet")]
    got = sorted(r[0] for r in raw_frame(spark, rows).select(filter_outcome()).collect())
    assert got == ["bad_values", "kept", "out_of_month", "out_of_month"]


def test_wide_layout_codes(spark):
    rows = [row(VendorID=6, RatecodeID=99.0, payment_type=0.0, trip_type=None, extra=NAN), row()]
    wide = to_wide_facts(raw_frame(spark, rows)).orderBy("vendor_id").collect()
    odd, base = wide[0], wide[1]
    assert (odd.vendor_id, odd.rate_code_id, odd.payment_type_id, odd.trip_type_id, odd.extra) == (None, 99, None, 99, 0.0)
    assert (base.vendor_id, base.rate_code_id, base.payment_type_id, base.trip_type_id) == (1, 1, 1, 1)
    assert base.dropoff_date_key == 20240115 and base.ehail_fee is None
