"""Exact quartiles and fare outliers against sorted lists."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators.cleaning import to_facts
from tripyard.operators.outliers import exact_quantiles, fare_outliers
from tripyard.sources.raw import read_raw_trips
from tripyard.sources.tables import TripSources


def at(values, quarters):
    values = sorted(values)
    return values[math.ceil(quarters * len(values) / 4) - 1]


def test_quantiles_equal_sorted_lists(spark):
    random = np.random.default_rng(4)
    groups = {
        1: [5.0], 2: [1.0, 1.0, 1.0, 9.0], 3: [3.0, 1.0, 2.0], 4: [0.1 + 0.2, 0.3] * 3,
        5: np.exp(random.normal(0, 8, 5000)).tolist(), 6: random.integers(-5, 5, 999).astype(float).tolist(), 7: [1e-300, 1e300, 2.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    counted = spark.createDataFrame(rows, "month int, value double").groupBy("month", "value").agg(F.count("*").alias("n"))
    got = exact_quantiles(counted, "month", "value", "n", {"q1": 1, "q2": 2, "q3": 3})
    assert {tuple(r) for r in got.collect()} == {(group, *(at(values, q) for q in (1, 2, 3))) for group, values in groups.items()}


def test_outliers_of_every_month(spark):
    facts = to_facts(read_raw_trips(spark, TripSources.in_folder(data_dir("sf0.001")), keep_origin=True))
    months, want = {}, set()
    for r in facts.where("trip_distance_miles > 0").collect():
        months.setdefault(r.pickup_month, []).append((float(r.fare_amount) / r.trip_distance_miles, r.trip_id))
    for values in months.values():
        q1, q3 = (at([v for v, _ in values], q) for q in (1, 3))
        want |= {id for v, id in values if q1 > 0 and (v < q1 / (q3 / q1) ** 3 or v > q3 * (q3 / q1) ** 3)}
    assert want and {r.trip_id for r in fare_outliers(facts).collect()} == want


def test_no_facts(spark):
    facts = to_facts(read_raw_trips(spark, TripSources.in_folder(data_dir("sf0.001")), keep_origin=True)).limit(0)
    assert fare_outliers(facts).collect() == []
