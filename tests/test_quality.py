"""Data-quality checks and approximate aggregates, against brute-force answers."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators import approx as X
from tripyard.operators import quality as Q
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.tables import TripSources


@pytest.fixture(scope="module")
def sources():
    return TripSources.in_folder(data_dir("odd"))


@pytest.fixture(scope="module")
def wh(spark, sources):
    return Warehouse.from_sources(spark, sources)


def test_duplicate_raw_rows_brute_force(spark, sources):
    got = {r.source_file: (r.raw_rows, r.repeated_rows) for r in Q.duplicate_raw_rows(spark, sources).collect()}
    expected = {}
    for path in list(sources.current) + list(sources.legacy):
        pdf = pd.read_parquet(path)
        # Rows compare with null = null and NaN = NaN: use a text form of each row.
        keys = pdf.astype(str).agg("\x1f".join, axis=1)
        for name, group in keys.groupby(pdf["source_file"]):
            expected[name] = (len(group), len(group) - group.nunique())
    assert got == expected
    assert sum(r for _, r in got.values()) > 0


def test_profile_raw(spark, sources):
    rows = {r.source_file: r for r in Q.profile_raw(spark, sources).collect()}
    pdf = pd.concat([pd.read_parquet(p) for p in list(sources.current) + list(sources.legacy)])
    assert len(rows) == pdf["source_file"].nunique()
    assert sum(r.row_count for r in rows.values()) == len(pdf)
    legacy = [r for r in rows.values() if "congestion_surcharge" not in r.columns]
    current = [r for r in rows.values() if "congestion_surcharge" in r.columns]
    assert legacy and current and "source_file" not in current[0].columns
    assert current[0].columns[:3] == ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime"]
    for name, r in list(rows.items())[:5]:
        sub = pdf[pdf["source_file"] == name]["lpep_pickup_datetime"]
        assert r.min_pickup == sub.min().to_pydatetime() and r.max_pickup == sub.max().to_pydatetime()


def test_trip_filter_audit_law(spark, sources, wh):
    audit = Q.trip_filter_audit(spark, sources).collect()
    assert all(r.raw_rows == r.out_of_month + r.bad_values + r.kept for r in audit)
    assert sum(r.kept for r in audit) == wh.facts.count()


def test_orphans_and_constraints_on_clean_facts(spark, wh):
    orphans = {r.issue_type: r.issue_count for r in Q.orphan_keys(wh).collect()}
    minus_one = wh.facts.agg(
        F.count_if(F.col("pickup_location_key") == -1), F.count_if(F.col("dropoff_location_key") == -1)
    ).first()
    assert orphans == {
        "Missing Vendor": 0,
        "Missing Pickup Location": minus_one[0],
        "Missing Dropoff Location": minus_one[1],
        "Missing Payment Type": 0,
    }
    rules = {r.rule_name: r.violations for r in Q.constraint_violations(wh).collect()}
    assert len(rules) == 17
    assert rules["fk_pickup_location"] == minus_one[0] and rules["fk_dropoff_location"] == minus_one[1]
    assert all(v == 0 for k, v in rules.items() if k not in ("fk_pickup_location", "fk_dropoff_location"))
    assert Q.orphan_time_keys(wh).first().orphaned_pickup_times == 0


def test_constraints_catch_planted_violations(spark, wh):
    planted = wh.facts.limit(5).withColumn("pickup_date_key", F.lit(19990101)).withColumn("vendor_key", F.lit(9))
    bad = Warehouse.with_defaults(spark, wh.facts.unionByName(planted), zones=wh.zones)
    rules = {r.rule_name: r.violations for r in Q.constraint_violations(bad).collect()}
    assert rules["pk_fact_trips"] == 5 and rules["fk_pickup_date"] == 5 and rules["fk_vendor"] == 5
    orphans = {r.issue_type: r.issue_count for r in Q.orphan_keys(bad).collect()}
    assert orphans["Missing Vendor"] == 5


def test_approx_percentiles_rank_error(spark, wh):
    got = {r.location_key: r for r in X.approx_trip_percentiles(wh).collect()}
    pdf = wh.facts.select("pickup_location_key", "fare_amount", "trip_duration_minutes").toPandas()
    zones = wh.location_dimension().select("location_key").toPandas()["location_key"].tolist()
    pdf = pdf[pdf["pickup_location_key"].isin(zones)]
    assert set(got) == set(pdf["pickup_location_key"].unique())
    for key, group in pdf.groupby("pickup_location_key"):
        n = len(group)
        assert got[key].trips == n
        for col, p50, p90 in (("fare_amount", "fare_p50", "fare_p90"), ("trip_duration_minutes", "duration_p50", "duration_p90")):
            values = sorted(float(v) for v in group[col])
            for q, name in ((0.5, p50), (0.9, p90)):
                v = getattr(got[key], name)
                assert v in values
                exact_rank = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_routes_within_five_percent(spark, wh):
    got = {r.pickup_month: r for r in X.approx_distinct_routes(wh).collect()}
    exact = wh.facts.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("pickup_location_key", "dropoff_location_key").alias("d")
    )
    for r in exact.collect():
        assert got[r.pickup_month].trips == r.n
        assert abs(got[r.pickup_month].routes_estimate - r.d) <= 0.05 * r.d
