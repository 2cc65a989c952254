"""Dimension builders: sizes, calendar and clock rules, locations and key allocation."""


from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators import dimensions as D
from tripyard.sources.tables import TripSources


def test_seed_sizes(spark):
    assert D.dim_vendor(spark).count() == 3
    assert D.dim_payment_type(spark).count() == 7
    assert D.dim_rate_code(spark).count() == 7
    assert D.dim_trip_type(spark).count() == 3
    assert D.wide_dimension_seeds(spark).count() == 15
    electronic = [r.payment_type_key for r in D.dim_payment_type(spark).filter("is_electronic").collect()]
    assert electronic == [1]


def test_dim_date_defaults_and_rules(spark):
    d = D.dim_date(spark)
    assert d.count() == 4748
    r = d.filter(F.col("date_key") == 20240115).first()
    assert (r.day_name, r.month_name, r.day_of_week, r.is_weekend, r.season, r.week_of_year, r.month_key) == (
        "Monday", "January", 0, False, "Winter", 3, 202401
    )
    sat = d.filter(F.col("date_key") == 20240120).first()
    assert sat.is_weekend and sat.day_of_week == 5
    seasons = {r.month: r.season for r in d.select("month", "season").distinct().collect()}
    assert seasons[3] == "Spring" and seasons[6] == "Summer" and seasons[9] == "Fall" and seasons[12] == "Winter"
    assert D.dim_date(spark, "2024-02-01", "2024-01-01").count() == 0


def test_sunday_first_week(spark):
    d = D.dim_date(spark, "2024-01-14", "2024-01-20", week_start="sunday")
    assert [r.day_of_week for r in d.orderBy("date_key").collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_extend_dim_date_adds_only_missing_days(spark):
    base = D.dim_date(spark)
    ext = D.extend_dim_date(base, "2019-01-01", "2035-12-31")
    assert ext.count() == 6574
    assert ext.select("date_key").distinct().count() == 6574
    again = D.extend_dim_date(ext, "2019-01-01", "2035-12-31")
    assert again.count() == 6574
    assert D.extend_dim_date(base, "2040-01-02", "2040-01-01").count() == 4748
    sunday_based = D.dim_date(spark, "2024-01-01", "2024-01-07", week_start="sunday")
    extended = D.extend_dim_date(sunday_based, "2024-01-08", "2024-01-08")
    assert extended.filter(F.col("date_key") == 20240108).first().day_of_week == 1


def test_dim_time(spark):
    t = D.dim_time(spark)
    assert t.count() == 96
    rows = {r.time_key: r for r in t.collect()}
    assert sorted(rows)[:5] == [0, 15, 30, 45, 100] and max(rows) == 2345
    assert (rows[0].hour_12, rows[0].am_pm, rows[0].time_of_day) == (12, "AM", "Night")
    assert (rows[1200].hour_12, rows[1200].am_pm, rows[1200].time_of_day) == (12, "PM", "Afternoon")
    assert rows[1315].hour_12 == 1 and rows[845].is_rush_hour and not rows[900].is_rush_hour
    assert rows[1700].is_rush_hour and rows[1700].time_of_day == "Evening" and not rows[1900].is_rush_hour
    assert rows[900].is_business_hours and not rows[1700].is_business_hours
    wide_rush = {r.time_key: r.is_rush_hour for r in D.dim_time(spark, ((7, 10), (16, 19))).collect()}
    assert wide_rush[930] and wide_rush[1600]


def _zones(spark):
    return TripSources.in_folder(data_dir("sf0.01")).read_zones(spark)


def test_zone_locations_flags(spark):
    zones = _zones(spark)
    wide = {r.location_id: r for r in D.zones_to_locations(zones).collect()}
    star = {r.location_key: r for r in D.zone_locations(zones).collect()}
    assert len(wide) == 265 and len(star) == 265
    ewr = [k for k, r in star.items() if r.service_zone == "EWR"]
    for k in ewr:
        assert star[k].is_airport and not wide[k].is_airport
    na = [r for r in star.values() if r.borough == "N/A"]
    assert na and all(r.zone_name is not None for r in na)


def test_placeholders_and_insert_missing(spark):
    zones = _zones(spark)
    facts = spark.createDataFrame(
        [(74, 300), (264, 0), (-1, 301), (300, 74)], "pickup_location_key int, dropoff_location_key int"
    )
    inferred = D.infer_locations(facts, zones).orderBy("location_key").collect()
    assert [(r.location_key, r.zone_name, r.borough) for r in inferred] == [
        (300, "Zone 300", "Unknown"),
        (301, "Zone 301", "Unknown"),
    ]
    dim = D.dim_location(zones, facts)
    assert dim.count() == 267
    target = D.boroughs_to_counties(D.zone_locations(zones))
    merged = D.insert_missing(target, dim.unionByName(dim), "location_key")
    assert merged.count() == 267
    assert merged.filter(F.col("borough") == "Brooklyn").count() == 0
    assert D.insert_missing(merged, dim, "location_key").count() == 267


def test_boroughs_to_counties_is_idempotent(spark):
    dim = D.zone_locations(_zones(spark))
    once = D.boroughs_to_counties(dim)
    twice = D.boroughs_to_counties(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    boroughs = {r.borough for r in once.select("borough").distinct().collect()}
    assert not boroughs & {"Brooklyn", "Manhattan", "Staten Island", "EWR"}


def test_assign_location_keys_against_brute_force(spark):
    dim = spark.createDataFrame(
        [(1, 1), (2, 2), (7, 7), (-1, 99)], "location_key int, location_id int"
    ).select("location_key", "location_id", F.lit("z").alias("zone_name"), F.lit("b").alias("borough"))
    ids = spark.createDataFrame([(i,) for i in [2, 500, 70000, 3, 1, 99, 131072]], "location_id int")
    mapping, new_rows = D.assign_location_keys(ids, dim)
    got = {r.location_id: (r.location_key, r.is_new) for r in mapping.collect()}
    # Brute force: known ids keep their key, the rest get max positive key + rank.
    known = {1: 1, 2: 2, 7: 7, 99: -1}
    missing = sorted(i for i in [2, 500, 70000, 3, 1, 99, 131072] if i not in known)
    expected = {i: (known[i], False) for i in [2, 1, 99]}
    expected.update({i: (7 + n + 1, True) for n, i in enumerate(missing)})
    assert got == expected
    assert new_rows.count() == len(missing)
    grown = dim.unionByName(new_rows.select(*dim.columns))
    again, more = D.assign_location_keys(ids, grown)
    assert {r.location_id: (r.location_key, r.is_new) for r in again.collect()} == {
        i: (k, False) for i, (k, _) in expected.items()
    }
    assert more.count() == 0


def test_zone_lookup_from_csv(spark, tmp_path):
    from tripyard.sources.zones import read_zones

    # A made-up four-zone lookup in the headed, quoted CSV form.
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"EWR","Newark Airport","EWR"\n'
        '2,"Queens","Jamaica Bay","Boro Zone"\n'
        '3,"Brooklyn","Miller\'s Point / Dock","Boro Zone"\n'
        '264,"Unknown","N/A","N/A"\n'
    )
    zones = read_zones(spark, str(path))
    rows = {r.LocationID: r for r in zones.collect()}
    assert rows[264].Zone == "N/A" and rows[264].service_zone == "N/A"
    assert rows[3].Zone == "Miller's Point / Dock"
    dim = {r.location_key: r for r in D.zone_locations(zones).collect()}
    assert dim[1].is_airport and not dim[2].is_airport and dim[2].is_boro_zone
