"""Tip rates against hand-worked answers (all trips are made up for the test)."""

import datetime as dt

from tests.rows import raw_frame, row
from tripyard.operators.analytics import tip_rate_by_zone
from tripyard.operators.cleaning import to_facts
from tripyard.plans.warehouse import Warehouse


def test_tip_rate_by_zone(spark):
    rows = [
        row(PULocationID=74, fare_amount=10.0, tip_amount=1.0),
        row(PULocationID=74, fare_amount=30.0, tip_amount=9.0),
        row(PULocationID=74, fare_amount=50.0, tip_amount=0.0, payment_type=2.0),  # cash
        row(PULocationID=75, fare_amount=8.0, tip_amount=1.0),
        row(PULocationID=76, fare_amount=8.0, tip_amount=0.0),  # another zone of the same name
        row(PULocationID=77, fare_amount=80.0, tip_amount=0.01),  # 0.0125 percent
    ]
    names = [(74, "Bronx", "Hill", "Boro Zone"), (75, "Queens", "Lake", "Boro Zone"), (76, "Queens", "Lake", "Boro Zone"), (77, "Queens", "Alley", "Boro Zone")]
    zones = spark.createDataFrame(names, "LocationID int, Borough string, Zone string, service_zone string")
    wh = Warehouse.with_defaults(spark, to_facts(raw_frame(spark, rows), loaded_at=dt.datetime(2024, 2, 1)), zones=zones)
    got = [(r.zone_name, r.borough, r.card_trips, float(r.total_tip), float(r.total_fare), float(r.tip_pct)) for r in tip_rate_by_zone(wh).collect()]
    assert got == [("Hill", "Bronx", 2, 10.0, 40.0, 25.0), ("Lake", "Queens", 2, 1.0, 16.0, 6.25), ("Alley", "Queens", 1, 0.01, 80.0, 0.01)]
