"""Reports of the workbook come from shared summaries and equal those taken from the fact."""

from tests.conftest import data_dir
from tripyard.operators.quality import duplicate_raw_rows
from tripyard.plans.publishing import write_report_workbook
from tripyard.plans.store import WarehouseStore
from tripyard.plans.warehouse import Warehouse
from tripyard.schemas import CURRENT_LAYOUT
from tripyard.sources.tables import TripSources


def test_workbook_of_an_empty_fact(spark, tmp_path):
    wh = Warehouse.from_sources(spark, TripSources.in_folder(data_dir("odd")))
    wh.facts = wh.facts.limit(0)
    store = WarehouseStore.create(spark, str(tmp_path / "empty"))
    written = {r.report_name: r.records for r in write_report_workbook(wh, store).collect()}
    assert sum(written.values()) == 3  # the three one-row summaries
    assert spark.table(store.name("report_executive_kpis")).first().total_trips == 0


def test_rows_that_differ_in_the_place_of_a_null_are_no_repeats(spark, tmp_path):
    # Made-up rows: equal values in different columns, NaN, and zeros of both signs.
    blank = {f.name: None for f in CURRENT_LAYOUT} | {"source_file": "green_tripdata_2024-01.parquet"}
    nan = float("nan")
    changes = [{"extra": 1.0}, {"mta_tax": 1.0}, {"extra": 1.0, "mta_tax": 1.0}, {"extra": nan}, {"extra": nan}, {"extra": 0.0}, {"extra": -0.0}, {}, {}, {}]
    rows = [tuple((blank | c)[f.name] for f in CURRENT_LAYOUT) for c in changes]
    path = str(tmp_path / "trips.parquet")
    spark.createDataFrame(rows, CURRENT_LAYOUT).write.parquet(path)
    found = duplicate_raw_rows(spark, TripSources(current=[path], legacy=[], zones=None)).collect()
    assert [(r.raw_rows, r.repeated_rows) for r in found] == [(10, 4)]
