"""Publishing the warehouse: named views for ad hoc SQL, the report workbook and the wide fact."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import measures as M
from tripyard.operators import analytics as A
from tripyard.operators import quality as Q
from tripyard.operators.reports import SECTIONS
from tripyard.plans.store import WarehouseStore
from tripyard.plans.warehouse import Warehouse

VIEWS = (
    ("vw_trip_summary_by_date", A.trip_summary_by_date),
    ("vw_trip_summary_by_location", A.trip_summary_by_location),
    ("vw_payment_analysis", A.payment_analysis_view),
    ("vw_data_quality_orphans", Q.orphan_keys),
)


def publish_views(wh: Warehouse) -> DataFrame:
    """Register the four warehouse views as temporary views; one row per view with its row count.

    Views are lazy plans over the warehouse tables: they are not
    materialised and reflect the tables when queried.
    """
    counts = []
    for name, build in VIEWS:
        view = build(wh)
        view.createOrReplaceTempView(name)
        counts.append((name, wh.spark.table(name).count()))
    return wh.spark.createDataFrame(counts, "view_name string, records bigint")


#: Keys of the stored summaries that the reports share, each far smaller than the fact.
SUMMARY_KEYS = (
    ("vendor_key", "payment_type_key", "rate_code_key", "passenger_count"),
    ("pickup_location_key", "dropoff_location_key"),
    ("pickup_date_key", "pickup_time_key"),
)


def store_summaries(wh: Warehouse, store: WarehouseStore, table: str) -> Warehouse:
    """The warehouse with stored summaries, all made in one pass over its fact and written to one table."""
    keys = [k for some in SUMMARY_KEYS for k in some]
    sets = wh.report_facts().groupingSets([[F.col(k) for k in some] for some in SUMMARY_KEYS], *keys)
    # A bit of the grouping id is set for each key that a row is not grouped by.
    summary = sets.agg(F.grouping_id().alias("summary"), *M.additive_measures())
    summary.write.mode("overwrite").format("parquet").saveAsTable(store.name(table))
    held = {}
    for some in SUMMARY_KEYS:
        absent = int("".join("0" if k in some else "1" for k in keys), 2)
        held[some] = store.spark.table(store.name(table)).where(F.col("summary") == absent).select(*some, *M.ADDITIVE)
    return replace(wh, summaries=held)


def write_report_workbook(
    wh: Warehouse, store: WarehouseStore, prefix: str = "report_", path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the thirteen report tables, grouped in eight sections; one row per report.

    Reports become tables ``<prefix><report>`` in the store's database, or,
    with ``path``, folders ``<path>/<section>/<report>`` in ``fmt`` (parquet
    or csv with a header) for readers outside Spark; existing folders are
    never replaced (the write fails instead).

    The fact is read once, for three summaries that are stored as table
    ``<prefix>summary`` and from which all reports are made. A report that
    fails fails the job; no empty table is written in its place.
    """
    view = store_summaries(wh, store, prefix + "summary")
    rows = []
    for section, reports in SECTIONS:
        for name, build in reports:
            report = build(view)
            if path is None:
                table = store.name(prefix + name)
                report.write.mode("overwrite").format("parquet").saveAsTable(table)
                written = store.spark.table(table)
            else:
                folder = f"{path.rstrip('/')}/{section.replace(' ', '_')}/{name}"
                writer = report.coalesce(1).write.mode("errorifexists").format(fmt)
                if fmt == "csv":
                    writer = writer.option("header", True)
                writer.save(folder)
                written = store.spark.read.format(fmt).option("header", True).load(folder)
            rows.append((section, name, written.count()))
    return store.spark.createDataFrame(rows, "section string, report_name string, records bigint")


def write_wide_facts(spark: SparkSession, wide: DataFrame, path: str) -> DataFrame:
    """Write the wide fact partitioned by pickup day and read it back.

    The rebalance hint lets adaptive execution split a heavy day across
    tasks and merge light ones, so no single task writes a hot day alone.
    An existing folder at ``path`` is never replaced (the write fails).
    """
    wide.hint("rebalance", "pickup_date_key").write.mode("errorifexists").partitionBy("pickup_date_key").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*wide.columns)
