"""Staging copies of delivered months: table green_taxi_YYYY_MM in the warehouse database.

Staging is an optional side output: nothing reads it to load facts. With
mode 'append' a retried stage adds the month's rows again, with 'overwrite'
the table holds exactly one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.plans.store import STAGING_PREFIX, WarehouseStore
from tripyard.schemas import RAW_COLUMNS


def staging_table_name(year_month: str) -> str:
    """Staging table name of a month: green_taxi_YYYY_MM."""
    return STAGING_PREFIX + year_month.replace("-", "_")


def stage_month(store: WarehouseStore, month_rows: DataFrame, year_month: str, mode: str = "overwrite") -> DataFrame:
    """Write a month's raw rows unchanged to its staging table; one row: staging_table, records."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    table = staging_table_name(year_month)
    month_rows.select(*RAW_COLUMNS).write.mode(mode).format("parquet").saveAsTable(store.name(table))
    records = store.table(table).count()
    return store.spark.createDataFrame([(table, records)], "staging_table string, records bigint")


def drop_staging(store: WarehouseStore, year_month: str | None = None) -> int:
    """Drop one month's staging table, or every staging table; returns how many were dropped."""
    names = [staging_table_name(year_month)] if year_month else store.staging_tables()
    dropped = 0
    for name in names:
        if store.spark.catalog.tableExists(f"{store.database}.{name}"):
            store.spark.sql(f"DROP TABLE IF EXISTS {store.name(name)}")
            dropped += 1
    return dropped


def staged_rows(store: WarehouseStore, year_month: str) -> DataFrame:
    """The raw rows held in a month's staging table."""
    return store.table(staging_table_name(year_month)).select(*[F.col(c) for c in RAW_COLUMNS])


def stage_month_jdbc(
    month_rows: DataFrame,
    url: str,
    year_month: str,
    mode: str = "overwrite",
    properties: dict | None = None,
    batch_size: int = 10_000,
) -> str:
    """Write a month's raw rows to a staging table ``green_taxi_YYYY_MM`` of a database over JDBC.

    Rows are inserted in batches of ``batch_size`` by each task in parallel;
    credentials and the driver class come in ``properties``. Returns the
    table name. Use this when the staging copy must live in an operational
    database; ``stage_month`` keeps it in the warehouse instead.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    table = staging_table_name(year_month)
    options = dict(properties or {})
    options["batchsize"] = str(batch_size)
    month_rows.select(*RAW_COLUMNS).write.jdbc(url, table, mode=mode, properties=options)
    return table
