"""Delivered rows that the load rejects, kept with their reasons so that faults can be reported back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import nan_to_null
from tripyard.operators.cleaning import PICKUP, in_file_month, trip_duration
from tripyard.plans.store import WarehouseStore, overwrite_partitions
from tripyard.schemas import RAW_COLUMNS, RAW_TRIPS

QUARANTINE = "quarantined_trips"


def rejection_reasons() -> Column:
    """Every reason for which the load rejects a raw row, in a fixed order; empty for rows that become facts."""
    positive = lambda name: F.coalesce(nan_to_null(name) > 0, F.lit(False))
    reasons = {
        "missing_pickup": F.col(PICKUP).isNull(),
        "out_of_month": F.col(PICKUP).isNotNull() & ~in_file_month(),
        "bad_distance": ~positive("trip_distance"),
        "bad_fare": ~positive("fare_amount"),
        "bad_duration": ~trip_duration().between(1, 1439),
    }
    return F.array_compact(F.array(*[F.when(applies, reason) for reason, applies in reasons.items()]))


def quarantine_rejected_rows(store: WarehouseStore, raw: DataFrame) -> DataFrame:
    """Store every rejected row of the delivered months in ``raw`` with its reasons; returns the stored rows.

    The rows of a month are replaced whole, so running again leaves none twice, and a month that was
    delivered anew without faults has none left. Months that ``raw`` lacks keep theirs.
    """
    columns = [field for field in RAW_TRIPS.fields if field.name != "file_month"]
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.name(QUARANTINE)} ({ddl}, reasons array<string>, file_month int) USING parquet PARTITIONED BY (file_month)"
    )
    rejected = raw.select(*[field.name for field in columns], rejection_reasons().alias("reasons"), "file_month").where(F.size("reasons") > 0)
    months = lambda rows: {row[0] for row in rows.select("file_month").distinct().collect()}
    before = months(store.table(QUARANTINE))
    overwrite_partitions(rejected.hint("rebalance", "file_month"), store.name(QUARANTINE))
    if before:
        for month in sorted((before & months(raw)) - months(rejected) - {None}):
            store.empty_month(month, QUARANTINE, "file_month")
    store.refresh(QUARANTINE)
    return store.table(QUARANTINE).select(*RAW_COLUMNS, "reasons")
