"""Trips that were delivered in a neighbouring month's file, brought into the month they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import file_month, month_number
from tripyard.operators.cleaning import PICKUP, to_facts, valid_values
from tripyard.operators.dimensions import infer_locations
from tripyard.operators.joins import broadcast_checked
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.schemas import RAW_TRIPS
from tripyard.session import ensure_checkpoint_dir

_CONTENT = [field for field in RAW_TRIPS.fields if field.name not in ("source_file", "file_month")]


def _near_month(days: int) -> Column:
    """Whether the pickup lies up to ``days`` days before or after the row's file month."""
    month, pickup = F.col("file_month"), F.col(PICKUP)
    start = F.make_date((month / 100).cast("int"), month % 100, F.lit(1))
    end = F.add_months(start, 1)
    at = lambda day: day.cast("timestamp_ntz")
    before = (pickup >= at(F.date_sub(start, days))) & (pickup < at(start))
    return before | ((pickup >= at(end)) & (pickup < at(F.date_add(end, days))))


def _content(side: str) -> list[Column]:
    """What a trip record says, apart from where it was delivered; 0.0 and -0.0 are one amount."""
    return [F.col(f"{side}.{f.name}") + 0.0 if f.dataType.typeName() == "double" else F.col(f"{side}.{f.name}") for f in _CONTENT]


def misfiled_trips(raw: DataFrame, days: int = 7) -> DataFrame:
    """Valid raw rows picked up shortly outside their file's month, whose own month was delivered without them.

    Their ``file_month`` becomes the month of the pickup; ``source_file`` stays the file they came in. Repeated rows are all returned.
    A row's own month is searched by row hashes first, and only rows whose hashes agree are compared in full.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    delivered = raw.select(F.col("file_month").alias("own_month")).where("own_month IS NOT NULL").distinct()
    strays = raw.where(_near_month(days) & valid_values()).withColumn("own_month", month_number(PICKUP).cast("int"))
    strays = strays.join(F.broadcast(delivered), "own_month", "left_semi").alias("s").withColumn("row_hash", F.xxhash64(*_content("s"))).checkpoint()
    hashes = strays.select(F.col("own_month").alias("file_month"), "row_hash").distinct()
    rows = raw.alias("r").withColumn("row_hash", F.xxhash64(*_content("r")))
    alike = rows.join(broadcast_checked(hashes)[0], ["file_month", "row_hash"], "left_semi")
    same = (F.col("s.own_month") == F.col("r.file_month")) & (F.col("s.row_hash") == F.col("r.row_hash"))
    for a, b in zip(_content("s"), _content("r")):
        same = same & a.eqNullSafe(b)
    missing = strays.alias("s").join(alike.alias("r"), same, "left_anti")
    return missing.withColumn("file_month", F.col("own_month")).select(*raw.columns)


def recovered_trips(store: WarehouseStore) -> DataFrame:
    """Facts that came in another month's file."""
    return store.table(FACT).where(file_month("source_file") != F.col("pickup_month"))


def recover_misfiled_trips(store: WarehouseStore, raw: DataFrame, days: int = 7, loaded_at=None) -> DataFrame:
    """Add misfiled trips to the stored fact, after placeholders for zones they alone use; returns all recovered facts.

    Trips that an earlier run added are left out by their ids, so running again adds nothing.
    Replacing a month takes its recovered trips out; run this again after it.
    """
    facts = to_facts(misfiled_trips(raw, days), loaded_at).checkpoint()
    store.add_locations(infer_locations(facts, store.table("dim_location"), known_id="location_id"))
    known = recovered_trips(store).select("trip_id")
    new = facts.join(known, "trip_id", "left_anti").select(*facts.columns).checkpoint()
    if not new.isEmpty():
        store.append_facts(new)
    return recovered_trips(store)
