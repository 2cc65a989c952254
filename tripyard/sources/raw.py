"""Reading delivered trip files of both layouts into one raw trip schema.

Each layout is read with its own explicit schema (float codes in one, wide
integers in the other; an explicit schema per layout avoids the schema-merge
failure between int and double columns), converted to the unified
``RAW_TRIPS`` types, then the layouts are combined by column name.
Nothing is filtered or de-duplicated here.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import file_month, month_file_name, nan_to_null, truncate_code
from tripyard.schemas import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    ORIGIN_FILE,
    ORIGIN_ROW,
    RAW_COLUMNS,
    RAW_TRIPS,
)
from tripyard.sources.tables import TripSources


class MissingMonthError(LookupError):
    """A requested month has no delivered file."""


def origin_file(roots: Sequence[str]) -> Column:
    """Path of the file that a row was read from, below the folder that all ``roots`` lie in.

    Files of one name in different folders stay apart, and moving the whole folder changes nothing.
    """
    parents = [re.sub(r"^[a-z][a-z0-9+.-]*:/*", "/", root.rstrip("/")).rsplit("/", 1)[0] for root in roots]
    common = os.path.commonpath(parents) if all(parents) else ""
    path = F.col("_metadata.file_path")
    return F.substring_index(path, f"{common.rstrip('/')}/", -1) if common.strip("/") else path


def _read_layout(spark: SparkSession, paths: Sequence[str], layout) -> DataFrame | None:
    if not paths:
        return None
    df = spark.read.schema(layout).parquet(*paths)
    delivered = spark.read.parquet(*paths).columns
    # Folded tables carry the delivered file name as a column; monthly files
    # as delivered do not, and their own file name is the delivered name.
    source = F.col("source_file") if "source_file" in delivered else F.col("_metadata.file_name")
    # Position of each row in its physical file: with the file's path and the
    # delivered file name it identifies a raw row across reruns.
    return df.select(
        source.alias("source_file"),
        *[c for c in df.columns if c != "source_file"],
        origin_file(paths).alias(ORIGIN_FILE),
        F.col("_metadata.row_index").alias(ORIGIN_ROW),
    )


def conform_raw(df: DataFrame, keep_origin: bool = True) -> DataFrame:
    """Cast one layout's rows to the unified raw trip types.

    Codes are truncated toward zero to int (null, NaN and out-of-range give
    null); amounts stay double with NaN turned into null; timestamps stay
    wall-clock; a column the layout lacks is null.
    """
    present = set(df.columns)
    out = []
    for field in RAW_TRIPS.fields:
        name = field.name
        if name == "file_month":
            out.append(file_month("source_file").cast("int").alias(name))
        elif name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(name))
        elif name in CODE_COLUMNS:
            out.append(truncate_code(name).alias(name))
        elif name == "ehail_fee":
            out.append(F.col(name).cast("double").alias(name))  # kept as delivered
        elif name in AMOUNT_COLUMNS or name == "congestion_surcharge":
            out.append(nan_to_null(F.col(name).cast("double")).alias(name))
        else:
            out.append(F.col(name).cast(field.dataType).alias(name))
    if keep_origin and ORIGIN_FILE in present:
        out += [F.col(ORIGIN_FILE), F.col(ORIGIN_ROW)]
    return df.select(*out)


def read_raw_trips(
    spark: SparkSession, sources: TripSources, keep_origin: bool = False
) -> DataFrame:
    """Every delivered trip row of both layouts, in the unified raw schema.

    One row per delivered row, repeats kept. With ``keep_origin`` the rows also
    carry ``origin_file`` and ``origin_row``, the inputs of the trip id.
    """
    parts = [
        conform_raw(df, keep_origin)
        for df in (
            _read_layout(spark, sources.current, CURRENT_LAYOUT),
            _read_layout(spark, sources.legacy, LEGACY_LAYOUT),
        )
        if df is not None
    ]
    if not parts:
        raise ValueError("no trip inputs configured")
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.unionByName(part)
    return raw


def select_raw_columns(df: DataFrame) -> DataFrame:
    """Only the published raw trip columns, dropping lineage helpers."""
    return df.select(*RAW_COLUMNS)


def read_month(
    spark: SparkSession, sources: TripSources, year_month: str, keep_origin: bool = False, check: bool = True
) -> DataFrame:
    """The delivered rows of one month (YYYY-MM), whichever layout delivered it.

    Pickups are not filtered: rows from other months in the file stay. A month
    that was never delivered raises ``MissingMonthError``. The equality on
    ``source_file`` is pushed down to the Parquet scan (row-group statistics,
    or partition pruning when the inputs are partitioned by file). Callers
    that aggregate the rows anyway may pass ``check=False`` and test the
    count themselves, saving a scan.
    """
    name = month_file_name(year_month)
    rows = read_raw_trips(spark, sources, keep_origin).filter(F.col("source_file") == name)
    if check and rows.isEmpty():
        raise MissingMonthError(f"no delivered file {name}")
    return rows


def delivered_months(raw: DataFrame) -> DataFrame:
    """Distinct file months (YYYYMM) present in raw rows, with their source_file."""
    return raw.select("source_file", "file_month").distinct()
