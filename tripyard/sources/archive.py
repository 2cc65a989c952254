"""Compressed, time-stamped archive copies of delivered months.

The archive is one Parquet dataset (gzip codec) partitioned by ``year_month``,
``archive_stamp`` (YYYYMMDD_HHMMSS of the write) and ``written_at`` (its nanoseconds, which tell
copies of one second apart). Reading a month back picks its newest copy by partition pruning, with no file
listing of our own. Rows carry their delivered file name and position, so
trip ids computed from an archived copy equal those of the original.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import ORIGIN_FILE, ORIGIN_ROW, RAW_COLUMNS

log = logging.getLogger(__name__)


def archive_stamp(at: _dt.datetime | None = None) -> str:
    """Write-time stamp YYYYMMDD_HHMMSS (UTC) naming an archive copy."""
    return (at or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def archive_month(month_rows: DataFrame, archive_root: str, year_month: str, stamp: str | None = None) -> tuple[str | None, int | None]:
    """Write a compressed copy of a month; returns (its stamp, rows), or (None, None) if the write failed.

    A failed archive does not fail the load; it is logged.
    """
    stamp = stamp or archive_stamp()
    try:
        rows = month_rows.select(
            *RAW_COLUMNS,
            ORIGIN_FILE,
            ORIGIN_ROW,
            F.lit(year_month).alias("year_month"),
            F.lit(stamp).alias("archive_stamp"),
            F.lit(time.time_ns()).alias("written_at"),
        )
        observed = Observation("archive")
        (
            rows.observe(observed, F.count(F.lit(1)).alias("rows"))
            .write.mode("append")
            .option("compression", "gzip")
            .partitionBy("year_month", "archive_stamp", "written_at")
            .parquet(archive_root)
        )
        return stamp, int(observed.get["rows"])
    except Exception as exc:  # the archive is a convenience copy; loading goes on
        log.warning("archive of %s failed: %s", year_month, exc)
        return None, None


def read_archived(spark: SparkSession, archive_root: str, year_month: str, stamp: str | None = None) -> DataFrame | None:
    """The newest archived copy of a month, if given of those with one stamp; None when there is none."""
    try:
        archive = spark.read.parquet(archive_root).filter(F.col("year_month") == year_month)
    except Exception:
        return None
    if stamp is not None:
        archive = archive.filter(F.col("archive_stamp") == stamp)
    newest = archive.agg(F.max(F.struct("archive_stamp", "written_at"))).first()[0]
    if newest is None:
        return None
    copy = (F.col("archive_stamp") == newest["archive_stamp"]) & (F.col("written_at") == newest["written_at"])
    return archive.filter(copy).drop("year_month", "archive_stamp", "written_at")
