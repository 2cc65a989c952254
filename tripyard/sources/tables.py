"""Where the delivered inputs live.

A ``TripSources`` names the Parquet inputs of the warehouse: trip files in the
current layout, trip files in the legacy layout, the zone lookup and the table
of requested loads. Each trip path may be a single file or a folder of files
(for example one file per delivered month).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TripSources:
    """Paths of the delivered inputs: trip files per layout, zone lookup, load requests."""
    current: Sequence[str]
    legacy: Sequence[str] = ()
    zones: str | None = None
    load_requests: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "TripSources":
        """The standard layout of a folder of inputs: one Parquet dataset per table."""
        join = os.path.join
        return cls(
            current=(join(folder, "green_trips.parquet"),),
            legacy=(join(folder, "green_trips_legacy.parquet"),),
            zones=join(folder, "taxi_zones.parquet"),
            load_requests=join(folder, "load_requests.parquet"),
        )

    @classmethod
    def from_monthly_files(
        cls, spark: SparkSession, folder: str, zones: str | None = None, load_requests: str | None = None
    ) -> "TripSources":
        """Delivered monthly files ``green_tripdata_YYYY-MM.parquet`` in a folder, sorted by layout.

        Files are listed by Spark (file names only, no contents are read) and
        each file's layout is told from its footer: wide integer zone ids or a
        float vendor code mark the legacy layout. Reading each layout with its
        own schema avoids the int/double merge failure between months.
        """
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "green_tripdata_*.parquet")
            .load(folder)
            .select("path")
        )
        current, legacy = [], []
        for (path,) in listing.orderBy("path").collect():
            fields = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
            is_legacy = fields.get("PULocationID") == "bigint" or fields.get("VendorID") == "double"
            (legacy if is_legacy else current).append(path)
        return cls(current=tuple(current), legacy=tuple(legacy), zones=zones, load_requests=load_requests)

    def read_zones(self, spark: SparkSession) -> DataFrame:
        """The zone lookup of these inputs."""
        from tripyard.sources.zones import read_zones

        if self.zones is None:
            raise ValueError("no zone lookup configured")
        return read_zones(spark, self.zones)

    def read_load_requests(self, spark: SparkSession) -> DataFrame:
        """The table of requested monthly loads."""
        if self.load_requests is None:
            raise ValueError("no load request table configured")
        return spark.read.parquet(self.load_requests)
