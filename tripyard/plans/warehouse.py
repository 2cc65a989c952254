"""The star schema as one object of DataFrames.

A ``Warehouse`` holds the fact and the dimensions. It is built either

* from delivered inputs (``Warehouse.from_sources``): the fact is the
  cleaning of every raw row, computed lazily in one narrow stage, and the
  location dimension is the zone lookup plus placeholders; or
* from stored tables (``Warehouse.from_tables``), written by the loading jobs.

Queries ask it to attach dimension attributes to a (usually pre-aggregated)
frame by key; the warehouse picks the join. For facts built from inputs, the
placeholder rows of the location dimension are resolved inside the join: a
valid fact's zone key either matches a lookup zone or, when it is positive
and not one of the lookup's reserved ids, is by definition a placeholder
'Zone <id>' in borough 'Unknown'. That gives the same rows as joining the
full dimension without a second scan of the facts to find placeholders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import measures as M
from tripyard.functions.columns import RESERVED_ZONE_IDS
from tripyard.operators import dimensions as D
from tripyard.operators.cleaning import to_facts
from tripyard.operators.joins import BROADCAST_ROW_LIMIT, broadcast_bounded
from tripyard.schemas import LOCATION_COLUMNS
from tripyard.sources.raw import read_raw_trips
from tripyard.sources.tables import TripSources

LOCATION_ATTRIBUTES = tuple(c for c in LOCATION_COLUMNS if c != "location_key")


@dataclass
class Warehouse:
    """Fact and dimension DataFrames of the star schema, with size-checked joins."""
    spark: SparkSession
    facts: DataFrame
    zones: DataFrame | None = None
    locations: DataFrame | None = None
    dates: DataFrame | None = None
    times: DataFrame | None = None
    vendors: DataFrame | None = None
    payment_types: DataFrame | None = None
    rate_codes: DataFrame | None = None
    unique_trip_ids: bool = True
    summaries: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)
    _row_counts: dict = field(default_factory=dict)

    # ------------------------------------------------------------ building

    @classmethod
    def from_sources(
        cls,
        spark: SparkSession,
        sources: TripSources,
        loaded_at=None,
        rush_hours=D.DEFAULT_RUSH_HOURS,
    ) -> "Warehouse":
        """A warehouse whose fact is the cleaning of every delivered row."""
        raw = read_raw_trips(spark, sources, keep_origin=True)
        zones = sources.read_zones(spark) if sources.zones else None
        return cls.with_defaults(spark, to_facts(raw, loaded_at), zones=zones, rush_hours=rush_hours)

    @classmethod
    def with_defaults(
        cls,
        spark: SparkSession,
        facts: DataFrame,
        zones: DataFrame | None = None,
        locations: DataFrame | None = None,
        rush_hours=D.DEFAULT_RUSH_HOURS,
        unique_trip_ids: bool = True,
    ) -> "Warehouse":
        """Facts plus seed and generated dimensions with their default parameters."""
        start, end = D.DEFAULT_DATE_RANGE
        # Sizes of generated and seed dimensions follow from their parameters.
        known = {
            "dates": (end - start).days + 1,
            "times": 96,
            "vendors": len(D.VENDORS),
            "payment_types": len(D.PAYMENT_TYPES),
            "rate_codes": len(D.RATE_CODES),
        }
        return cls(
            spark=spark,
            facts=facts,
            zones=zones,
            locations=locations,
            dates=D.dim_date(spark, start, end),
            times=D.dim_time(spark, rush_hours),
            vendors=D.dim_vendor(spark),
            payment_types=D.dim_payment_type(spark),
            rate_codes=D.dim_rate_code(spark),
            unique_trip_ids=unique_trip_ids,
            _row_counts=known,
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, database: str, unique_trip_ids: bool = True) -> "Warehouse":
        """A warehouse over tables stored by the loading jobs in ``database``."""
        def t(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}")

        return cls(
            spark=spark,
            facts=t("fact_trips"),
            locations=t("dim_location"),
            dates=t("dim_date"),
            times=t("dim_time"),
            vendors=t("dim_vendor"),
            payment_types=t("dim_payment_type"),
            rate_codes=t("dim_rate_code"),
            unique_trip_ids=unique_trip_ids,
        )

    # ------------------------------------------------------------ sizes

    def _rows(self, name: str, df: DataFrame) -> int:
        if name not in self._row_counts:
            self._row_counts[name] = df.count()
        return self._row_counts[name]

    def small(self, name: str) -> DataFrame:
        """A dimension with a broadcast hint when its counted size allows it."""
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"warehouse has no {name}")
        return broadcast_bounded(df, self._rows(name, df), BROADCAST_ROW_LIMIT)

    # ------------------------------------------------------------ dimensions

    def location_dimension(self) -> DataFrame:
        """The full location dimension: stored, or lookup zones plus placeholders."""
        if self.locations is not None:
            return self.locations
        if self.zones is None:
            raise ValueError("warehouse has neither a location dimension nor a zone lookup")
        return D.dim_location(self.zones, self.facts)

    def attach_location(
        self, df: DataFrame, key_col: str, prefix: str = "", attributes: Sequence[str] = LOCATION_ATTRIBUTES
    ) -> DataFrame:
        """Inner-join location attributes (renamed with ``prefix``) onto ``df`` by ``key_col``.

        Rows whose key has no location row are dropped, as an inner join to
        the dimension would.
        """
        attrs = list(attributes)
        if self.locations is not None:
            dim = self.small("locations").select(
                F.col("location_key").alias(key_col), *[F.col(a).alias(prefix + a) for a in attrs]
            )
            return df.join(dim, key_col, "inner")
        zone_rows = D.zone_locations(self.zones)
        dim = broadcast_bounded(zone_rows, self._rows("zones", self.zones), BROADCAST_ROW_LIMIT).select(
            F.col("location_key").alias(key_col),
            F.lit(True).alias("_zone_hit"),
            *[F.col(a).alias("_z_" + a) for a in attrs],
        )
        key = F.col(key_col)
        placeholder = (key > 0) & ~key.isin(*RESERVED_ZONE_IDS)
        hit = F.col("_zone_hit").isNotNull()
        fallback = {
            "location_id": key.cast("int"),
            "zone_name": F.concat(F.lit("Zone "), key.cast("string")),
            "borough": F.lit("Unknown"),
            "service_zone": F.lit(None).cast("string"),
        }
        joined = df.join(dim, key_col, "left").filter(hit | placeholder)
        out = [F.col(c) for c in df.columns]
        for a in attrs:
            default = fallback.get(a, F.lit(False))
            out.append(F.when(hit, F.col("_z_" + a)).otherwise(default).alias(prefix + a))
        return joined.select(*out)

    def attach(self, df: DataFrame, dim_name: str, dim_key: str, fact_key: str, attributes: Sequence[str]) -> DataFrame:
        """Inner-join attributes of a seed or generated dimension by key."""
        dim = self.small(dim_name).select(F.col(dim_key).alias(fact_key), *attributes)
        return df.join(dim, fact_key, "inner")

    def attach_date(self, df: DataFrame, attributes: Sequence[str], key_col: str = "pickup_date_key") -> DataFrame:
        """Inner-join calendar attributes by the pickup date key."""
        return self.attach(df, "dates", "date_key", key_col, attributes)

    def attach_time(self, df: DataFrame, attributes: Sequence[str], key_col: str = "pickup_time_key") -> DataFrame:
        """Inner-join clock attributes by the pickup time key."""
        return self.attach(df, "times", "time_key", key_col, attributes)

    def attach_vendor(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Inner-join vendor attributes by vendor key."""
        return self.attach(df, "vendors", "vendor_key", "vendor_key", attributes)

    def attach_payment(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Inner-join payment type attributes by payment type key."""
        return self.attach(df, "payment_types", "payment_type_key", "payment_type_key", attributes)

    def attach_rate_code(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Inner-join rate code attributes by rate code key."""
        return self.attach(df, "rate_codes", "rate_code_key", "rate_code_key", attributes)

    # ------------------------------------------------------------ facts

    def report_facts(self) -> DataFrame:
        """Facts for reports that count distinct trip ids.

        Facts built here have unique ids by construction (checked by the
        constraint audit), so counting rows equals counting distinct ids and
        no extra shuffle is needed; otherwise rows repeating an id are
        collapsed first.
        """
        if self.unique_trip_ids:
            return self.facts
        return self.facts.dropDuplicates(["trip_id"])

    def summary(self, keys: Sequence[str]) -> DataFrame:
        """Trip count and exact sums of the report facts by ``keys``; one row without keys.

        They are read from a stored summary that holds all of the keys, if
        the warehouse has one, and else taken from the facts.
        """
        for held, stored in self.summaries.items():
            if set(keys) <= set(held):
                return M.rollup(stored, keys).fillna(0, [M.TRIPS])
        return M.key_summary(self.report_facts(), keys)


def flag_known(df: DataFrame, wh: Warehouse, key_col: str, dim_name: str, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``key_col`` match a row of a small dimension?"""
    dim = wh.small(dim_name).select(F.col(dim_key).alias(key_col), F.lit(True).alias(flag)).dropDuplicates(
        [key_col]
    )
    return df.join(dim, key_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_known_location(df: DataFrame, wh: Warehouse, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``key_col`` match a row of the location dimension?"""
    if wh.locations is not None:
        return flag_known(df, wh, key_col, "locations", "location_key", flag)
    zones = wh.small("zones").select(F.col("LocationID").cast("int").alias(key_col), F.lit(True).alias("_hit"))
    key = F.col(key_col)
    placeholder = (key > 0) & ~key.isin(*RESERVED_ZONE_IDS)
    return (
        df.join(zones.dropDuplicates([key_col]), key_col, "left")
        .withColumn(flag, F.col("_hit").isNotNull() | F.coalesce(placeholder, F.lit(False)))
        .drop("_hit")
    )
