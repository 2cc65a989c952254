"""Stored warehouse tables in one Spark database.

The fact is a Parquet table partitioned by ``pickup_month``: loads append or
replace whole month partitions, guards and queries on a month prune to it.
Dimensions are small Parquet tables. Plain Parquet has no transactions, so
jobs write dimensions before facts, write each month in one job, and assume
one writer at a time; ``constraint_violations`` audits the result.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators import dimensions as D
from tripyard.schemas import DIM_LOCATION, FACT_TRIPS

FACT = "fact_trips"
STAGING_PREFIX = "green_taxi_"
DIMENSIONS = ("dim_vendor", "dim_payment_type", "dim_rate_code", "dim_trip_type", "dim_date", "dim_time", "dim_location")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    """Session-wide dynamic partition overwrite for the duration of one write.

    Catalog-table inserts read the mode from the session, so it is set and
    restored around the write; run one warehouse write per session at a time.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite).

    Each partition is written to a staging folder and swapped in at job
    commit, so a partition is replaced whole or not at all.
    """
    with _dynamic_partition_overwrite(rows.sparkSession):
        rows.write.mode("overwrite").insertInto(table)


def _by_month(facts: DataFrame) -> DataFrame:
    """Fact rows in table column order, spread for a partitioned write.

    The rebalance hint lets adaptive execution split a month holding a large
    share of the rows across tasks and merge small months, so each partition
    gets a few well-sized files.
    """
    return facts.select(*[f.name for f in FACT_TRIPS.fields]).hint("rebalance", "pickup_month")


@dataclass(frozen=True)
class WarehouseStore:
    """The warehouse's tables in one Spark database at a chosen location."""
    spark: SparkSession
    database: str

    @classmethod
    def create(cls, spark: SparkSession, location: str, database: str | None = None) -> "WarehouseStore":
        """Create (if absent) the database at ``location`` and every table of the star schema."""
        database = database or f"tripyard_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        store = cls(spark, database)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {store.name(FACT)} ({_ddl(FACT_TRIPS)}) "
            f"USING parquet PARTITIONED BY (pickup_month) "
            f"COMMENT 'One row per valid trip; partitioned by pickup month'"
        )
        for name, df in store.seeds().items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(name)} ({_ddl(df.schema)}) USING parquet")
        return store

    def name(self, table: str) -> str:
        """Qualified, quoted name of a table of this warehouse."""
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        """A table of this warehouse as a DataFrame."""
        return self.spark.table(self.name(table))

    # ------------------------------------------------------------ seeds

    def seeds(self, zones: DataFrame | None = None) -> dict[str, DataFrame]:
        """Seed rows of every dimension; locations come from the zone lookup when given."""
        spark = self.spark
        locations = D.zone_locations(zones) if zones is not None else spark.createDataFrame([], DIM_LOCATION)
        return {
            "dim_vendor": D.dim_vendor(spark),
            "dim_payment_type": D.dim_payment_type(spark),
            "dim_rate_code": D.dim_rate_code(spark),
            "dim_trip_type": D.dim_trip_type(spark),
            "dim_date": D.dim_date(spark),
            "dim_time": D.dim_time(spark),
            "dim_location": locations,
        }

    def seed_if_empty(self, table: str, rows: DataFrame) -> bool:
        """Insert the seed only when the table has no rows; existing rows are never touched."""
        if not self.table(table).isEmpty():
            return False
        rows.select(*self.table(table).columns).write.insertInto(self.name(table))
        return True

    def setup(self, zones: DataFrame) -> DataFrame:
        """Seed every empty dimension; return one row per table with its row count."""
        for name, rows in self.seeds(zones).items():
            self.seed_if_empty(name, rows)
        return self.table_counts((FACT,) + DIMENSIONS)

    def table_counts(self, tables) -> DataFrame:
        """One row per table with its row count."""
        counts = [(t, self.table(t).count()) for t in tables]
        return self.spark.createDataFrame(counts, "table_name string, records bigint").orderBy("table_name")

    # ------------------------------------------------------------ facts

    def loaded_months(self, months: list[int] | None = None) -> set[int]:
        """Months (YYYYMM) that already hold facts; partition-pruned to ``months`` when given."""
        fact = self.table(FACT)
        if months is not None:
            if not months:
                return set()
            fact = fact.filter(F.col("pickup_month").isin(months))
        return {r[0] for r in fact.select("pickup_month").distinct().collect()}

    def month_loaded(self, month: int) -> bool:
        """Whether the fact holds a row of the month (a partition-pruned existence test)."""
        return not self.table(FACT).filter(F.col("pickup_month") == month).isEmpty()

    def append_facts(self, facts: DataFrame) -> None:
        """Append facts to their month partitions in one job."""
        _by_month(facts).write.insertInto(self.name(FACT))
        self.refresh(FACT)

    def replace_months(self, facts: DataFrame) -> None:
        """Replace the partitions of the months present in ``facts``, each whole, in one job."""
        overwrite_partitions(_by_month(facts), self.name(FACT))
        self.refresh(FACT)

    def refresh(self, table: str) -> None:
        """List a table's files again: a stream writes from a session of its own, of which this one hears nothing."""
        self.spark.catalog.refreshTable(self.name(table))

    def empty_month(self, month: int, table: str = FACT, column: str = "pickup_month") -> None:
        """Remove one month's rows: a static overwrite of its partition with no rows."""
        target = self.table(table)
        cols = [c for c in target.columns if c != column]
        empty = self.spark.createDataFrame([], target.select(*cols).schema)
        view = f"empty_{uuid.uuid4().hex[:12]}"
        empty.createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({column} = {int(month)}) "
                f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def month_fact_counts(self, months: list[int]) -> dict[int, int]:
        """Fact rows per month for the given months, read from their partitions."""
        if not months:
            return {}
        rows = (
            self.table(FACT).filter(F.col("pickup_month").isin(months)).groupBy("pickup_month").count().collect()
        )
        return {r[0]: r[1] for r in rows}

    # ------------------------------------------------------------ dimensions

    def add_locations(self, placeholders: DataFrame) -> int:
        """Append location rows whose key the dimension lacks; returns how many were added.

        The new rows are checkpointed to the shared checkpoint folder first,
        since they are computed against the table they are appended to.
        """
        from tripyard.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(self.spark)
        dim = self.table("dim_location")
        new_rows = (
            placeholders.dropDuplicates(["location_key"])
            .join(dim.select("location_key"), "location_key", "left_anti")
            .select(*dim.columns)
            .checkpoint(eager=True)
        )
        added = new_rows.count()
        if added:
            new_rows.write.insertInto(self.name("dim_location"))
        return added

    def replace_dimension(self, table: str, rows: DataFrame) -> None:
        """Replace a dimension's rows, which may be computed from the table itself: they are checkpointed first."""
        from tripyard.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(self.spark)
        rows.select(*self.table(table).columns).checkpoint().write.insertInto(self.name(table), overwrite=True)
        self.refresh(table)

    def staging_tables(self) -> list[str]:
        """Names of the staging tables green_taxi_YYYY_MM in the warehouse database."""
        return [t.name for t in self.spark.catalog.listTables(self.database, f"{STAGING_PREFIX}*")]
