"""Loading months into the stored warehouse.

* ``monthly_load``: one delivered month end to end: profile, stage, archive,
  clean, add unseen zones, refuse a reload, append facts.
* ``backfill``: a range of months in one job, skipping loaded months unless
  told to replace them; each month is replaced whole or not at all.
* ``run_load_requests``: replay a table of load requests in request order.
* ``refresh_zone_summary``: keep a month-by-zone summary in step with loads.
* ``reset_warehouse``: drop staging tables and empty the fact.

Month partitions are the unit of every write: a month's facts are appended
or replaced by one partition write, and the guard that refuses a reload is a
partition-pruned existence test, so these jobs scale with the months they
touch rather than with the whole fact.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import location_key, month_file_name, parse_year_month
from tripyard.operators.cleaning import in_file_month, to_facts, valid_values
from tripyard.operators.dimensions import infer_locations
from tripyard.plans.store import FACT, WarehouseStore, overwrite_partitions
from tripyard.session import ensure_checkpoint_dir
from tripyard.sources.archive import archive_month, read_archived
from tripyard.sources.raw import MissingMonthError, read_month, read_raw_trips
from tripyard.sources.staging import drop_staging, stage_month
from tripyard.sources.tables import TripSources

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped_duplicate"
MISSING = "missing"


def _add_placeholders(store: WarehouseStore, facts: DataFrame) -> int:
    """Placeholder location rows for zone ids of ``facts`` that dim_location lacks."""
    return store.add_locations(infer_locations(facts, store.table("dim_location"), known_id="location_id"))


def monthly_load(
    spark: SparkSession,
    sources: TripSources,
    store: WarehouseStore,
    year_month: str,
    *,
    stage: bool = True,
    archive_root: str | None = None,
    loaded_at=None,
) -> DataFrame:
    """Load one delivered month; returns one row describing the outcome.

    The month's facts are appended only when the fact holds no row of that
    month (status 'loaded'); otherwise nothing is written ('skipped_duplicate').
    Placeholder locations are added first either way.
    """
    month = parse_year_month(year_month)
    delivered = read_month(spark, sources, year_month, keep_origin=True, check=False)

    profile = delivered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lpep_pickup_datetime").alias("first_pickup"),
        F.max("lpep_pickup_datetime").alias("last_pickup"),
    ).first()
    raw_rows = int(profile["rows"])
    if raw_rows == 0:
        raise MissingMonthError(f"no delivered file {month_file_name(year_month)}")
    log.info("%s: %d raw rows, pickups %s .. %s", year_month, raw_rows, profile["first_pickup"], profile["last_pickup"])

    if stage:
        stage_month(store, delivered, year_month, mode="overwrite")

    source = delivered
    if archive_root is not None:
        stamp, _ = archive_month(delivered, archive_root, year_month)
        archived = read_archived(spark, archive_root, year_month, stamp) if stamp else None
        if archived is not None:
            source = archived

    facts = to_facts(source, loaded_at)
    new_locations = _add_placeholders(store, facts)

    if store.month_loaded(month):
        status, written = SKIPPED, 0
    else:
        observed = Observation(f"load_{month}")
        store.replace_months(facts.observe(observed, F.count(F.lit(1)).alias("rows")))
        status, written = LOADED, int(observed.get["rows"])

    if stage:
        drop_staging(store, year_month)
    fact_total = store.table(FACT).count()
    return spark.createDataFrame(
        [(year_month, status, raw_rows, written, fact_total, new_locations)],
        "year_month string, status string, raw_rows bigint, facts_written bigint, "
        "fact_total bigint, new_locations bigint",
    )


def months_between(first: str, last: str) -> list[int]:
    """Calendar months YYYYMM from first to last inclusive; empty when first is after last."""
    a, b = parse_year_month(first), parse_year_month(last)
    out = []
    while a <= b:
        out.append(a)
        a = a + 1 if a % 100 < 12 else (a // 100 + 1) * 100 + 1
    return out


def _month_text(month: int) -> str:
    return f"{month // 100:04d}-{month % 100:02d}"


def month_summary(raw: DataFrame) -> DataFrame:
    """Kept-row counts per file month and (pickup, dropoff) zone key pair.

    One scan of the raw rows answers three questions at once: which months
    were delivered (every delivered month has a row, with null keys and a
    count of 0 when all its rows were dropped), how many facts each month
    yields, and which zone ids the facts use (for placeholder locations).
    Its size is bounded by months times zone pairs, not by trips.
    """
    kept = in_file_month() & valid_values()
    return raw.groupBy(
        "file_month",
        F.when(kept, location_key("PULocationID")).alias("pickup_location_key"),
        F.when(kept, location_key("DOLocationID")).alias("dropoff_location_key"),
    ).agg(F.count_if(kept).cast("bigint").alias("kept"))


def _month_names(months) -> list[str]:
    return [month_file_name(_month_text(m)) for m in sorted(months)]


def _summarise(spark: SparkSession, sources: TripSources, months) -> tuple[DataFrame, DataFrame]:
    """(raw rows of the named months with lineage, their checkpointed month summary)."""
    ensure_checkpoint_dir(spark)
    raw = read_raw_trips(spark, sources, keep_origin=True).filter(F.col("source_file").isin(_month_names(months)))
    summary = month_summary(raw).filter(F.col("file_month").isNotNull()).checkpoint(eager=True)
    return raw, summary


def _add_summary_placeholders(store: WarehouseStore, summary: DataFrame) -> int:
    used = summary.filter(F.col("kept") > 0)
    return store.add_locations(infer_locations(used, store.table("dim_location"), known_id="location_id"))


def _write_months(store: WarehouseStore, raw: DataFrame, to_load: list[int], loaded_at) -> dict[int, int]:
    """Write the facts of ``to_load`` months, each partition replaced whole, in one job.

    Returns facts written per month, read back from the written partitions.
    """
    if not to_load:
        return {}
    previously = store.loaded_months(to_load)
    facts = to_facts(raw.filter(F.col("source_file").isin(_month_names(to_load))), loaded_at)
    store.replace_months(facts)
    written = store.month_fact_counts(to_load)
    for month in to_load:
        # A replacing load that produced no facts leaves the month empty.
        if written.get(month, 0) == 0 and month in previously:
            store.empty_month(month)
    return {m: written.get(m, 0) for m in to_load}


def backfill(
    spark: SparkSession,
    sources: TripSources,
    store: WarehouseStore,
    first: str,
    last: str,
    overwrite: bool = False,
    loaded_at=None,
) -> DataFrame:
    """Load every month of [first, last] in one job; one row per month with its status.

    A month is 'missing' without a delivered file, 'skipped_duplicate' when it
    already has facts and ``overwrite`` is false, else 'loaded' with its
    partition replaced whole. Rerunning after a stop completes the range:
    months written before the stop are skipped, the rest are loaded.
    Placeholder locations of every delivered month are added before facts.
    """
    months = months_between(first, last)
    schema = "year_month string, status string, facts_written bigint"
    if not months:
        return spark.createDataFrame([], schema)
    raw, summary = _summarise(spark, sources, months)
    delivered = {r[0] for r in summary.select("file_month").distinct().collect()}
    loaded = store.loaded_months(months)
    to_load = [m for m in months if m in delivered and (overwrite or m not in loaded)]
    _add_summary_placeholders(store, summary)
    written = _write_months(store, raw, to_load, loaded_at)
    rows = []
    for m in months:
        if m not in delivered:
            rows.append((_month_text(m), MISSING, 0))
        elif m in written:
            rows.append((_month_text(m), LOADED, written[m]))
        else:
            rows.append((_month_text(m), SKIPPED, 0))
    return spark.createDataFrame(rows, schema)


def plan_requests(requests: DataFrame, delivered: DataFrame, month_facts: DataFrame, loaded_before: DataFrame) -> DataFrame:
    """Outcome of each load request, replayed in (requested_at, request_id) order.

    Months do not interact: a request's outcome depends only on earlier
    requests for the same month, whether the month has a delivered file, the
    month's fact count n (the same for every load of it) and whether the
    fact held the month before the replay. The state before a request
    therefore follows from window aggregates over the month's earlier
    requests, and the replay runs as one window instead of one job per
    request:

    * without a file the request is 'missing' and changes nothing;
    * if n > 0, the month is loaded after its first load, so a request loads
      when it overwrites, or when it is the month's first request and the
      month was empty;
    * if n = 0, a load leaves the month empty, so a request loads when it
      overwrites, when the month was empty, or after an earlier overwrite
      emptied it.

    ``delivered``: file_month of each delivered month; ``month_facts``:
    file_month, n; ``loaded_before``: pickup_month of months with facts.
    """
    month = F.col("_month")
    order = Window.partitionBy("_month").orderBy("requested_at", "request_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    r = (
        requests.withColumn("_month", (F.regexp_replace("year_month", "-", "")).try_cast("int"))
        .join(F.broadcast(delivered.select(F.col("file_month").alias("_month"), F.lit(True).alias("_file"))), "_month", "left")
        .join(F.broadcast(month_facts.select(F.col("file_month").alias("_month"), F.col("n").alias("_n"))), "_month", "left")
        .join(F.broadcast(loaded_before.select(F.col("pickup_month").alias("_month"), F.lit(True).alias("_was"))), "_month", "left")
        .withColumn("_file", F.coalesce("_file", F.lit(False)))
        .withColumn("_n", F.coalesce("_n", F.lit(0)))
        .withColumn("_was", F.coalesce("_was", F.lit(False)))
        .withColumn("_first", F.row_number().over(order) == 1)
        .withColumn("_earlier_overwrite", F.coalesce(F.max(F.col("overwrite").cast("int")).over(earlier), F.lit(0)) == 1)
    )
    loads = F.when(
        F.col("_n") > 0, F.col("overwrite") | (F.col("_first") & ~F.col("_was"))
    ).otherwise(F.col("overwrite") | ~F.col("_was") | F.col("_earlier_overwrite"))
    status = F.when(~F.col("_file") | month.isNull(), MISSING).when(loads, LOADED).otherwise(SKIPPED)
    return r.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "year_month",
        "trigger",
        status.alias("status"),
        F.when(status == LOADED, F.col("_n")).otherwise(0).cast("bigint").alias("facts_written"),
        F.col("_month").alias("month"),
    )


def run_load_requests(
    spark: SparkSession,
    sources: TripSources,
    store: WarehouseStore,
    requests: DataFrame,
    loaded_at=None,
) -> tuple[DataFrame, list[int]]:
    """Replay load requests against the stored warehouse; returns (outcomes, months loaded).

    Outcomes have one row per request: request_id, year_month, trigger,
    status, facts_written. One scan summarises the requested months (see
    ``month_summary``); the outcomes are checkpointed; placeholder locations
    are added; then the months a request loaded are written in one job,
    each partition replaced whole.
    """
    month = F.regexp_replace("year_month", "-", "").try_cast("int")
    requested = [r[0] for r in requests.select(month).distinct().collect() if r[0] is not None]
    raw, summary = _summarise(spark, sources, requested)
    delivered = summary.select("file_month").distinct()
    month_facts = summary.groupBy("file_month").agg(F.sum("kept").alias("n"))
    loaded_before = store.table(FACT).filter(F.col("pickup_month").isin(requested)).select("pickup_month").distinct()
    # The outcomes depend on the fact as it is before the loads, so they are
    # checkpointed (reliably, to the shared checkpoint folder) before anything
    # is written; a recomputation after the writes would see loaded months.
    plan = plan_requests(requests, delivered, month_facts, loaded_before).checkpoint(eager=True)
    loaded_months = sorted(r[0] for r in plan.filter(F.col("status") == LOADED).select("month").distinct().collect())
    _add_summary_placeholders(store, summary)
    _write_months(store, raw, loaded_months, loaded_at)
    outcomes = plan.drop("month").orderBy("request_id")
    return outcomes, loaded_months


SUMMARY = "monthly_zone_summary"


def refresh_zone_summary(store: WarehouseStore, months: list[int]) -> None:
    """Rewrite the month-by-pickup-zone summary for ``months`` from the stored fact.

    Each month's partition of the summary is replaced whole; a month whose
    facts are gone leaves no rows. Other months are not touched.
    """
    spark = store.spark
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store.name(SUMMARY)} "
        "(pickup_location_key int, trips bigint, revenue decimal(20,2), passengers bigint, pickup_month int) "
        "USING parquet PARTITIONED BY (pickup_month)"
    )
    if not months:
        return
    fresh = (
        store.table(FACT)
        .filter(F.col("pickup_month").isin(months))
        .groupBy("pickup_month", "pickup_location_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.sum("fare_amount").cast("decimal(20,2)").alias("revenue"),
            F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
        )
        .select("pickup_location_key", "trips", "revenue", "passengers", "pickup_month")
    )
    had_rows = {
        r[0]
        for r in store.table(SUMMARY).filter(F.col("pickup_month").isin(months)).select("pickup_month").distinct().collect()
    }
    with_facts = set(store.month_fact_counts(months))
    overwrite_partitions(fresh, store.name(SUMMARY))
    for month in sorted(had_rows - with_facts):
        store.empty_month(month, SUMMARY)


def zone_summary(store: WarehouseStore) -> DataFrame:
    """The stored month-by-pickup-zone summary."""
    return store.table(SUMMARY).select("pickup_month", "pickup_location_key", "trips", "revenue", "passengers")


def reset_warehouse(store: WarehouseStore) -> DataFrame:
    """Drop every staging table and empty the fact; dimensions keep their rows."""
    spark = store.spark
    dropped = drop_staging(store)
    before = store.table(FACT).agg(
        F.count(F.lit(1)).alias("n"), F.min("pickup_date_key").alias("lo"), F.max("pickup_date_key").alias("hi")
    ).first()
    if before["n"]:
        spark.sql(f"TRUNCATE TABLE {store.name(FACT)}")
    after = store.table(FACT).count()
    return spark.createDataFrame(
        [(dropped, before["n"], before["lo"], before["hi"], after)],
        "staging_dropped bigint, fact_rows_before bigint, min_date_key_before int, "
        "max_date_key_before int, fact_rows_after bigint",
    )
