"""Streaming jobs: exactly-once fact load and running demand, across stops and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripyard.operators.cleaning import to_facts
from tripyard.plans.store import FACT, WarehouseStore
from tripyard.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT
from tripyard.sources.raw import conform_raw, read_raw_trips
from tripyard.sources.tables import TripSources
from tripyard.streaming.trips import demand_table, load_trip_stream, quarter_hour_demand_stream

FIXED = [
    "vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key", "rate_code_key",
    "pickup_date_key", "pickup_time_key", "dropoff_time_key", "passenger_count", "trip_duration_minutes",
    "trip_distance_miles", "fare_amount", "tip_amount", "total_amount", "source_file", "pickup_month",
]


@pytest.fixture(scope="module")
def sources():
    return TripSources.in_folder(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def month_files(spark, sources):
    """Each delivered month written as its own files, per layout: {layout: {source_file: folder}}."""
    root = tempfile.mkdtemp(prefix="tripyard-months-")
    out = {}
    for name, paths, layout in (("current", sources.current, CURRENT_LAYOUT), ("legacy", sources.legacy, LEGACY_LAYOUT)):
        target = os.path.join(root, name)
        spark.read.schema(layout).parquet(*paths).write.partitionBy("source_file").parquet(target)
        out[name] = {d.split("=", 1)[1]: os.path.join(target, d) for d in os.listdir(target) if d.startswith("source_file=")}
    return out


def deliver(month_files, landing, names):
    """Copy the files of the named months into the landing folders, as a delivery would."""
    for layout, months in month_files.items():
        for name in names:
            if name in months:
                shutil.copytree(months[name], os.path.join(landing, layout, f"source_file={name}"), dirs_exist_ok=True)


def new_landing():
    landing = tempfile.mkdtemp(prefix="tripyard-landing-")
    for layout in ("current", "legacy"):
        os.makedirs(os.path.join(landing, layout))
    return landing


def test_stream_load_survives_restart_and_redelivery(spark, sources, month_files):
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))
    landing, checkpoint = new_landing(), tempfile.mkdtemp(prefix="tripyard-ckpt-")
    all_months = sorted(set(month_files["current"]) | set(month_files["legacy"]))
    first, rest = all_months[::2], all_months[1::2]

    def run():
        q = load_trip_stream(
            spark, store, os.path.join(landing, "current"), os.path.join(landing, "legacy"), checkpoint,
            max_files_per_trigger=7,
        )
        q.awaitTermination()

    deliver(month_files, landing, first)
    run()  # stops when the delivered files are done
    partial = store.table(FACT).count()
    deliver(month_files, landing, rest)
    run()  # restarts from the checkpoint
    run()  # nothing new: adds nothing
    expected = to_facts(read_raw_trips(spark, sources, keep_origin=True))
    got = store.table(FACT)
    assert 0 < partial < got.count()
    assert sorted(got.select(*FIXED).collect()) == sorted(expected.select(*FIXED).collect())
    assert got.select("trip_id").distinct().count() == got.count()
    # A month delivered again under another file name adds nothing.
    again = all_months[0]
    layout = "current" if again in month_files["current"] else "legacy"
    target = os.path.join(landing, layout, f"source_file={again}")
    copies = 0
    for name in os.listdir(month_files[layout][again]):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(month_files[layout][again], name), os.path.join(target, "again-" + name))
            copies += 1
    assert copies
    before = got.count()
    q = load_trip_stream(
        spark, store, os.path.join(landing, "current"), os.path.join(landing, "legacy"), checkpoint
    )
    q.awaitTermination()
    assert q.lastProgress is None or q.lastProgress["numInputRows"] > 0
    assert store.table(FACT).count() == before
    placeholders = store.table("dim_location").count()
    assert placeholders >= 265


def test_a_month_is_loaded_from_its_first_folder_only(spark, sources, month_files):
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))
    landing, checkpoint = tempfile.mkdtemp(prefix="tripyard-landing-"), tempfile.mkdtemp(prefix="tripyard-ckpt-")
    name = "green_tripdata_2024-03.parquet"
    rows = spark.read.schema(CURRENT_LAYOUT).parquet(month_files["current"][name]).withColumn("source_file", F.lit(name)).orderBy("lpep_pickup_datetime", "total_amount")
    half = rows.count() // 2

    def deliver_as(folder, part, file):
        written = tempfile.mkdtemp() + "/one"
        part.coalesce(1).write.parquet(written)
        os.makedirs(os.path.join(landing, folder), exist_ok=True)
        source = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        shutil.copy(os.path.join(written, source), os.path.join(landing, folder, file))

    def run():
        load_trip_stream(spark, store, landing + "/*", None, checkpoint).awaitTermination()
        fact = store.table(FACT)
        assert fact.select("trip_id").distinct().count() == fact.count()
        return sorted(fact.select(*FIXED).collect())

    facts = lambda part: sorted(to_facts(conform_raw(part.withColumns({"origin_file": F.lit(""), "origin_row": F.lit(0)}))).select(*FIXED).collect())
    first, second = rows.limit(half), rows.offset(half)
    deliver_as("2024-04-02", first, "data_0.parquet")
    assert run() == facts(first)
    # Another write into the same folder belongs to the delivery; a file of the same name elsewhere does not.
    deliver_as("2024-04-02", second, "data_1.parquet")
    deliver_as("2024-04-09", rows.withColumn("fare_amount", F.col("fare_amount") + 1), "data_0.parquet")
    assert run() == facts(rows)
    deliver_as("2024-04-16", second, "data_0.parquet")
    assert run() == facts(rows)


def test_files_of_one_name_in_two_folders_have_trips_of_their_own(spark, month_files):
    root = tempfile.mkdtemp(prefix="tripyard-two-")
    source = month_files["current"]["green_tripdata_2024-03.parquet"]
    file = next(f for f in os.listdir(source) if f.endswith(".parquet"))
    paths = []
    for folder in ("a", "b"):
        os.makedirs(f"{root}/{folder}")
        paths.append(shutil.copy(os.path.join(source, file), f"{root}/{folder}/green_tripdata_2024-03.parquet"))
    facts = to_facts(read_raw_trips(spark, TripSources(current=tuple(paths)), keep_origin=True))
    assert facts.count() == facts.select("trip_id").distinct().count() > 0


def test_quarter_hour_demand_stream_equals_batch_aggregate(spark, sources, month_files):
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    landing, checkpoint = new_landing(), tempfile.mkdtemp(prefix="tripyard-ckpt-")
    all_months = sorted(set(month_files["current"]) | set(month_files["legacy"]))

    def run():
        q = quarter_hour_demand_stream(
            spark, store, os.path.join(landing, "current"), os.path.join(landing, "legacy"), checkpoint,
            max_files_per_trigger=11,
        )
        q.awaitTermination()

    # Deliver in reverse order, in two waves with a restart between them.
    deliver(month_files, landing, all_months[::-1][:30])
    run()
    deliver(month_files, landing, all_months[::-1][30:])
    run()
    run()
    facts = to_facts(read_raw_trips(spark, sources, keep_origin=True))
    expected = facts.groupBy("pickup_date_key", "pickup_time_key", "pickup_location_key").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("decimal(20,2)").alias("revenue")
    )
    assert sorted(demand_table(store).collect()) == sorted(expected.collect())


def test_demand_merge_is_idempotent_per_batch(spark, sources):
    from tripyard.streaming.trips import _merge_demand

    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    raw = read_raw_trips(spark, sources, keep_origin=True)
    first = raw.filter(F.col("file_month") <= 202012)
    second = raw.filter(F.col("file_month") > 202012)
    merge = _merge_demand(store)
    merge(first, 0)
    merge(first, 0)  # replay of batch 0 after a failure: adds nothing
    merge(second, 1)
    merge(first, 0)  # a stale replay of an older batch adds nothing either
    facts = to_facts(raw)
    expected = facts.groupBy("pickup_date_key", "pickup_time_key", "pickup_location_key").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("decimal(20,2)").alias("revenue")
    )
    assert sorted(demand_table(store).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_month_in_several_files_is_loaded_whole(spark, sources, files_per_batch):
    raw = spark.read.schema(CURRENT_LAYOUT).parquet(*sources.current)
    name = raw.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    month = raw.filter(F.col("source_file") == name)
    landing, checkpoint = tempfile.mkdtemp(prefix="tripyard-landing-"), tempfile.mkdtemp(prefix="tripyard-ckpt-")
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))

    def run(checkpoint):
        load_trip_stream(spark, store, landing, None, checkpoint, max_files_per_trigger=files_per_batch).awaitTermination()

    month.repartition(3).write.mode("append").partitionBy("source_file").parquet(landing)
    run(checkpoint)
    expected = to_facts(read_raw_trips(spark, sources, keep_origin=True).filter(F.col("source_file") == name)).count()
    assert store.table(FACT).count() == expected > 0
    month.repartition(2).write.mode("append").partitionBy("source_file").parquet(landing)  # delivered again
    run(checkpoint)
    assert store.table(FACT).count() == expected
    # A write that stopped half way: half of the month's facts are gone, and the batches run again.
    half = store.table(FACT).limit(expected // 2).checkpoint()
    store.replace_months(half)
    run(tempfile.mkdtemp(prefix="tripyard-ckpt-"))
    assert store.table(FACT).count() == expected == store.table(FACT).select("trip_id").distinct().count()


def test_demand_of_a_second_stream_counts(spark, sources):
    from tripyard.streaming.trips import _merge_demand

    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    raw = read_raw_trips(spark, sources, keep_origin=True)
    for stream in ("a", "b", "b"):  # the last is a replay
        _merge_demand(store, stream)(raw, 0)
    assert demand_table(store).agg(F.sum("trips")).first()[0] == 2 * to_facts(raw).count()


def test_demand_is_merged_in_tasks_of_few_rows(spark, sources, monkeypatch):
    from tripyard.streaming import trips

    monkeypatch.setattr(trips, "MERGED_ROWS", 500, raising=False)
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    raw = read_raw_trips(spark, sources, keep_origin=True)
    trips._merge_demand(store)(raw, 0)
    sizes = store.table(trips.DEMAND).groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count()
    assert sizes.agg(F.max("count")).first()[0] <= 1500
    assert demand_table(store).agg(F.sum("trips")).first()[0] == to_facts(raw).count()


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_month_in_several_writes_is_loaded_whole(spark, sources, files_per_batch):
    raw = spark.read.schema(CURRENT_LAYOUT).parquet(*sources.current)
    name = raw.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    landing, checkpoint = tempfile.mkdtemp(prefix="tripyard-landing-"), tempfile.mkdtemp(prefix="tripyard-ckpt-")
    store = WarehouseStore.create(spark, tempfile.mkdtemp(prefix="tripyard-wh-"))
    store.setup(sources.read_zones(spark))
    month = raw.filter(F.col("source_file") == name).toPandas()
    for i in range(2):
        part = spark.createDataFrame(month.iloc[i::2], raw.schema)
        part.coalesce(1).write.mode("append").partitionBy("source_file").parquet(landing)
    load_trip_stream(spark, store, landing, None, checkpoint, max_files_per_trigger=files_per_batch).awaitTermination()
    expected = to_facts(read_raw_trips(spark, sources, keep_origin=True).filter(F.col("source_file") == name)).count()
    assert store.table(FACT).count() == expected > 0
