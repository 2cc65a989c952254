"""Trip files arriving on a stream.

Delivered trip files land in two folders, one per file layout; each file
holds the rows of one delivered month file. Each folder is a Parquet file
stream with its layout's explicit schema; the two streams are combined by
column name into the unified raw trip schema. Progress lives in a checkpoint
folder, so a stopped job restarts where it left off.

``load_trip_stream`` appends cleaned facts to the stored fact, exactly once. The files
of a month that lie in one folder are one delivery, which may come in any number of files, writes and
batches. A month is loaded from its first delivery; the same month in another folder adds
nothing, corrected or not. Within a folder, a file whose every row has already come with another write is a
repeat and adds nothing; hashes of the loaded files' rows are kept to tell. A batch
replayed after a failure adds only the trips that are missing.

``quarter_hour_demand_stream`` keeps running trip counts and fare revenue per
pickup day, quarter hour and zone. No watermark drops late rows. Each
micro-batch aggregates its own rows and adds them to the result table,
rewriting only the months it touched; the totals live in that table, so no
streaming state grows with the years of history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.cleaning import to_facts
from tripyard.operators.dimensions import infer_locations
from tripyard.plans.loading import month_summary
from tripyard.plans.store import FACT, WarehouseStore, overwrite_partitions
from tripyard.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, ORIGIN_FILE, ORIGIN_ROW
from tripyard.session import ensure_checkpoint_dir, scratch_location
from tripyard.sources.raw import conform_raw, origin_file


def raw_trip_stream(
    spark: SparkSession,
    current_folder: str | None,
    legacy_folder: str | None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming raw trip rows of both layouts, with the lineage columns of the trip id."""
    parts = []
    for folder, layout in ((current_folder, CURRENT_LAYOUT), (legacy_folder, LEGACY_LAYOUT)):
        if folder is None:
            continue
        reader = spark.readStream.schema(layout)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(folder)
        stream = stream.select(
            # A landing file either names its delivered file (a source_file
            # column or folder) or is the delivered monthly file itself.
            F.coalesce(F.col("source_file"), F.col("_metadata.file_name")).alias("source_file"),
            *[c for c in stream.columns if c != "source_file"],
            origin_file((folder,)).alias(ORIGIN_FILE),
            F.col("_metadata.row_index").alias(ORIGIN_ROW),
        )
        parts.append(conform_raw(stream))
    if not parts:
        raise ValueError("no trip folders to stream")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FILE_ROWS = "loaded_file_rows"


def write_name(file: Column) -> Column:
    """What the files of one Spark write have in common: their name without part and file numbers."""
    return F.regexp_replace(file, r"part-\d+|-c\d+(?=\.)", "")


def _files_to_load(store: WarehouseStore, raw: DataFrame) -> DataFrame:
    """The files of a batch that belong to their month's first delivery and are no repeats: file_month, source_file and origin file.

    The first delivery is the folder that files of the month were loaded from, or else the first one by name in the batch.
    A file is a repeat if another write holds each of its rows at least as often:
    one that was loaded before, or one in the same batch whose name comes first.
    Files of one write are never repeats of each other. New files are recorded
    before their facts are written, so a replayed batch loads the same files.
    A month that was loaded without a stream takes no files.
    """
    table, file = store.name(FILE_ROWS), ["file_month", "source_file", ORIGIN_FILE]
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (source_file string, {ORIGIN_FILE} string, row_hash bigint, n bigint, file_month int) "
        "USING parquet PARTITIONED BY (file_month)"
    )
    content = [c for c in raw.columns if c not in (*file, ORIGIN_ROW)]
    rows = raw.filter(F.col("file_month").isNotNull()).withColumn("row_hash", F.xxhash64(*content))
    rows = rows.groupBy(F.col("file_month").cast("int").alias("file_month"), "source_file", ORIGIN_FILE, "row_hash").agg(F.count("*").alias("n"))
    # These rows are read several times, some columns only, which is far faster from Parquet than from a checkpoint.
    arrived = scratch_location(store.spark, "arrived-rows")
    rows.write.parquet(arrived)
    rows = store.spark.read.schema(rows.schema).parquet(arrived)
    months = [r[0] for r in rows.select("file_month").distinct().collect()]
    loaded = store.table(FILE_ROWS).filter(F.col("file_month").isin(months)).select(*rows.columns)
    streamed = {r[0] for r in loaded.select("file_month").distinct().collect()}
    # Names are taken apart once for each file, not for each of its rows.
    names = {"write": write_name(F.col(ORIGIN_FILE)), "delivery": F.regexp_replace(ORIGIN_FILE, "[^/]*$", "")}
    known = loaded.select(*file).distinct().withColumns(names).checkpoint()
    files = rows.select(*file).distinct().withColumns(names).checkpoint()
    earlier = known.groupBy("file_month").agg(F.min("delivery").alias("delivery"))
    arriving = files.join(earlier, "file_month", "left_anti").groupBy("file_month").agg(F.min("delivery").alias("delivery"))
    new = files.filter(~F.col("file_month").isin(sorted(store.loaded_months(months) - streamed))).join(known, file, "left_anti")
    new = new.join(earlier.unionByName(arriving), ["file_month", "delivery"], "left_semi").select(*file, "write").checkpoint()

    # Rows are compared only in months that came with several writes.
    writes = known.select("file_month", "write").unionByName(new.select("file_month", "write")).distinct()
    several = [r[0] for r in writes.groupBy("file_month").count().where("count > 1").collect()]
    added = new.select(*file)
    if several:
        before = loaded.filter(F.col("file_month").isin(several)).join(F.broadcast(known.select(*file, "write")), file)
        arrived_rows = rows.filter(F.col("file_month").isin(several)).join(F.broadcast(new), file)
        held = before.withColumn("before", F.lit(True)).unionByName(arrived_rows.withColumn("before", F.lit(False)))
        held = held.groupBy("file_month", "row_hash", F.col("write").alias("other")).agg(
            F.sum("n").alias("held"), F.sum(F.when(F.col("before"), F.col("n")).otherwise(0)).alias("held_before")
        )
        often_enough = (F.col("held_before") >= F.col("n")) | ((F.col("other") < F.col("write")) & (F.col("held") >= F.col("n")))
        shared = arrived_rows.join(held, ["file_month", "row_hash"]).filter((F.col("other") != F.col("write")) & often_enough)
        sizes = arrived_rows.groupBy(*file).agg(F.count("*").alias("size"))
        repeats = shared.groupBy(*file, "other").agg(F.count("*").alias("size")).join(sizes, [*file, "size"], "left_semi")
        added = added.join(repeats.select(*file).distinct(), file, "left_anti").checkpoint()
    if not added.isEmpty():
        rows.join(F.broadcast(added), file, "left_semi").select("source_file", ORIGIN_FILE, "row_hash", "n", "file_month").repartition("file_month").write.insertInto(table)
        store.refresh(FILE_ROWS)
    return known.select(*file).unionByName(added)


def _append_batch(store: WarehouseStore):
    def process(batch: DataFrame, batch_id: int) -> None:
        loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        files = _files_to_load(store, batch).checkpoint()
        raw = batch.join(F.broadcast(files), ["file_month", "source_file", ORIGIN_FILE], "left_semi")
        # A small per-month summary of the batch (months times zone pairs)
        # drives the placeholder rows; the facts are then written straight
        # from the batch files in one append job.
        summary = month_summary(raw).filter(F.col("file_month").isNotNull()).checkpoint(eager=True)
        store.add_locations(
            infer_locations(summary.filter(F.col("kept") > 0), store.table("dim_location"), known_id="location_id")
        )
        months = [r[0] for r in summary.filter(F.col("kept") > 0).select("file_month").distinct().collect()]
        if months:
            facts = to_facts(raw.filter(F.col("file_month").isin(months)), F.lit(loaded_at).cast("timestamp"))
            started = store.loaded_months(months)
            if started:
                # Trip ids follow from file and row, so whatever an interrupted or repeated batch wrote is found again.
                written = store.table(FACT).filter(F.col("pickup_month").isin(sorted(started))).select("trip_id")
                facts = facts.join(written, "trip_id", "left_anti").select(*facts.columns).checkpoint()
            store.append_facts(facts)

    return process


def load_trip_stream(
    spark: SparkSession,
    store: WarehouseStore,
    current_folder: str | None,
    legacy_folder: str | None,
    checkpoint_location: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the exactly-once load of arriving trip files into the stored fact."""
    ensure_checkpoint_dir(spark)
    raw = raw_trip_stream(spark, current_folder, legacy_folder, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(_append_batch(store)).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"trip_load_{store.database}").start()


DEMAND = "quarter_hour_demand"
DEMAND_KEYS = ["pickup_date_key", "pickup_time_key", "pickup_location_key"]
#: Counts that one task adds up and writes.
MERGED_ROWS = 250_000


def _merge_demand(store: WarehouseStore, stream: str = ""):
    """Add each micro-batch's partial counts to the result table, once.

    The running totals live in the result table itself, partitioned by month,
    not in the streaming state store, so state never grows with history.
    Every rewritten month partition records the last batch of each ``stream``
    that it holds; a replayed batch skips the months it already merged, which makes the
    merge idempotent per partition even if a failure interrupted its commit.
    Streams number their batches on their own, so each has an entry.
    """
    spark = store.spark
    table = store.name(DEMAND)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (pickup_date_key int, pickup_time_key int, "
            "pickup_location_key int, trips bigint, revenue decimal(20,2), merged_batches map<string,bigint>, pickup_month int) "
            "USING parquet PARTITIONED BY (pickup_month)"
        )
        facts = to_facts(batch, F.lit(None).cast("timestamp"))
        partial = (
            facts.groupBy(*DEMAND_KEYS, "pickup_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("fare_amount").alias("revenue"))
            .checkpoint(eager=True)
        )
        months = [r[0] for r in partial.select("pickup_month").distinct().collect()]
        if not months:
            return
        current = store.table(DEMAND).filter(F.col("pickup_month").isin(months))
        merged_batches = {m: {} for m in months} | {
            r[0]: dict(r[1]) for r in current.groupBy("pickup_month").agg(F.first("merged_batches")).collect()
        }
        done = {m for m, batches in merged_batches.items() if batches.get(stream, -1) >= batch_id}
        todo = [m for m in months if m not in done]
        if not todo:
            return
        batches = spark.createDataFrame(
            [(m, merged_batches[m] | {stream: batch_id}) for m in todo], "pickup_month int, merged_batches map<string,bigint>"
        )
        counts = current.filter(F.col("pickup_month").isin(todo)).select(*DEMAND_KEYS, "pickup_month", "trips", "revenue")
        counts = counts.unionByName(partial.filter(F.col("pickup_month").isin(todo)))
        # Rows grow by their batches before they are sorted for the write, so tasks are sized by rows, not by shuffled bytes.
        merged = (
            counts.repartitionByRange(-(-counts.count() // MERGED_ROWS) or 1, "pickup_month", *DEMAND_KEYS)
            .groupBy(*DEMAND_KEYS, "pickup_month")
            .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
            .join(F.broadcast(batches), "pickup_month")
            .select(*DEMAND_KEYS, "trips", "revenue", "merged_batches", "pickup_month")
            .checkpoint(eager=True)
        )
        overwrite_partitions(merged, table)
        store.refresh(DEMAND)

    return process


def quarter_hour_demand_stream(
    spark: SparkSession,
    store: WarehouseStore,
    current_folder: str | None,
    legacy_folder: str | None,
    checkpoint_location: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running per-quarter-hour demand over arriving trip files.

    Rows are cleaned as facts, so rows outside their file month never count;
    late rows always count, however old their quarter hour.
    """
    ensure_checkpoint_dir(spark)
    raw = raw_trip_stream(spark, current_folder, legacy_folder, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(_merge_demand(store, checkpoint_location)).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"quarter_hour_demand_{store.database}").start()


def demand_table(store: WarehouseStore) -> DataFrame:
    """The running demand: trips and fare revenue per pickup day, quarter hour and zone."""
    return store.table(DEMAND).select(*DEMAND_KEYS, "trips", "revenue")
