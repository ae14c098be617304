"""Structured Streaming pipelines built on the batch operators.

Each pipeline reads a landing table (or the landing-file arrivals) as a file
stream and applies the batch operators to every micro-batch in
``foreachBatch``.  Progress lives in the checkpoint; everything a micro-batch
writes is keyed by its epoch id and written with overwrite, and every read of
earlier state looks only at earlier epochs, so a micro-batch that is replayed
after a failure produces exactly the same state.  Results do not depend on
how input is grouped into micro-batches, provided loads arrive in load-time
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from vaultmart.functions.casting import wall_clock
from vaultmart.operators import history, incremental, marts, staging
from vaultmart.plans import warehouse
from vaultmart.sources import landing, tables
from vaultmart.sources.raw_tables import LANDING_FILES_SCHEMA, RAW_SCHEMA


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, files_per_trigger: int | None = None):
    """A table's Parquet files as a stream; files added later become new micro-batches.

    The table is ``<data_dir>/<name>.parquet``: a folder of Parquet files, or a
    single file (then the folder is watched for that file name only).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if tables.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; rerunning resumes from the checkpoint."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _epoch_dir(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}"


def _earlier_epochs(spark: SparkSession, root: str, epoch: int, schema: StructType) -> DataFrame:
    """Rows written by epochs before ``epoch`` (a replay never sees its own earlier attempt)."""
    if not tables.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    dirs = [d for d in tables.list_dirs(spark, root) if d.startswith("epoch=") and int(d[6:]) < epoch]
    dirs = [d for d in dirs if tables.path_exists(spark, f"{root}/{d}/_SUCCESS")]
    if not dirs:
        return spark.createDataFrame([], schema)
    # The epoch folders are partitions of one table rooted at ``root``.
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*[f"{root}/{d}" for d in dirs])
        .select(*schema.fieldNames())
    )


def _upto_epoch(spark, root, epoch, schema):
    return _earlier_epochs(spark, root, epoch + 1, schema)


# ---------------------------------------------------------------- landing


def stream_land_files(spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Land arriving files; each path once, at its first arrival; rejected files kept whole."""
    landed = f"{root}/landed"

    def handle(batch: DataFrame, epoch: int) -> None:
        done = _earlier_epochs(spark, landed, epoch, landing.OUTCOME_SCHEMA).select(F.col("file_name").alias("file_path"))
        outcomes = landing.file_outcomes(batch.join(done.distinct(), "file_path", "left_anti"))
        outcomes.write.mode("overwrite").partitionBy(*landing.OUTCOME_PARTITIONS).parquet(_epoch_dir(landed, epoch))

    stream = table_stream(spark, data_dir, "landing_files", LANDING_FILES_SCHEMA, files_per_trigger)
    run_until_caught_up(stream, handle, f"{root}/_checkpoint")
    return landing.landed_rows(_upto_epoch(spark, landed, 1 << 40, landing.OUTCOME_SCHEMA))


# ---------------------------------------------------------------- vault


def stream_vault_load(spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Load hubs, link and satellites from the customer and order landing streams; each table's number of rows.

    Every micro-batch is in the tables when it is done.  One that is repeated
    after a stop adds nothing, and a load that is split over micro-batches ends
    as if it had come whole.
    """
    vault_root = f"{root}/vault"
    for dataset, stage in (("customers", staging.stg_customers), ("orders", staging.stg_orders)):
        handle = lambda batch, epoch, d=dataset, s=stage: warehouse.load_vault_batch(s(batch), f"stg_{d}", vault_root, epoch + 1)
        stream = table_stream(spark, data_dir, f"{dataset}_raw", RAW_SCHEMA, files_per_trigger)
        run_until_caught_up(stream, handle, f"{root}/_checkpoint_{dataset}")
    return warehouse.vault_sizes(spark, vault_root)


# ---------------------------------------------------------------- per-epoch load ranges


MANIFEST_SCHEMA = StructType(
    [
        StructField("epoch", LongType()),
        StructField("first_load", TimestampNTZType()),
        StructField("last_load", TimestampNTZType()),
    ]
)


class LoadLedger:
    """Which load times each micro-batch brought, one small row per epoch.

    Loads normally arrive in order and whole, so a micro-batch's loads are all
    newer than anything before it.  When a load's files are split over
    micro-batches (or a file arrives late), the ledger tells which earlier
    epoch first reached that load, so its state can be rebuilt from there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def record(self, batch_loads: DataFrame, epoch: int) -> tuple:
        row = batch_loads.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
        self.spark.createDataFrame([(epoch, row["a"], row["b"])], MANIFEST_SCHEMA).write.mode("overwrite").parquet(
            _epoch_dir(self.root, epoch)
        )
        return row["a"], row["b"]

    def earlier(self, epoch: int) -> list:
        # One row per earlier micro-batch: bookkeeping, not data.
        return sorted(
            (r["epoch"], r["first_load"], r["last_load"])
            for r in _earlier_epochs(self.spark, self.root, epoch, MANIFEST_SCHEMA).collect()
            if r["first_load"] is not None
        )

    def restart_point(self, epoch: int, first_new_load) -> tuple[int, object]:
        """(epoch to rebuild from, last load applied before it) for a batch starting at ``first_new_load``."""
        before = self.earlier(epoch)
        start = epoch
        for e, _, last in before:
            if first_new_load is not None and last >= first_new_load:
                start = e
                break
        applied = [last for e, _, last in before if e < start]
        return start, (max(applied) if applied else None)


# ---------------------------------------------------------------- snapshot


def stream_inventory_snapshot(
    spark: SparkSession, data_dir: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Continue the inventory history with every load of each micro-batch, in load order.

    A batch holding a load at or before one already applied (a load split
    over micro-batches) rebuilds the history from just before that load.
    """
    staged_schema = staging.stg_inventory(spark.createDataFrame([], RAW_SCHEMA)).schema
    schema = history.inventory_snapshot(spark.createDataFrame([], staged_schema)).schema
    store = tables.VersionedTable(spark, f"{root}/inventory_snapshot", schema)
    received = f"{root}/_received"
    ledger = LoadLedger(spark, f"{root}/_loads")

    def handle(batch: DataFrame, epoch: int) -> None:
        staged = staging.stg_inventory(batch)
        staged.write.mode("overwrite").parquet(_epoch_dir(received, epoch))
        staged = spark.read.schema(staged_schema).parquet(_epoch_dir(received, epoch))
        first_new, _ = ledger.record(staged, epoch)
        current = store.read(before=epoch + 1)
        start, _ = ledger.restart_point(epoch, first_new)
        if start == epoch:
            out = history.continue_snapshot(current, staged)
        else:
            cut = wall_clock(first_new)
            rows = _upto_epoch(spark, received, epoch, staged_schema).where(F.col("loaded_at") >= cut)
            out = history.continue_snapshot(history.as_of(current, cut), rows)
        store.write(out, epoch + 1)

    run_until_caught_up(
        table_stream(spark, data_dir, "inventory_raw", RAW_SCHEMA, files_per_trigger), handle, f"{root}/_checkpoint"
    )
    return store.read()


# ---------------------------------------------------------------- daily revenue


MARKS_SCHEMA = StructType(
    [StructField("loaded_at", TimestampNTZType()), StructField("order_timestamp", TimestampNTZType())]
)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, root: str, align: str = "day", files_per_trigger: int | None = None
) -> DataFrame:
    """Refresh daily revenue once per arriving load with the midnight-aligned 48-hour look-back.

    Normally the runs are this batch's loads, applied to the previous table.
    A batch holding a load at or before one already applied (a load split
    over micro-batches) replays from the table as it was before the first
    micro-batch that reached that load.

    Received rows are kept partitioned by order date, and each load's
    greatest order time is kept in a small table, so a micro-batch computes
    its cutoffs from that table and reads only the dates at or after its
    smallest cutoff instead of the whole history.
    """
    staged_schema = staging.stg_orders(spark.createDataFrame([], RAW_SCHEMA)).schema
    mart_schema = marts.daily_revenue(spark.createDataFrame([], staged_schema)).schema
    store = tables.VersionedTable(spark, f"{root}/mart_daily_revenue", mart_schema)
    received = f"{root}/_received"
    marks = f"{root}/_marks"
    ledger = LoadLedger(spark, f"{root}/_loads")

    def received_rows(epoch: int) -> DataFrame:
        return _upto_epoch(spark, received, epoch, staged_schema).select(*staged_schema.fieldNames())

    def handle(batch: DataFrame, epoch: int) -> None:
        staging.stg_orders(batch).write.mode("overwrite").partitionBy("order_date").parquet(_epoch_dir(received, epoch))
        mine = spark.read.parquet(_epoch_dir(received, epoch))
        mine.groupBy("loaded_at").agg(F.max("order_timestamp").alias("order_timestamp")).write.mode(
            "overwrite"
        ).parquet(_epoch_dir(marks, epoch))
        first_new, _ = ledger.record(spark.read.parquet(_epoch_dir(marks, epoch)), epoch)
        start, applied_upto = ledger.restart_point(epoch, first_new)
        run_filter = None if applied_upto is None else F.col("run_at") > wall_clock(applied_upto)
        per_load = _upto_epoch(spark, marks, epoch, MARKS_SCHEMA)
        runs = incremental.load_runs(per_load, "order_timestamp", "loaded_at", align=align, run_filter=run_filter)
        # One summary row over the (small) table of runs.
        span = runs.agg(F.min("cutoff").alias("low"), F.count_if(F.col("cutoff").isNull()).alias("full")).first()
        rows = received_rows(epoch)
        if span["full"] == 0 and span["low"] is not None:
            low = wall_clock(span["low"])
            rows = rows.where((F.col("order_date") >= F.to_date(low)) & (F.col("order_timestamp") >= low))
        existing = store.read(before=start + 1)
        out = incremental.replay_refreshes(
            rows, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs, existing
        )
        store.write(out, epoch + 1)

    run_until_caught_up(
        table_stream(spark, data_dir, "orders_raw", RAW_SCHEMA, files_per_trigger), handle, f"{root}/_checkpoint"
    )
    return store.read()
