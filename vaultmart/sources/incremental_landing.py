"""Restartable landing: each run loads only paths no earlier run processed.

What a run reads - raw rows, rejected files and files without rows - is one part
of one table, so it counts as a whole or not at all.  The landing tables, the
rejected files and the list of processed paths are all read from that table:
a run after a stop, or a repeated run, never lands a file twice, even when the
same path arrives again later.

``land_new_files`` takes a table of arrivals.  ``land_folder`` reads a folder of
files as a stream, whose checkpoint remembers what it has read: a run lists the
folder and opens only the files that are new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.functions.casting import wall_clock
from vaultmart.sources import landing, tables


def landing_store(spark: SparkSession, root: str) -> tables.AppendedTable:
    """The table of all landing runs under ``root``."""
    return tables.AppendedTable(spark, root, landing.OUTCOME_SCHEMA, landing.OUTCOME_PARTITIONS)


def land_new_files(files: DataFrame, root: str, run_at: dt.datetime) -> DataFrame:
    """Land the not yet processed ``.json`` paths of ``files``; returns this run's raw rows."""
    store = landing_store(files.sparkSession, root)
    if store.parts():
        processed = store.read().select(F.col("file_name").alias("file_path")).distinct()
        files = files.join(processed, "file_path", "left_anti")
    part = store.append(landing.file_outcomes(files, load_ts=wall_clock(run_at)))
    return landing.landed_rows(store.read([part]))


def land_folder(
    spark: SparkSession, folder: str, root: str, run_at: dt.datetime | None = None, files_per_trigger: int | None = None,
    after_batch: Callable[[], None] | None = None,
) -> None:
    """Land the ``.json`` files of ``folder`` that no earlier call with this ``root`` has read.

    Rows get ``run_at`` as their load time, or else their file's modification
    time.  Each micro-batch is one part of the landing store under its own name,
    so one that is repeated after a stop adds nothing twice.  ``after_batch``
    runs after each micro-batch is stored; a stop before it is done repeats it.
    """
    store = landing_store(spark, root)

    def handle(files: DataFrame, batch: int) -> None:
        load_ts = None if run_at is None else wall_clock(run_at)
        store.append(landing.file_outcomes(files, load_ts, repeated=False), once=f"batch{batch:012d}")
        if after_batch:
            after_batch()

    stream = landing.stream_landing_folder(spark, folder, files_per_trigger).writeStream.foreachBatch(handle)
    query = stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three landing tables (file_name, raw_data, load_ts) with the rows of all finished runs."""
    outcomes = landing_store(spark, root).read()
    return {dataset: landing.landing_table(outcomes, dataset) for dataset in landing.DATASETS}
