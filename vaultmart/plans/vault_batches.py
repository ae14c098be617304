"""Loading the raw vault batch by batch, resumable.

A batch is one load time.  Batches are stored in ascending order; each appends
only new hub keys, new link pairs and changed satellite versions compared with
what is stored before it.  Once a batch is in all tables a marker file named by
its load time is written to the ledger folder, so a stopped run resumes at the
first batch without a marker, and re-applying a batch appends nothing anyway.

What the waiting batches add is found for all of them together, as stored rows
need to be read only once for that and every new row belongs to one load.  It is
written aside with a folder for each batch, which is then moved to its table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultmart.functions.casting import wall_clock
from vaultmart.operators import staging
from vaultmart.plans.warehouse import DEPENDENCIES, VAULT_LOADERS
from vaultmart.sources import tables


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A vault table with the rows of all its batches; None before the first."""
    if not tables.path_exists(spark, path):
        return None
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _batch_name() -> Column:
    """The text of a row's load time that names its batch, as ``tables.load_text`` writes it."""
    digits = F.rpad(F.translate(F.col("loaded_at").cast("string"), "-: .", ""), 20, "0")
    return F.concat(F.substring(digits, 1, 8), F.lit("T"), F.substring(digits, 9, 12))


def new_rows(
    spark: SparkSession, stg_customers: DataFrame | None, stg_orders: DataFrame | None, root: str
) -> dict[str, DataFrame]:
    """What one batch (or any in-order group of batches) adds to each vault table.

    The tables of a feed passed as None are left out.
    """
    found = {}
    for name, loader in VAULT_LOADERS.items():
        stage = stg_customers if "customers" in DEPENDENCIES[name][0] else stg_orders
        if stage is not None:
            found[name] = loader(stage, _read(spark, f"{root}/{name}", loader(stage).schema))
    return found


def write_batches(added: dict[str, DataFrame], folder: str) -> None:
    """Writes new rows to ``folder``, by table and batch."""

    def write(name: str) -> None:
        # Small batches share a task, a very large one is split.
        rows = added[name].withColumn("batch", _batch_name()).hint("rebalance", "batch")
        rows.write.partitionBy("batch").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(VAULT_LOADERS)) as pool:
        list(pool.map(write, added))


def store_batches(spark: SparkSession, written: str, root: str, batches: Iterable[str] | None = None) -> Iterable[str]:
    """Moves written batches to the vault tables one after the other; yields each when it is in all of them.

    ``batches`` may name some that add no rows; without it those that do are stored.
    """
    found = {name: set(tables.list_dirs(spark, f"{written}/{name}")) for name in VAULT_LOADERS}
    if batches is None:
        batches = {folder.removeprefix("batch=") for folders in found.values() for folder in folders}
    publish = {name: tables.publisher(spark, f"{written}/{name}", f"{root}/{name}") for name in VAULT_LOADERS if found[name]}
    for batch in sorted(batches):
        for name in publish:
            if f"batch={batch}" in found[name]:
                publish[name](f"batch={batch}")
        yield batch


def apply_batch(spark: SparkSession, stg_customers: DataFrame | None, stg_orders: DataFrame | None, root: str) -> None:
    """Append the new rows of a batch, or of several, to the vault tables."""
    written = f"{root}/_written/{uuid.uuid4().hex}"
    write_batches(new_rows(spark, stg_customers, stg_orders, root), written)
    list(store_batches(spark, written, root))


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in VAULT_LOADERS:
        rows = _read(spark, f"{root}/{name}", "loaded_at timestamp_ntz")
        parts.append((name, 0 if rows is None else rows.count()))
    return spark.createDataFrame(parts, "table_name string, row_count bigint")


def load_vault_in_batches(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Apply every load batch not yet in the ledger, in order; report each vault table's size."""
    # The ledger holds one marker file per applied load, named by its load time.
    ledger_path = f"{root}/_ledger"
    done = set(tables.list_names(spark, ledger_path))
    # Load times of both feeds: one entry per landed file batch, a short list.
    loads = raw["customers"].select("load_ts").union(raw["orders"].select("load_ts")).distinct().collect()
    waiting = sorted(r["load_ts"] for r in loads if tables.load_text(r["load_ts"]) not in done)
    if waiting:
        feeds = [raw["customers"], raw["orders"]]
        if done:
            feeds = [rows.where(F.col("load_ts").isin([wall_clock(load) for load in waiting])) for rows in feeds]
        written = f"{root}/_written/{uuid.uuid4().hex}"
        # Typed staging is stored once, so that each table reads typed rows instead of parsing the raw JSON again.
        staged = [staging.stg_customers(feeds[0]), staging.stg_orders(feeds[1])]
        with ThreadPoolExecutor(max_workers=2) as pool:
            staged = list(pool.map(tables.replace_table, staged, [f"{written}/_staged/customers", f"{written}/_staged/orders"]))
        write_batches(new_rows(spark, *staged, root), written)
        for batch in store_batches(spark, written, root, map(tables.load_text, waiting)):
            tables.touch(spark, f"{ledger_path}/{batch}")
    return table_sizes(spark, root)
