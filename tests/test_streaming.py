"""Streaming jobs fed one load per micro-batch give the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, data_root
from vaultmart.operators import history, incremental, marts, staging
from vaultmart.sources import tables
from vaultmart.sources.raw_tables import read_raw
from vaultmart.streaming import pipelines


def bag(df):
    return as_bag(df.collect(), df.columns)


@pytest.fixture(scope="module")
def split_tables(spark):
    """The sf0.001 landing tables rewritten as one Parquet file per load, in load order."""
    src = f"{data_root()}/sf0.001"
    out = tables.new_work_dir(spark, "split")
    for ds in ("orders", "customers", "inventory"):
        raw = read_raw(spark, src, ds)
        loads = sorted(r[0] for r in raw.select("load_ts").distinct().collect())
        for i, load in enumerate(loads):
            raw.where(F.col("load_ts") == F.lit(load)).coalesce(1).write.mode("append").parquet(f"{out}/{ds}_raw.parquet")
    return src, out


def test_daily_revenue_stream_one_load_per_batch(spark, split_tables):
    src, split = split_tables
    got = pipelines.stream_daily_revenue(spark, split, tables.new_work_dir(spark, "s1"), files_per_trigger=1)
    stg = staging.stg_orders(read_raw(spark, src, "orders"))
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at", align="day")
    want = incremental.replay_refreshes(stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs)
    assert bag(got) == bag(want)


def test_snapshot_stream_one_load_per_batch(spark, split_tables):
    src, split = split_tables
    got = pipelines.stream_inventory_snapshot(spark, split, tables.new_work_dir(spark, "s2"), files_per_trigger=1)
    want = history.inventory_snapshot(staging.stg_inventory(read_raw(spark, src, "inventory")))
    assert bag(got) == bag(want)


def test_vault_stream_one_load_per_batch_and_restart(spark, split_tables):
    src, split = split_tables
    root = tables.new_work_dir(spark, "s3")
    first = {r["table_name"]: r["row_count"] for r in pipelines.stream_vault_load(spark, split, root, files_per_trigger=2).collect()}
    # A restart finds nothing new in the checkpoint and changes nothing.
    again = {r["table_name"]: r["row_count"] for r in pipelines.stream_vault_load(spark, split, root, files_per_trigger=2).collect()}
    c = staging.stg_customers(read_raw(spark, src, "customers"))
    o = staging.stg_orders(read_raw(spark, src, "orders"))
    from vaultmart.operators import vault

    want = {"hub_customer": vault.hub_customer(c).count(), "hub_order": vault.hub_order(o).count(),
            "link_order_customer": vault.link_order_customer(o).count(),
            "sat_customer_details": vault.sat_customer_details(c).count(),
            "sat_order_details": vault.sat_order_details(o).count()}
    assert first == want == again


@pytest.fixture(scope="module")
def split_loads(spark):
    """sf0.001 orders and inventory written as two files per load (each load split in halves), in load order."""
    src = f"{data_root()}/sf0.001"
    out = tables.new_work_dir(spark, "halves")
    for ds in ("orders", "inventory"):
        raw = read_raw(spark, src, ds).withColumn("_h", F.abs(F.hash("raw_data", "file_name")) % 2)
        loads = sorted(r[0] for r in raw.select("load_ts").distinct().collect())
        for load in loads:
            for half in (0, 1):
                part = raw.where((F.col("load_ts") == F.lit(load)) & (F.col("_h") == half)).drop("_h")
                part.coalesce(1).write.mode("append").parquet(f"{out}/{ds}_raw.parquet")
    return src, out


def test_streams_with_loads_split_over_batches(spark, split_loads):
    src, split = split_loads
    rev = pipelines.stream_daily_revenue(spark, split, tables.new_work_dir(spark, "h1"), files_per_trigger=1)
    stg = staging.stg_orders(read_raw(spark, src, "orders"))
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at", align="day")
    want = incremental.replay_refreshes(stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs)
    assert bag(rev) == bag(want)
    snap = pipelines.stream_inventory_snapshot(spark, split, tables.new_work_dir(spark, "h2"), files_per_trigger=1)
    assert bag(snap) == bag(history.inventory_snapshot(staging.stg_inventory(read_raw(spark, src, "inventory"))))
