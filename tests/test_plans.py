"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from tests.conftest import data_root
from vaultmart.operators import marts, sequence, staging, vault
from vaultmart.sources import tables
from vaultmart.sources.raw_tables import read_raw


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_staging_reads_only_the_json_column_and_aggregates_partially(spark):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.01", "orders"))
    plan = plan_of(marts.daily_revenue(stg))
    assert "ReadSchema: struct<raw_data:string>" in plan
    assert "partial_sum" in plan and "partial_max" in plan


def test_order_sequence_shuffles_rows_once_and_stores_nothing(spark):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.001", "orders"))
    plan = plan_of(marts.with_previous_order(stg))
    assert plan.count("Exchange") == 1 and "hashpartitioning(customer_id" in plan
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_hot_customers_are_dealt_by_slice(spark):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.001", "orders")).select("customer_id", "order_timestamp", "order_id")
    plan = plan_of(sequence.ordered_sequence(stg, ["customer_id"], ["order_timestamp"], task_rows=5))
    assert re.search(r"hashpartitioning\(customer_id#\d+, _slice#", plan)
    assert "SortMergeJoin" not in plan


def test_repeat_share_needs_no_per_row_window(spark):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.01", "orders"))
    plan = plan_of(marts.repeat_purchase_share(stg))
    assert "Window" not in plan


def test_incremental_hub_load_filters_stored_rows_by_broadcast_batch_keys(spark):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.01", "orders"))
    path = tables.new_work_dir(spark, "hub_plan")
    tables.append_rows(vault.hub_order(stg.where(F.col("loaded_at") < F.lit("2026-06-01").cast("timestamp_ntz"))), path)
    batch = stg.where(F.col("loaded_at") >= F.lit("2026-06-20").cast("timestamp_ntz"))
    plan = plan_of(vault.hub_order(batch, spark.read.parquet(path)))
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
