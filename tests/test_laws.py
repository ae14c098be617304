"""Laws of the incremental, batch, streaming and landing jobs, checked against brute force."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import as_bag, data_root
from vaultmart.operators import history, incremental, marts, sequence, staging, vault
from vaultmart.plans import jobs
from vaultmart.sources import tables
from vaultmart.sources.raw_tables import read_landing_files, read_raw


def bag(df):
    return as_bag(df.collect(), df.columns)


@pytest.mark.parametrize("task_rows", [1_000_000, 200, 40, 1])
def test_sequence_spreads_hot_groups_and_copies(spark, monkeypatch, task_rows):
    # A hot group with many exact copies, a hot null group with missing times, and small groups.
    monkeypatch.setattr(sequence, "COPIES_AT_ONCE", 7)
    rows = [("hot", 1, "x")] * 300 + [("hot", i % 7, f"r{i}") for i in range(500)]
    rows += [(None, None if i % 3 else i % 5, f"n{i % 60}") for i in range(250)] + [(f"g{i}", i % 2, "s") for i in range(100)]
    df = spark.createDataFrame(rows, "g string, t int, v string")
    got = sequence.ordered_sequence(df, ["g"], ["t", "v"], ["t"], seq_col="seq", task_rows=task_rows)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_last(), F.col("v").asc_nulls_last())
    want = df.select("*", F.row_number().over(w).cast("bigint").alias("seq"), F.lag("t").over(w).alias("previous_t"))
    assert got.dtypes == want.dtypes
    assert bag(got) == bag(want)


@pytest.mark.parametrize("align", ["none", "day"])
def test_per_load_replay_equals_loop_of_refreshes(spark, align):
    stg = staging.stg_orders(read_raw(spark, f"{data_root()}/sf0.001", "orders"))
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at", align=align)
    replayed = incremental.replay_refreshes(stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs)
    table = None
    for (load,) in sorted(stg.select("loaded_at").distinct().collect()):
        out = incremental.refresh(table, stg.where(F.col("loaded_at") <= F.lit(load)), marts.daily_revenue,
                                  "order_timestamp", "last_order_processed_at", align=align)
        table = spark.createDataFrame(out.collect(), out.schema)
    assert bag(replayed) == bag(table)


def test_stream_daily_revenue_equals_day_aligned_loop(spark):
    d = f"{data_root()}/sf0.001"
    streamed = jobs.stream_daily_revenue_job(spark, d)
    stg = staging.stg_orders(read_raw(spark, d, "orders"))
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at", align="day")
    want = incremental.replay_refreshes(stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs)
    assert bag(streamed) == bag(want)


def full_vault_sizes(spark, d):
    c = staging.stg_customers(read_raw(spark, d, "customers"))
    o = staging.stg_orders(read_raw(spark, d, "orders"))
    return {
        "hub_customer": vault.hub_customer(c).count(),
        "hub_order": vault.hub_order(o).count(),
        "link_order_customer": vault.link_order_customer(o).count(),
        "sat_customer_details": vault.sat_customer_details(c).count(),
        "sat_order_details": vault.sat_order_details(o).count(),
    }


def test_vault_batches_and_stream_equal_full_build(spark):
    d = f"{data_root()}/sf0.001"
    want = full_vault_sizes(spark, d)
    batches = {r["table_name"]: r["row_count"] for r in jobs.vault_load_batches_job(spark, d).collect()}
    streamed = {r["table_name"]: r["row_count"] for r in jobs.stream_vault_load_job(spark, d).collect()}
    assert batches == want
    assert streamed == want


def test_batch_replay_appends_nothing(spark):
    from vaultmart.plans.vault_batches import apply_batch, table_sizes

    d = f"{data_root()}/sf0.001"
    root = tables.new_work_dir(spark, "replay")
    c = staging.stg_customers(read_raw(spark, d, "customers"))
    o = staging.stg_orders(read_raw(spark, d, "orders"))
    apply_batch(spark, c, o, root)
    before = table_sizes(spark, root).collect()
    apply_batch(spark, c, o, root)
    assert table_sizes(spark, root).collect() == before


def test_stream_snapshot_equals_batch_snapshot(spark):
    d = f"{data_root()}/sf0.01"
    streamed = jobs.stream_inventory_snapshot_job(spark, d)
    full = history.inventory_snapshot(staging.stg_inventory(read_raw(spark, d, "inventory")))
    assert bag(streamed) == bag(full)
    assert full.where("valid_to is null").groupBy("product_id").count().where("count > 1").count() == 0


def canon_value(v) -> str:
    """A parsed JSON value in a canonical text form: keys sorted, numbers compared by value."""

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        if isinstance(x, Decimal):
            return {"number": format(x.normalize(), "f") if x != 0 else "0"}
        return x

    return json.dumps(norm(v), sort_keys=True)


def canon(text: str) -> str:
    """A JSON text in a canonical form: keys sorted, numbers compared by value."""
    return canon_value(json.loads(text, parse_float=Decimal, parse_int=Decimal))


def parsed(rows):
    return Counter((r["dataset"], r["file_name"], canon(r["raw_data"])) for r in rows)


def test_approx_counts_within_five_percent(spark):
    d = f"{data_root()}/sf0.01"
    exact = {r["report_date"]: r["total_orders"] for r in jobs.mart_daily_revenue_job(spark, d).collect() if r["report_date"]}
    approx = {r["report_date"]: r["approx_orders"] for r in jobs.approx_total_orders_by_day_job(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quality_report_and_dimension_integrity(spark):
    d = f"{data_root()}/odd"
    report = {r["rule_name"]: r for r in jobs.quality_report_job(spark, d).collect()}
    assert len(report) == 46
    nn = {r["rule_name"]: r["failures"] for r in jobs.check_not_null_job(spark, d).collect()}
    for name, fails in nn.items():
        assert report[name]["failures"] == fails
        assert report[name]["status"] == ("pass" if fails == 0 else "fail")
    assert jobs.dim_customer_integrity_job(spark, d).count() == 0


def test_two_run_vault_deltas_equal_full_rows_after_boundary(spark):
    d = f"{data_root()}/sf0.01"
    boundary = F.lit("2026-05-01").cast("timestamp_ntz")
    c = staging.stg_customers(read_raw(spark, d, "customers"))
    o = staging.stg_orders(read_raw(spark, d, "orders"))
    assert bag(jobs.hub_customer_new_since_job(spark, d)) == bag(vault.hub_customer(c).where(F.col("loaded_at") >= boundary))
    assert bag(jobs.sat_order_delta_job(spark, d)) == bag(vault.sat_order_details(o).where(F.col("loaded_at") >= boundary))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_python_json(spark, folder):
    d = f"{data_root()}/{folder}"
    files = read_landing_files(spark, d).collect()
    first = {}
    for r in files:
        if r["file_path"] not in first or r["arrived_at"] < first[r["file_path"]]["arrived_at"]:
            first[r["file_path"]] = r
    want = Counter()
    for path, r in first.items():
        if not path.endswith(".json"):
            continue
        try:
            doc = json.loads(r["content"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else [doc]
        for item in items:
            want[(path.split("/")[0], path, canon_value(item))] += 1
    got = parsed(jobs.land_all_files_job(spark, d).collect())
    assert got == want


def test_approx_products_within_five_percent(spark):
    d = f"{data_root()}/sf0.01"
    exact = {r["report_date"]: r["total_unique_products"]
             for r in jobs.mart_inventory_turnover_job(spark, d).collect() if r["report_date"]}
    approx = {r["report_date"]: r["approx_products"] for r in jobs.approx_unique_products_by_day_job(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_vault_batches_resume_after_a_stop(spark):
    from vaultmart.plans import vault_batches
    from vaultmart.sources.raw_tables import read_raw as rr

    d = f"{data_root()}/sf0.001"
    raw = {ds: rr(spark, d, ds) for ds in ("customers", "orders", "inventory")}
    root = tables.new_work_dir(spark, "resume")
    loads = sorted(r[0] for r in raw["orders"].select("load_ts").union(raw["customers"].select("load_ts")).distinct().collect())
    # A first run that stopped halfway: only the early loads are present.
    half = F.lit(loads[len(loads) // 2]).cast("timestamp_ntz")
    early = {ds: df.where(F.col("load_ts") < half) for ds, df in raw.items()}
    vault_batches.load_vault_in_batches(spark, early, root)
    resumed = {r["table_name"]: r["row_count"] for r in vault_batches.load_vault_in_batches(spark, raw, root).collect()}
    assert resumed == full_vault_sizes(spark, d)
    again = {r["table_name"]: r["row_count"] for r in vault_batches.load_vault_in_batches(spark, raw, root).collect()}
    assert again == resumed
