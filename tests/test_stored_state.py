"""Runs that start from what earlier runs stored: landing, the warehouse and the vault stream."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, data_root
from vaultmart.operators import history, marts, staging, vault
from vaultmart.plans import jobs, warehouse
from vaultmart.plans.incremental_build import incremental_build
from vaultmart.sources import tables
from vaultmart.sources.incremental_landing import landing_store, landing_tables
from vaultmart.sources.raw_tables import RAW_SCHEMA
from vaultmart.streaming import pipelines

RUN_AT = dt.datetime(2026, 7, 1)


def bag(df):
    return as_bag(df.collect(), df.columns)


def test_second_run_equals_full_build_and_third_adds_nothing(spark):
    raw = jobs.raw_tables(spark, f"{data_root()}/sf0.001")
    root = tables.new_work_dir(spark, "two-runs")
    early = F.col("load_ts") < F.lit("2026-05-01").cast("timestamp_ntz")
    first = warehouse.update({name: rows.where(early) for name, rows in raw.items()}, root)
    second = warehouse.update(raw, root)
    full = warehouse.update(raw, tables.new_work_dir(spark, "one-run"))
    for name in warehouse.MODEL_ORDER[:10]:
        assert bag(second[name]) == bag(full[name]), name
    report = {r["model_name"]: r for r in warehouse.change_report(first, second).collect()}
    for name in warehouse.VAULT_LOADERS:
        assert report[name]["changed_rows"] == 0 and report[name]["added_rows"] > 0
    assert bag(second["mart_daily_revenue"]) == bag(jobs.refresh_daily_revenue_job(spark, f"{data_root()}/sf0.001"))
    assert bag(second["kpi_repurchase_cycle"]) == bag(jobs.refresh_repurchase_cycle_job(spark, f"{data_root()}/sf0.001"))
    assert bag(second["mart_inventory_turnover"]) == bag(jobs.refresh_inventory_turnover_job(spark, f"{data_root()}/sf0.001"))
    third = warehouse.update(raw, root)
    for r in warehouse.change_report({n: second[n] for n in warehouse.MODEL_ORDER[:10]}, {n: third[n] for n in warehouse.MODEL_ORDER[:10]}).collect():
        assert (r["added_rows"], r["changed_rows"]) == (0, 0), r


def test_a_run_writes_only_what_changes(spark):
    raw = jobs.raw_tables(spark, f"{data_root()}/sf0.001")
    root = tables.new_work_dir(spark, "changes")
    early = F.col("load_ts") < F.lit("2026-06-01").cast("timestamp_ntz")
    names = ["inventory_snapshot", "mart_daily_revenue"]
    first = warehouse.update({name: rows.where(early) for name, rows in raw.items()}, root, names)
    kept = {name: bag(first[name]) for name in names}
    second = warehouse.update(raw, root, names)
    snapshot = tables.LoadedTable(spark, f"{root}/inventory_snapshot").commits()[-1].folder
    closed_before = bag(first["inventory_snapshot"].where("valid_to is not null"))
    written = spark.read.parquet(snapshot).select(second["inventory_snapshot"].columns)
    assert closed_before and not closed_before & bag(written)
    assert not closed_before - bag(second["inventory_snapshot"])
    revenue = tables.LoadedTable(spark, f"{root}/mart_daily_revenue").commits()[-1].folder
    mark = max(r.last_order_processed_at for r in first["mart_daily_revenue"].collect() if r.last_order_processed_at)
    dates = {r.report_date for r in spark.read.parquet(revenue).collect()}
    assert dates and min(dates) >= (mark - dt.timedelta(hours=48)).date()
    # Readers of the first run's tables still see what it stored.
    assert {name: bag(first[name]) for name in names} == kept


def test_month_by_month_equals_full_build(spark):
    raw = jobs.raw_tables(spark, f"{data_root()}/sf0.001")
    counts = {r.table_name: r.row_count for r in incremental_build(raw, tables.new_work_dir(spark, "months")).collect()}
    stg_c, stg_o, stg_i = staging.stg_customers(raw["customers"]), staging.stg_orders(raw["orders"]), staging.stg_inventory(raw["inventory"])
    assert list(counts) and set(counts) == set(warehouse.MODEL_ORDER)
    assert (counts["stg_customers"], counts["stg_orders"], counts["stg_inventory"]) == (stg_c.count(), stg_o.count(), stg_i.count())
    for name, build in warehouse.VAULT_LOADERS.items():
        assert counts[name] == build(stg_c if "customers" in warehouse.staging_model(name) else stg_o).count(), name
    assert counts["inventory_snapshot"] == history.inventory_snapshot(stg_i).count()


def test_only_tested_models_and_their_inputs_are_built():
    assert warehouse.with_inputs(["dim_customer"]) == {"dim_customer", "hub_customer", "sat_customer_details", "stg_customers"}
    assert warehouse.levels(warehouse.with_inputs(["mart_inventory_turnover"])) == [
        ["stg_inventory"], ["inventory_snapshot"], ["mart_inventory_turnover"]]


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_vault_stream_with_a_load_split_over_batches(spark, per_trigger):
    folder = tables.new_work_dir(spark, "split-load")
    # Made-up records: one order twice in one load, with other amounts, and again in the next load.
    records = [("b.json", 5, "2026-05-01"), ("a.json", 7, "2026-05-01"), ("c.json", 5, "2026-05-02")]
    for name, amount, load in records:
        record = json.dumps({"order_id": "o", "customer_id": "c", "amount": amount, "order_time": "2026-04-30T10:00:00"})
        row = spark.createDataFrame([(name, record, dt.datetime.fromisoformat(load))], RAW_SCHEMA)
        row.write.mode("append").parquet(f"{folder}/orders_raw.parquet")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{folder}/customers_raw.parquet")
    root = tables.new_work_dir(spark, "vault-stream")
    sizes = pipelines.stream_vault_load(spark, folder, root, files_per_trigger=per_trigger)
    stg = staging.stg_orders(spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/orders_raw.parquet"))
    want = vault.sat_order_details(stg).count()
    for name, build in warehouse.VAULT_LOADERS.items():
        if "order" in warehouse.staging_model(name):  # the newest load is stored too
            assert bag(tables.LoadedTable(spark, f"{root}/vault/{name}").read()) == bag(build(stg)), name
    assert want == 1 and {r["table_name"]: r["row_count"] for r in sizes.collect()}["sat_order_details"] == want
    assert marts.daily_revenue(stg).first()["total_orders"] == 1


def test_waiting_batches_are_stored_in_order_and_without_a_pass_for_each(spark, monkeypatch):
    from vaultmart.plans import vault_batches

    # Made up for this test: order o changes its status at every load, and each load brings a further order.
    loads = [dt.datetime(2026, 3, 1, 12) + dt.timedelta(days=n, milliseconds=100 * n) for n in range(40)]
    order = lambda key, status: json.dumps({"order_id": key, "customer_id": "c", "amount": 1, "status": status})
    orders = [(f"{n}.json", order(key, f"s{n}"), load) for n, load in enumerate(loads) for key in ("o", f"o{n}")]
    customers = [(f"{n}.json", json.dumps({"customer_id": "c", "name": "n"}), load) for n, load in enumerate(loads[::2])]
    raw = {"orders": spark.createDataFrame(orders, RAW_SCHEMA), "customers": spark.createDataFrame(customers, RAW_SCHEMA)}
    root = tables.new_work_dir(spark, "batches")

    def stop_at_the_tenth(session, path, touch=tables.touch):
        if path.endswith(tables.load_text(loads[9])):
            raise InterruptedError
        touch(session, path)

    with monkeypatch.context() as m:
        m.setattr(tables, "touch", stop_at_the_tenth)
        with pytest.raises(InterruptedError):
            vault_batches.load_vault_in_batches(spark, raw, root)
    assert tables.list_names(spark, f"{root}/_ledger") == [tables.load_text(load) for load in loads[:9]]
    satellite = f"{root}/sat_order_details"
    assert tables.list_dirs(spark, satellite) == [f"batch={tables.load_text(load)}" for load in loads[:10]]

    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = last_job()
    sizes = {r.table_name: r.row_count for r in vault_batches.load_vault_in_batches(spark, raw, root).collect()}
    # Thirty-one batches waited for five tables.
    assert last_job() - before < 100
    assert sizes == {"hub_customer": 1, "hub_order": 41, "link_order_customer": 41, "sat_customer_details": 1, "sat_order_details": 80}
    assert tables.list_names(spark, f"{root}/_ledger") == [tables.load_text(load) for load in loads]
    for load in loads:
        rows = spark.read.parquet(f"{satellite}/batch={tables.load_text(load)}").collect()
        assert [r.loaded_at for r in rows] == [load, load]


def test_staging_moves_no_rows_unless_a_file_came_late(spark, monkeypatch):
    store = tables.LoadedTable(spark, tables.new_work_dir(spark, "staged"), adds=True)
    plans, write = [], tables.LoadedTable.write

    def note_plan(self, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(self, df, *args, **kwargs)

    monkeypatch.setattr(tables.LoadedTable, "write", note_plan)
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)

    def stage(*files):
        # Each file holds the same row twice.
        rows = [(name, '{"customer_id": "c"}', load) for name, load in files for _ in range(2)]
        warehouse._stage(staging.stg_customers(spark.createDataFrame(rows, RAW_SCHEMA)), store)
        return sorted((r.source_file_name, r.loaded_at) for r in store.read().collect())

    assert stage(("a", first)) == [("a", first)] * 2
    assert stage(("a", first), ("b", second)) == [("a", first)] * 2 + [("b", second)] * 2
    assert len(plans) == 2 and "Join" not in plans[1]
    late = [("a", first)] * 2 + [("b", second)] * 2 + [("c", first)] * 2
    assert stage(("a", first), ("b", second), ("c", first)) == late
    assert stage(("a", first), ("b", second), ("c", first)) == late and len(plans) == 3


def test_changed_rows_are_counted_without_moving_their_columns(spark):
    schema = "k string, a string, b string"
    before = spark.createDataFrame([("same", None, "x"), ("moved", None, "x"), ("gone", "x", "x"), (None, "x", "y")], schema)
    after = spark.createDataFrame([("same", None, "x"), ("moved", "x", None), ("new", "x", "x"), (None, "y", "x")], schema)
    found = warehouse.changed_rows(before, after, ["k"])
    assert found.first().changed_rows == 2
    join = found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert join.count("xxhash64") >= 2
