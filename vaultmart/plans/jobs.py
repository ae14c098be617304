"""Runnable jobs: each takes (spark, data_dir) and returns its result as a DataFrame.

``data_dir`` holds the landing tables (``orders_raw``, ``customers_raw``,
``inventory_raw``), the landing-file arrivals (``landing_files``) and the
declared column tests (``quality_rules``) as Parquet.  Jobs that store tables
write them under a fresh folder in the session's shared checkpoint folder and
return a reader of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.functions.casting import greatest_time, wall_clock
from vaultmart.functions import (
    iso_instant,
    iso_wall_clock,
    money,
    record_fields,
    utc_date,
    utc_wall_clock,
    whole_number,
)
from vaultmart.operators import customer_history, history, incremental, marts, order_facts, quality, staging, vault
from vaultmart.plans import warehouse
from vaultmart.plans.gated import gated_build
from vaultmart.plans.incremental_build import incremental_build
from vaultmart.plans.vault_batches import load_vault_in_batches
from vaultmart.sources import landing, tables
from vaultmart.sources.incremental_landing import land_new_files
from vaultmart.sources.json_batches import write_json_batches
from vaultmart.sources.raw_tables import read_landing_files, read_quality_rules, read_raw
from vaultmart.streaming.pipelines import (
    stream_daily_revenue,
    stream_inventory_snapshot,
    stream_land_files,
    stream_vault_load,
)

# First-run boundary of the two-run incremental jobs: run 1 sees loads before it.
FIRST_RUN_BEFORE = dt.datetime(2026, 5, 1)
# Run time of the one-shot landing jobs and the second landing run.
LANDING_RUN_AT = dt.datetime(2026, 7, 1)


def _ts(value: dt.datetime):
    return wall_clock(value)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {ds: read_raw(spark, data_dir, ds) for ds in ("customers", "orders", "inventory")}


def _orders(spark, data_dir):
    return staging.stg_orders(read_raw(spark, data_dir, "orders"))


def _orders_once(spark, data_dir):
    """Staged orders parsed once and stored, for jobs that read them more than once.

    Each reader takes only the columns it needs, and filters reach the stored files.
    """
    return _write(_orders(spark, data_dir), "stg_orders")


def _customers(spark, data_dir):
    return staging.stg_customers(read_raw(spark, data_dir, "customers"))


def _inventory(spark, data_dir):
    return staging.stg_inventory(read_raw(spark, data_dir, "inventory"))


def _write(df: DataFrame, purpose: str) -> DataFrame:
    return tables.replace_table(df, tables.new_work_dir(df.sparkSession, purpose))


def _append(df: DataFrame, purpose: str) -> DataFrame:
    path = tables.new_work_dir(df.sparkSession, purpose)
    tables.append_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- staging


def stg_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer records with hash key and hashdiff, every landed row kept."""
    return staging.publish_view(_customers(spark, data_dir), "stg_customers")


def stg_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order records with order, customer and pair keys and the change hashdiff."""
    return staging.publish_view(_orders(spark, data_dir), "stg_orders")


def stg_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inventory records with a hex product key."""
    return staging.publish_view(_inventory(spark, data_dir), "stg_inventory")


# ---------------------------------------------------------------- vault


def hub_customer_job(spark, data_dir):
    """Each customer key once, from its earliest load (append-only)."""
    return _append(vault.hub_customer(_customers(spark, data_dir)), "hub_customer")


def hub_order_job(spark, data_dir):
    """Each order key once, from its earliest load (append-only)."""
    return _append(vault.hub_order(_orders(spark, data_dir)), "hub_order")


def link_order_customer_job(spark, data_dir):
    """Each (order, customer) pair once; a reassigned order gains a second row."""
    return _append(vault.link_order_customer(_orders(spark, data_dir)), "link_order_customer")


def sat_customer_details_job(spark, data_dir):
    """Customer name/email history: a version whenever the hashdiff changes."""
    return _append(vault.sat_customer_details(_customers(spark, data_dir)), "sat_customer_details")


def sat_order_details_job(spark, data_dir):
    """Order status/amount/payment history: a version whenever the hashdiff changes."""
    return _append(vault.sat_order_details(_orders(spark, data_dir)), "sat_order_details")


def hub_customer_new_since_job(spark, data_dir):
    """Keys a second hub load appends after a first load of everything before the boundary."""
    stg = _customers(spark, data_dir)
    path = tables.new_work_dir(spark, "hub_customer")
    tables.append_rows(vault.hub_customer(stg.where(F.col("loaded_at") < _ts(FIRST_RUN_BEFORE))), path)
    stored = spark.read.parquet(path)
    delta = vault.hub_customer(stg, stored)
    delta_path = tables.new_work_dir(spark, "hub_customer_delta")
    tables.append_rows(delta, delta_path)
    tables.append_rows(spark.read.parquet(delta_path), path)
    return spark.read.schema(delta.schema).parquet(delta_path)


def sat_order_delta_job(spark, data_dir):
    """Versions a second satellite load appends after a first load of everything before the boundary."""
    stg = _orders_once(spark, data_dir)
    path = tables.new_work_dir(spark, "sat_order_details")
    tables.append_rows(vault.sat_order_details(stg.where(F.col("loaded_at") < _ts(FIRST_RUN_BEFORE))), path)
    stored = spark.read.parquet(path)
    delta = vault.sat_order_details(stg, stored)
    delta_path = tables.new_work_dir(spark, "sat_order_delta")
    tables.append_rows(delta, delta_path)
    tables.append_rows(spark.read.parquet(delta_path), path)
    return spark.read.schema(delta.schema).parquet(delta_path)


def order_current_details_job(spark, data_dir):
    """Each order's latest status, amount and payment method, with its number of versions."""
    stg = _orders_once(spark, data_dir)
    return _details(stg).drop("hash_order_id")


def _details(stg: DataFrame) -> DataFrame:
    return order_facts.current_details(vault.hub_order(stg), vault.sat_order_details(stg))


def fact_orders_job(spark, data_dir):
    """The order fact table: each linked order's latest details, and its customer as known when it was loaded."""
    stg = _orders_once(spark, data_dir)
    facts = order_facts.order_facts(order_facts.linked_orders(stg), _details(stg), _dim(spark, data_dir))
    return _write(facts, "fact_orders")


def customer_lifetime_value_job(spark, data_dir):
    """Each current customer with the number and value of their orders, each at its latest amount."""
    stg = _orders_once(spark, data_dir)
    return order_facts.lifetime_value(order_facts.linked_orders(stg), _details(stg), _dim(spark, data_dir))


def order_amount_corrections_job(spark, data_dir):
    """Every correction of an order's amount, with the load that brought it."""
    stg = _orders_once(spark, data_dir)
    return order_facts.amount_corrections(vault.hub_order(stg), vault.sat_order_details(stg))


def resent_revenue_audit_job(spark, data_dir):
    """By order date, how far records sent again raise revenue above counting each order once."""
    stg = _orders_once(spark, data_dir)
    return order_facts.resent_revenue(stg, _details(stg))


def order_fulfilment_lag_job(spark, data_dir):
    """Per order date: orders reaching each status and mean hours from placed to delivered."""
    return marts.fulfilment_lag(vault.sat_order_details(_orders(spark, data_dir)))


def orphan_order_links_job(spark, data_dir):
    """Order-customer links whose customer key was never registered in the customer hub."""
    stg = _orders_once(spark, data_dir)
    links = vault.first_row_per_key(
        stg, "hash_order_customer_id", ["hash_order_id", "hash_customer_id", "customer_id"]
    )
    hub_c = vault.hub_customer(_customers(spark, data_dir))
    hub_o = vault.hub_order(stg)
    # Only distinct customers meet the hub, so one with very many orders makes no large group.
    unknown = stg.select("hash_customer_id").distinct().join(hub_c.select("hash_customer_id"), "hash_customer_id", "left_anti")
    orphans = links.join(unknown, "hash_customer_id", "left_semi")
    return orphans.join(hub_o.select("hash_order_id", "order_id"), "hash_order_id", "left").select(
        F.lower(F.hex("hash_order_customer_id")).alias("link_key"),
        "order_id",
        "customer_id",
        "loaded_at",
    )


def reassigned_orders_job(spark, data_dir):
    """Orders linked to more than one customer id over time."""
    stg = _orders_once(spark, data_dir)
    link = vault.link_order_customer(stg)
    multi = link.groupBy("hash_order_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("customers") >= 2)
    return multi.join(vault.hub_order(stg).select("hash_order_id", "order_id"), "hash_order_id").select(
        "order_id", "customers", "first_loaded_at", "last_loaded_at"
    )


def hash_key_collisions_job(spark, data_dir):
    """Hash values produced by two or more distinct natural-key tuples (usually none)."""
    o = _orders_once(spark, data_dir)
    c = _customers(spark, data_dir)
    i = _inventory(spark, data_dir)
    sources = [
        ("hash_customer_id", c.select(F.col("hash_customer_id").alias("h"), F.array("customer_id").alias("t"))
         .unionByName(o.select(F.col("hash_customer_id").alias("h"), F.array("customer_id").alias("t")))),
        ("hash_order_id", o.select(F.col("hash_order_id").alias("h"), F.array("order_id").alias("t"))),
        ("hash_order_customer_id", o.select(F.col("hash_order_customer_id").alias("h"), F.array("order_id", "customer_id").alias("t"))),
        ("hash_product_id", i.select(F.unhex("hash_product_id").alias("h"), F.array("product_id").alias("t"))),
    ]
    parts = []
    for name, df in sources:
        parts.append(
            df.distinct().groupBy("h").agg(F.count(F.lit(1)).alias("tuples")).where(F.col("tuples") >= 2)
            .select(F.lit(name).alias("hash_column"), F.lower(F.hex("h")).alias("hash_hex"), "tuples")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- history


def inventory_snapshot_job(spark, data_dir):
    """Type 2 stock and cost history, one snapshot run per inventory load."""
    snap = history.inventory_snapshot(_inventory(spark, data_dir))
    store = tables.VersionedTable(spark, tables.new_work_dir(spark, "inventory_snapshot"), snap.schema)
    store.write(snap, 1)
    return store.read()


def dim_customer_job(spark, data_dir):
    """Type 2 customer dimension from hub and satellite."""
    stg = _customers(spark, data_dir)
    return _write(history.dim_customer(vault.hub_customer(stg), vault.sat_customer_details(stg)), "dim_customer")


def _dim(spark, data_dir):
    stg = _customers(spark, data_dir)
    return history.dim_customer(vault.hub_customer(stg), vault.sat_customer_details(stg))


def customer_email_changes_job(spark, data_dir):
    """Per customer load: new customers and versions whose email changed, reverted or stayed."""
    return history.customer_email_changes(vault.sat_customer_details(_customers(spark, data_dir)))


def current_customers_job(spark, data_dir):
    """Each customer's current dimension row."""
    return _dim(spark, data_dir).where(F.col("is_current")).select(
        "customer_id", "customer_name", "email", "customer_created_at", "valid_from"
    )


def current_inventory_job(spark, data_dir):
    """Each product's open snapshot version after all runs."""
    snap = history.inventory_snapshot(_inventory(spark, data_dir))
    return history.open_versions(snap).select(
        "product_id", "product_name", "stock_quantity", "unit_cost", "product_updated_at", "valid_from"
    )


def product_stock_movements_job(spark, data_dir):
    """Per snapshot run: restocks, sell-downs, units added and removed, and cost changes."""
    return history.stock_movements(history.inventory_snapshot(_inventory(spark, data_dir)))


def snapshot_run_report_job(spark, data_dir):
    """Per snapshot run: new products, changed products and versions left open."""
    stg = _inventory(spark, data_dir)
    snap = history.inventory_snapshot(stg)
    runs = stg.select(F.col("loaded_at").alias("run_ts")).distinct()
    return history.snapshot_run_report(snap, runs)


def daily_closing_stock_job(spark, data_dir):
    """Products, units and stock value held at the end of every calendar day."""
    stg = _inventory(spark, data_dir)
    return history.daily_closing_stock(history.inventory_snapshot(stg), stg.select(F.col("loaded_at").alias("run_ts")))


def dim_customer_integrity_job(spark, data_dir):
    """Customers whose dimension rows break the type 2 invariants (none when correct)."""
    dim = _dim(spark, data_dir)
    w = Window.partitionBy("customer_id").orderBy("valid_from", "valid_to")
    per_row = dim.select(
        "customer_id",
        "valid_from",
        "valid_to",
        "is_current",
        F.lead("valid_from").over(w).alias("_next"),
    )
    per_key = per_row.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("_current"),
        F.count_if(F.col("_next") < F.col("valid_to")).alias("_overlap"),
        F.count_if(F.col("_next").isNotNull() & (F.col("_next") != F.col("valid_to"))).alias("_gap"),
        F.count_if(F.col("is_current") & (F.col("valid_to") != F.lit(history.OPEN_END).cast("timestamp_ntz"))).alias("_bad_end"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_current") == 0, F.lit("no_current")),
            F.when(F.col("_current") > 1, F.lit("many_current")),
            F.when(F.col("_overlap") > 0, F.lit("overlap")),
            F.when(F.col("_gap") > 0, F.lit("gap")),
            F.when(F.col("_bad_end") > 0, F.lit("bad_open_end")),
        )
    )
    return per_key.select("customer_id", F.explode(problems).alias("problem"))


# ---------------------------------------------------------------- marts


def mart_daily_revenue_job(spark, data_dir):
    """Daily orders, revenue and delivered revenue, built in full."""
    return _write(marts.daily_revenue(_orders(spark, data_dir)), "mart_daily_revenue")


def kpi_revenue_realization_job(spark, data_dir):
    """Daily delivered share of revenue, built in full."""
    return _write(marts.revenue_realization(_orders(spark, data_dir)), "kpi_revenue_realization")


def kpi_repeat_purchase_share_job(spark, data_dir):
    """Daily revenue share of customers' second and later orders, built in full."""
    return _write(marts.repeat_purchase_share(_orders_once(spark, data_dir)), "kpi_repeat_purchase_share")


def kpi_repurchase_cycle_job(spark, data_dir):
    """Daily mean days since a repeat order's previous order, built in full."""
    seq = marts.with_previous_order(_orders(spark, data_dir))
    return _write(marts.repurchase_cycle(seq), "kpi_repurchase_cycle")


def mart_inventory_turnover_job(spark, data_dir):
    """Daily products, units and stock value over open inventory versions."""
    snap = history.inventory_snapshot(_inventory(spark, data_dir))
    return _write(marts.inventory_turnover(history.open_versions(snap)), "mart_inventory_turnover")


def payment_method_mix_job(spark, data_dir):
    """Daily orders, revenue and revenue share by payment method."""
    return marts.payment_method_mix(_orders(spark, data_dir))


def repeat_customer_cohorts_job(spark, data_dir):
    """Customers by month of first order and the share ordering in each later month."""
    return marts.customer_cohorts(_orders(spark, data_dir))


def customer_order_sequence_job(spark, data_dir):
    """Every staged order row numbered within its customer's whole history."""
    seq = marts.with_previous_order(_orders(spark, data_dir))
    return seq.select(
        "customer_id", "order_id", "order_timestamp", "loaded_at", "source_file_name",
        "order_amount", F.col("customer_order_seq").cast("int").alias("customer_order_seq"),
    )


def repeat_orders_job(spark, data_dir):
    """Repeat order rows with the previous order time and calendar days since it."""
    seq = marts.with_previous_order(_orders(spark, data_dir))
    return marts.repeat_orders(seq).select(
        "customer_id", "order_id", "order_timestamp",
        F.col("previous_order_timestamp"), "days_since_previous",
    )


def daily_kpi_board_job(spark, data_dir):
    """One wide row per order date with revenue, realization, repeat share and repurchase cycle."""
    stg = _orders_once(spark, data_dir)
    seq = marts.with_previous_order(stg)
    return marts.kpi_board(
        marts.daily_revenue(stg),
        marts.revenue_realization(stg),
        marts.repeat_purchase_share(stg),
        marts.repurchase_cycle(seq),
    )


def approx_total_orders_by_day_job(spark, data_dir):
    """Distinct orders per order date estimated with HyperLogLog++ (1% standard error)."""
    stg = _orders(spark, data_dir)
    return stg.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("report_date")).agg(
        F.approx_count_distinct("order_id", rsd=0.01).cast("double").alias("approx_orders")
    )


def approx_unique_products_by_day_job(spark, data_dir):
    """Distinct open products per UTC update date estimated with HyperLogLog++."""
    snap = history.open_versions(history.inventory_snapshot(_inventory(spark, data_dir)))
    return (
        snap.where(F.col("product_updated_at").isNotNull())
        .groupBy(utc_date("product_updated_at").alias("report_date"))
        .agg(F.approx_count_distinct("product_id", rsd=0.01).cast("double").alias("approx_products"))
    )


def late_arrival_profile_job(spark, data_dir):
    """Staged order rows and amounts by load date and by calendar days late."""
    stg = _orders(spark, data_dir)
    load_date = F.to_date("loaded_at")
    return stg.groupBy(
        load_date.alias("load_date"),
        F.datediff(load_date, F.col("order_date")).alias("days_late"),
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("order_amount").cast("decimal(20,2)").alias("amount"),
    )


def batch_duplicate_keys_job(spark, data_dir):
    """Business keys occurring more than once within one load batch of a dataset."""
    keys = (
        _orders(spark, data_dir).select(F.lit("orders").alias("dataset"), "loaded_at", F.col("order_id").alias("business_key"))
        .unionByName(_customers(spark, data_dir).select(F.lit("customers").alias("dataset"), "loaded_at", F.col("customer_id").alias("business_key")))
        .unionByName(_inventory(spark, data_dir).select(F.lit("inventory").alias("dataset"), "loaded_at", F.col("product_id").alias("business_key")))
    )
    return (
        keys.where(F.col("business_key").isNotNull())
        .groupBy("dataset", "loaded_at", "business_key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def staging_parse_failures_job(spark, data_dir):
    """Raw fields present and not null whose typed staging value is null, traced to file and record."""
    specs = {
        "orders": ("order_id", {"order_time": iso_wall_clock, "amount": money}),
        "customers": ("customer_id", {"created_at": iso_wall_clock}),
        "inventory": ("product_id", {"stock": whole_number, "unit_cost": money, "updated_at": iso_instant}),
    }
    parts = []
    for ds, (key, fields) in specs.items():
        j = record_fields("raw_data", [key, *fields])
        checks = F.array(
            *[
                F.struct(
                    F.lit(name).alias("field"),
                    j.getField(name).alias("raw_value"),
                    (j.getField(name).isNotNull() & cast(j.getField(name)).isNull()).alias("bad"),
                )
                for name, cast in fields.items()
            ]
        )
        parts.append(
            read_raw(spark, data_dir, ds)
            .select(
                F.lit(ds).alias("dataset"), "file_name", "load_ts",
                j.getField(key).alias("record_key"), F.explode(checks).alias("c"),
            )
            .where(F.col("c.bad"))
            .select("dataset", "file_name", "load_ts", "record_key", "c.field", "c.raw_value")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- incremental


def _two_run(spark, data_dir, build, mark_col, align="none"):
    stg = _orders_once(spark, data_dir)
    first = _write(build(stg.where(F.col("loaded_at") < _ts(FIRST_RUN_BEFORE))), "refresh_run1")
    out = incremental.refresh(first, stg, build, "order_timestamp", mark_col, align=align)
    return _write(out, "refresh_run2")


def refresh_daily_revenue_job(spark, data_dir):
    """Daily revenue after a full first run and a 48-hour look-back refresh (cutoff not aligned)."""
    return _two_run(spark, data_dir, marts.daily_revenue, "last_order_processed_at")


def refresh_daily_revenue_day_aligned_job(spark, data_dir):
    """As refresh_daily_revenue with the cutoff floored to midnight, so refreshed dates are whole."""
    return _two_run(spark, data_dir, marts.daily_revenue, "last_order_processed_at", align="day")


def refresh_revenue_realization_job(spark, data_dir):
    """Realization rate after a full first run and a look-back refresh."""
    return _two_run(spark, data_dir, marts.revenue_realization, "last_processed_at")


def _two_runs_per_customer(spark, data_dir, build):
    """A full first run and a look-back refresh of an aggregate that follows customers' histories.

    Between the runs each customer's order days are kept; the second run adds
    those of its loads and reads no other orders from before its cutoff's date.
    """
    stg = _orders_once(spark, data_dir)
    early = F.col("loaded_at") < _ts(FIRST_RUN_BEFORE)
    first = _write(build(stg.where(early)), "refresh_run1")
    days = tables.new_work_dir(spark, "order_days")
    for loads in (early, ~early):
        tables.append_rows(customer_history.order_days(stg.where(loads)), days)
    recent = lambda cutoff: customer_history.recent_orders(stg, spark.read.parquet(days), cutoff)
    out = incremental.refresh(
        first, stg, build, "order_timestamp", "last_processed_at",
        filtered_build=lambda cutoff: build(recent(cutoff), since=cutoff),
    )
    return _write(out, "refresh_run2")


def refresh_repeat_purchase_share_job(spark, data_dir):
    """Repeat share after a full first run and a look-back refresh; positions over all history."""
    return _two_runs_per_customer(spark, data_dir, marts.repeat_purchase_share)


def refresh_repurchase_cycle_job(spark, data_dir):
    """Repurchase cycle after a full first run and a look-back refresh; previous orders over all history."""
    build = lambda rows, since=None: marts.repurchase_cycle(marts.with_previous_order(rows), since)
    return _two_runs_per_customer(spark, data_dir, build)


def _turnover_two_runs(spark, data_dir):
    stg = _inventory(spark, data_dir)
    snap = history.inventory_snapshot(stg)
    first_hist = history.as_of(snap, _ts(FIRST_RUN_BEFORE))
    first = _write(marts.inventory_turnover(history.open_versions(first_hist)), "refresh_run1")
    open_now = history.open_versions(snap)
    out = incremental.refresh(
        first, open_now, marts.inventory_turnover, "product_updated_at", "last_inventory_update"
    )
    return snap, _write(out, "refresh_run2")


def refresh_inventory_turnover_job(spark, data_dir):
    """Inventory turnover after snapshot runs before the boundary, then later runs and a look-back refresh."""
    return _turnover_two_runs(spark, data_dir)[1]


def _each_load_revenue(stg: DataFrame, align: str = "none") -> DataFrame:
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at", align=align)
    return incremental.replay_refreshes(
        stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs
    )


def refresh_each_load_daily_revenue_job(spark, data_dir):
    """Daily revenue after a look-back refresh following every load in turn (one set-based job)."""
    return _write(_each_load_revenue(_orders_once(spark, data_dir)), "refresh_each_load")


def lookback_missed_orders_job(spark, data_dir):
    """Order rows below the cutoff of the per-load refresh that first sees them."""
    stg = _orders_once(spark, data_dir)
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at")
    r = runs.select(F.col("run_at").alias("loaded_at"), "cutoff")
    return stg.join(r, "loaded_at").where(
        F.col("order_timestamp").isNotNull() & (F.col("order_timestamp") < F.col("cutoff"))
    ).select("order_id", "customer_id", "order_timestamp", "order_amount", "loaded_at", "cutoff")


def lookback_window_rows_job(spark, data_dir):
    """Staged order rows a look-back refresh re-reads after a first build before the boundary."""
    stg = _orders_once(spark, data_dir)
    mark = greatest_time(stg.where(F.col("loaded_at") < _ts(FIRST_RUN_BEFORE)), "order_timestamp")
    if mark is None:
        return stg.where(F.lit(False)).select(LOOKBACK_COLUMNS)
    cutoff = incremental.cutoff_from_mark(mark)
    return stg.where(F.col("order_timestamp") >= cutoff).select(LOOKBACK_COLUMNS)


LOOKBACK_COLUMNS = [
    "order_id", "customer_id", "order_timestamp", "order_amount", "order_status", "loaded_at", "source_file_name",
]


def _drift(full: DataFrame, refreshed: DataFrame, measures: list[str]) -> DataFrame:
    f = full.where(F.col("report_date").isNotNull()).select(
        "report_date", *[F.col(m).alias(f"full_{m}") for m in measures], F.lit(True).alias("_f")
    )
    r = refreshed.where(F.col("report_date").isNotNull()).select(
        "report_date", *[F.col(m).alias(f"refreshed_{m}") for m in measures], F.lit(True).alias("_r")
    )
    j = f.join(r, "report_date", "full_outer")
    differs = F.col("_f").isNull() | F.col("_r").isNull()
    for m in measures:
        differs = differs | ~F.col(f"full_{m}").eqNullSafe(F.col(f"refreshed_{m}"))
    cols = ["report_date"]
    for m in measures:
        cols += [f"full_{m}", f"refreshed_{m}"]
    return j.where(differs).select(*cols)


def revenue_refresh_drift_job(spark, data_dir):
    """Dates where per-load refreshed daily revenue disagrees with a full rebuild."""
    stg = _orders_once(spark, data_dir)
    return _drift(
        marts.daily_revenue(stg), _each_load_revenue(stg),
        ["total_orders", "daily_revenue", "delivered_revenue"],
    )


def inventory_refresh_drift_job(spark, data_dir):
    """Dates where the refreshed inventory turnover disagrees with a full rebuild."""
    snap, refreshed = _turnover_two_runs(spark, data_dir)
    full = marts.inventory_turnover(history.open_versions(snap))
    return _drift(full, refreshed, ["total_unique_products", "total_items_in_stock", "total_inventory_value"])


def high_water_marks_job(spark, data_dir):
    """Each daily aggregate's stored mark and the cutoff its next refresh would use."""
    stg = _orders_once(spark, data_dir)
    snap = history.inventory_snapshot(_inventory(spark, data_dir))
    seq = marts.with_previous_order(stg)
    sources = [
        ("mart_daily_revenue", marts.daily_revenue(stg), F.col("last_order_processed_at")),
        ("mart_inventory_turnover", marts.inventory_turnover(history.open_versions(snap)), utc_wall_clock("last_inventory_update")),
        ("kpi_revenue_realization", marts.revenue_realization(stg), F.col("last_processed_at")),
        ("kpi_repeat_purchase_share", marts.repeat_purchase_share(stg), F.col("last_processed_at")),
        ("kpi_repurchase_cycle", marts.repurchase_cycle(seq), F.col("last_processed_at")),
    ]
    parts = [df.agg(F.max(col).alias("mark")).select(F.lit(name).alias("table_name"), "mark") for name, df, col in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "mark", incremental.cutoff_from_mark(F.col("mark")).alias("cutoff"))


# ---------------------------------------------------------------- quality and builds


def _tested_models(spark, data_dir, kind=None):
    """The declared tests (of one kind) and the models that they test."""
    rules = read_quality_rules(spark, data_dir)
    if kind:
        rules = rules.where(F.col("rule_kind") == kind)
    # Declared tests: tens of rows.
    names = {r["model_name"] for r in rules.select("model_name").distinct().collect()}
    return warehouse.update(raw_tables(spark, data_dir), tables.new_work_dir(spark, "tested"), names), rules


def check_not_null_job(spark, data_dir):
    """Null-row counts of every declared not-null test."""
    return quality.not_null_failures(*_tested_models(spark, data_dir, "not_null"))


def check_unique_job(spark, data_dir):
    """Values occurring more than once for every declared uniqueness test."""
    return quality.value_failures(*_tested_models(spark, data_dir, "unique"), "unique")


def check_accepted_values_job(spark, data_dir):
    """Values outside the allowed list for every declared accepted-values test."""
    return quality.value_failures(*_tested_models(spark, data_dir, "accepted_values"), "accepted_values")


def quality_report_job(spark, data_dir):
    """All declared column tests with failure counts and pass/fail status."""
    return quality.quality_report(*_tested_models(spark, data_dir))


def warehouse_full_build_job(spark, data_dir):
    """Build every model in full, run all column tests; one row per model with size and failed tests."""
    models = warehouse.update(raw_tables(spark, data_dir), tables.new_work_dir(spark, "warehouse"))
    return warehouse.with_failed_rules(warehouse.row_counts(models), models, read_quality_rules(spark, data_dir))


def warehouse_resume_job(spark, data_dir):
    """Build from the loads before the boundary, run again on what is stored with all loads, and report the changes."""
    raw, root = raw_tables(spark, data_dir), tables.new_work_dir(spark, "warehouse")
    first = warehouse.update({name: rows.where(F.col("load_ts") < _ts(FIRST_RUN_BEFORE)) for name, rows in raw.items()}, root)
    second = warehouse.update(raw, root)
    return warehouse.with_failed_rules(warehouse.change_report(first, second), second, read_quality_rules(spark, data_dir))


def gated_build_status_job(spark, data_dir):
    """Build with tests as gates: a model with a failing test stops everything downstream of it."""
    return gated_build(spark, raw_tables(spark, data_dir), read_quality_rules(spark, data_dir),
                       tables.new_work_dir(spark, "gated"))


def warehouse_incremental_build_job(spark, data_dir):
    """Run the warehouse load after load: append vault rows, continue the snapshot, refresh the aggregates."""
    return incremental_build(raw_tables(spark, data_dir), tables.new_work_dir(spark, "incremental"))


def vault_load_batches_job(spark, data_dir):
    """Load the raw vault batch by batch in load order (resumable); final size of each vault table."""
    return load_vault_in_batches(spark, raw_tables(spark, data_dir), tables.new_work_dir(spark, "vault"))


# ---------------------------------------------------------------- landing


def land_all_files_job(spark, data_dir):
    """Every readable .json landing file as raw rows, one per JSON element, loaded in one run."""
    return land_new_files(read_landing_files(spark, data_dir), tables.new_work_dir(spark, "landing"), LANDING_RUN_AT)


def land_load_report_job(spark, data_dir):
    """Per landing file: loaded, rejected or ignored, rows given and arrivals."""
    return landing.load_report(read_landing_files(spark, data_dir))


def quarantine_rejected_files_job(spark, data_dir):
    """The .json landing files that cannot be parsed, stored whole for inspection."""
    return _append(landing.rejected_files(read_landing_files(spark, data_dir)), "rejected_files")


def land_day_folder_job(spark, data_dir):
    """The orders files of the 2026-04-15 folder only, as the per-day landing task loads them."""
    files = landing.day_folder_files(read_landing_files(spark, data_dir), "orders", 2026, 4, 15)
    return landing.land_files(files, load_ts=_ts(LANDING_RUN_AT)).select("file_name", "raw_data", "load_ts")


def land_new_files_job(spark, data_dir):
    """A restarted landing: the second run loads only paths the first run has not processed."""
    files = read_landing_files(spark, data_dir)
    root = tables.new_work_dir(spark, "landing")
    land_new_files(files.where(F.col("arrived_at") < _ts(FIRST_RUN_BEFORE)), root, FIRST_RUN_BEFORE)
    return land_new_files(files, root, LANDING_RUN_AT)


def write_json_batches_job(spark, data_dir):
    """Write landed order records as JSON-array files per load date; files and records per date."""
    root = tables.new_work_dir(spark, "json_batches")
    written = write_json_batches(read_raw(spark, data_dir, "orders"), root, "orders")
    return written.groupBy("load_day").agg(
        F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).alias("files")
    )


# ---------------------------------------------------------------- streaming


def stream_land_files_job(spark, data_dir):
    """Land files continuously as they arrive; each path once, surviving restarts."""
    return stream_land_files(spark, data_dir, tables.new_work_dir(spark, "stream_landing"))


def stream_vault_load_job(spark, data_dir):
    """Load the raw vault from customer and order streams; final size of each vault table."""
    return stream_vault_load(spark, data_dir, tables.new_work_dir(spark, "stream_vault"))


def stream_inventory_snapshot_job(spark, data_dir):
    """Keep the inventory type 2 history from the inventory stream, one run per load."""
    return stream_inventory_snapshot(spark, data_dir, tables.new_work_dir(spark, "stream_snapshot"))


def stream_daily_revenue_job(spark, data_dir):
    """Daily revenue maintained from the order stream, refreshed per load (midnight-aligned look-back)."""
    return stream_daily_revenue(spark, data_dir, tables.new_work_dir(spark, "stream_revenue"))
