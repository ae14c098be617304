"""The whole warehouse: staging, vault, history, marts and column tests.

``update`` brings the models stored under a folder up to date with the landed
rows.  It starts from nothing but what is stored there, so the first run builds
everything and later runs add to it: staging takes new files, the vault appends
new keys and versions, the snapshot continues, the aggregates are refreshed with
the look-back, and the customer dimension is rebuilt.  A run writes what changes:
closed versions of the snapshot and dates that it did not refresh stay where they
are.  Each model's write is one commit, so a stopped run leaves it as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultmart.functions.casting import wall_clock
from vaultmart.operators import customer_history, history, incremental, marts, quality, staging, vault
from vaultmart.sources import tables

#: Models in build order, with the models each reads (staging reads the landing tables).
DEPENDENCIES = {
    "stg_customers": [],
    "stg_orders": [],
    "stg_inventory": [],
    "hub_customer": ["stg_customers"],
    "hub_order": ["stg_orders"],
    "link_order_customer": ["stg_orders"],
    "sat_customer_details": ["stg_customers"],
    "sat_order_details": ["stg_orders"],
    "inventory_snapshot": ["stg_inventory"],
    "dim_customer": ["hub_customer", "sat_customer_details"],
    "mart_daily_revenue": ["stg_orders"],
    "mart_inventory_turnover": ["inventory_snapshot"],
    "kpi_revenue_realization": ["stg_orders"],
    "kpi_repeat_purchase_share": ["stg_orders"],
    "kpi_repurchase_cycle": ["stg_orders"],
}
MODEL_ORDER = list(DEPENDENCIES)
VAULT_LOADERS = {
    "hub_customer": vault.hub_customer,
    "hub_order": vault.hub_order,
    "link_order_customer": vault.link_order_customer,
    "sat_customer_details": vault.sat_customer_details,
    "sat_order_details": vault.sat_order_details,
}
#: Daily tables that are refreshed with a look-back.
AGGREGATES = [name for name in DEPENDENCIES if name.startswith(("mart_", "kpi_"))]
#: What the refreshes of PER_CUSTOMER read of all earlier orders; stored beside the models.
ORDER_DAYS = "customer_order_days"
PER_CUSTOMER = {"kpi_repeat_purchase_share", "kpi_repurchase_cycle"}
#: Tables whose rows never change.
ADDED_TO = {*VAULT_LOADERS, ORDER_DAYS}
#: Columns that tell a model's rows apart (staging keeps repeated rows).
MODEL_KEYS = {
    "hub_customer": ["hash_customer_id"],
    "hub_order": ["hash_order_id"],
    "link_order_customer": ["hash_order_customer_id"],
    "sat_customer_details": ["hash_customer_id", "loaded_at"],
    "sat_order_details": ["hash_order_id", "loaded_at"],
    "inventory_snapshot": ["scd_id"],
    "dim_customer": ["customer_sk"],
    "mart_daily_revenue": ["report_date"],
    "mart_inventory_turnover": ["report_date"],
    "kpi_revenue_realization": ["report_date"],
    "kpi_repeat_purchase_share": ["report_date"],
    "kpi_repurchase_cycle": ["report_date"],
}


def model_builders():
    """Model name -> function of the dict of already built models and the model's stored rows, if any.

    With stored rows the result is what changes: rows to append to the vault,
    refreshed dates, and the snapshot's versions that were open or are new.
    """

    def refresh(stored, rows, build, event_col, mark_col, filtered_build=None):
        changes = lambda _, delta: delta
        return incremental.refresh(stored, rows, build, event_col, mark_col, filtered_build=filtered_build, merge=changes)

    def snapshot(m, stored=None):
        stg = m["stg_inventory"]
        return history.inventory_snapshot(stg) if stored is None else history.continue_snapshot(stored, stg)

    def turnover(m, stored=None):
        rows = history.open_versions(m["inventory_snapshot"])
        return refresh(stored, rows, marts.inventory_turnover, "product_updated_at", "last_inventory_update")

    def revenue(m, stored=None):
        return refresh(stored, m["stg_orders"], marts.daily_revenue, "order_timestamp", "last_order_processed_at")

    def realization(m, stored=None):
        return refresh(stored, m["stg_orders"], marts.revenue_realization, "order_timestamp", "last_processed_at")

    def recent(m, cutoff):
        return customer_history.recent_orders(m["stg_orders"], m[ORDER_DAYS], cutoff)

    def repeat_share(m, stored=None):
        stg = m["stg_orders"]
        return refresh(
            stored, stg, marts.repeat_purchase_share, "order_timestamp", "last_processed_at",
            filtered_build=lambda cutoff: marts.repeat_purchase_share(recent(m, cutoff), since=cutoff),
        )

    def cycle(m, stored=None):
        build = lambda rows, since=None: marts.repurchase_cycle(marts.with_previous_order(rows), since)
        return refresh(
            stored, m["stg_orders"], build, "order_timestamp", "last_processed_at",
            filtered_build=lambda cutoff: build(recent(m, cutoff), cutoff),
        )

    def loader(name):
        return lambda m, stored=None: VAULT_LOADERS[name](m[DEPENDENCIES[name][0]], stored)

    return {name: loader(name) for name in VAULT_LOADERS} | {
        "inventory_snapshot": snapshot,
        "dim_customer": lambda m, stored=None: history.dim_customer(m["hub_customer"], m["sat_customer_details"]),
        "mart_daily_revenue": revenue,
        "mart_inventory_turnover": turnover,
        "kpi_revenue_realization": realization,
        "kpi_repeat_purchase_share": repeat_share,
        "kpi_repurchase_cycle": cycle,
    }


def staged(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three staging models over the landing tables."""
    return {
        "stg_customers": staging.stg_customers(raw["customers"]),
        "stg_orders": staging.stg_orders(raw["orders"]),
        "stg_inventory": staging.stg_inventory(raw["inventory"]),
    }


def with_inputs(names: Iterable[str]) -> set[str]:
    """The named models and all that they are built from."""
    found = set(names)
    for name in reversed(MODEL_ORDER):
        if name in found:
            found.update(DEPENDENCIES[name])
    return found


def levels(names: Iterable[str]) -> list[list[str]]:
    """Models grouped so that each group depends only on earlier groups."""
    left, out = [m for m in MODEL_ORDER if m in set(names)], []
    while left:
        level = [m for m in left if not any(d in left for d in DEPENDENCIES[m])]
        out.append(level)
        left = [m for m in left if m not in level]
    return out


def staged_with_files(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staging models as they are stored: each row with the file that it comes from."""
    return staged(raw) | {"stg_inventory": staging.stg_inventory(raw["inventory"], F.col("file_name").alias("source_file_name"))}


def staging_model(name: str) -> str:
    """The staging model that a model is built from, directly or not."""
    if name == ORDER_DAYS:
        return "stg_orders"
    return name if not DEPENDENCIES[name] else staging_model(DEPENDENCIES[name][0])


def _stage(rows: DataFrame, store: tables.LoadedTable) -> None:
    """Adds the rows of files that are not staged yet, whatever their load time.

    All files of loads after the last staged one are new.  Of earlier loads only
    the files' names are compared, and rows only if one of them has a new file.
    """
    staged, last = store.read(), max((commit.last for commit in store.commits()), default="")
    if last:
        later = F.coalesce(F.col("loaded_at") > wall_clock(dt.datetime.strptime(last, tables.LOAD_TEXT)), F.lit(False))
        names = [F.col("source_file_name").alias("_file"), F.col("loaded_at").alias("_load")]
        same = lambda a, b: a[0].eqNullSafe(b[0]) & a[1].eqNullSafe(b[1])
        known = staged.select("source_file_name", "loaded_at").distinct()
        files = rows.where(~later).select(*names).distinct()
        late = files.join(known, same((files["_file"], files["_load"]), (known["source_file_name"], known["loaded_at"])), "left_anti")
        found = late.agg(F.count(F.lit(1)).alias("files"), F.min("_load").alias("first"), F.max("_load").alias("last")).first()
        new = rows.where(later)
        if found["files"]:
            earlier = rows.where(~later)
            if found["first"] is not None:
                within = F.col("loaded_at").between(wall_clock(found["first"]), wall_clock(found["last"]))
                earlier = earlier.where(within | F.col("loaded_at").isNull())
            new = new.unionByName(
                earlier.join(late, same((earlier["source_file_name"], earlier["loaded_at"]), (late["_file"], late["_load"])), "left_semi")
            )
        rows = new
    _store_staged(rows, store)


def _store_staged(rows: DataFrame, store: tables.LoadedTable, source: int = 0) -> None:
    """Adds staged rows as a commit for their loads; without rows only if the table is new."""
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if last is not None or not store.commits():
        store.write(rows, source, tables.load_text(first), tables.load_text(last))


def _stored(name: str, store: tables.LoadedTable, schema: StructType, before: str | None = None) -> DataFrame | None:
    """A model as it is stored, or as it was before a load; of the snapshot then only the open versions."""
    if name == "inventory_snapshot":
        return store.read_history(schema, before, only_open=before is not None)
    if name in AGGREGATES:
        return store.read_newest("report_date", before)
    return store.read_version(before) if name == "dim_customer" else store.read(before)


def _update_model(name: str, build, models: dict[str, DataFrame], staged: tables.LoadedTable, store: tables.LoadedTable, whole: bool = False) -> None:
    """Brings a model up to date with the staged loads that it has not seen, if there are any.

    It goes back to what it held before the first of these loads and applies all
    loads from there on: rows that arrive later for a load that it has seen
    before count as if they had come with the others.  Only what changes is
    written, unless the model is to be built ``whole``.
    """
    held, available = store.commits(), staged.commits()
    seen = held[-1].source if held else 0
    new = [c for c in available if c.number > seen]
    if held and not new:
        return
    first, last = min(c.first for c in new), max(c.last for c in available)
    base = store.continued(before=first)
    if name in ADDED_TO:
        stored = store.read(before=first) if held else None
        if stored is not None:
            source = staging_model(name)
            start = wall_clock(dt.datetime.strptime(first, tables.LOAD_TEXT))
            models = {source: models[source].where(F.col("loaded_at") >= start)}
        store.write(build(models, stored), available[-1].number, first, last)
    elif whole or not base:
        _write_changes(name, build(models), store, available[-1].number, "", last)
    else:
        made = build(models, _stored(name, store, build(models).schema, before=first))
        _write_changes(name, made, store, available[-1].number, tables.after(base[0].last), last)


def _write_changes(name: str, rows: DataFrame, store: tables.LoadedTable, source: int, first: str, last: str) -> None:
    if name == "inventory_snapshot":
        store.write(rows.withColumn("is_open", F.col("valid_to").isNull().cast("int")), source, first, last, partition_by=["is_open"])
    else:
        store.write(rows, source, first, last)


def load_vault_batch(rows: DataFrame, model: str, root: str, batch: int) -> None:
    """Adds a numbered batch of staged rows (of ``model``) and brings the vault tables built from it up to date.

    All of the batch is in the tables afterwards.  If more of a load comes with
    a later batch, what it adds to that load is put right then.  A batch that is
    repeated is not added again.
    """
    spark = rows.sparkSession
    store = tables.LoadedTable(spark, f"{root}/{model}", adds=True)
    if all(commit.source != batch for commit in store.commits()):
        _store_staged(rows, store, batch)
    names = [name for name in VAULT_LOADERS if staging_model(name) == model]
    models, builders = {model: store.read()}, model_builders()
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        made = lambda name: _update_model(name, builders[name], models, store, tables.LoadedTable(spark, f"{root}/{name}"))
        list(pool.map(made, names))


def vault_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the five vault tables under ``root``."""
    found = {name: tables.LoadedTable(spark, f"{root}/{name}").read() for name in VAULT_LOADERS}
    return row_counts({name: spark.range(0) if rows is None else rows for name, rows in found.items()}, "table_name")


def update(
    raw: dict[str, DataFrame], root: str, only: Iterable[str] | None = None, whole_aggregates: bool = False
) -> dict[str, DataFrame]:
    """Bring the models under ``root`` up to date with the landed rows; returns readers of them.

    Each model goes on from what is stored, also after a stopped run.  Files that
    arrive for a load time that was applied before are taken up too: models then
    go back to before that load.  A run without new files leaves all as it is.
    Aggregates are refreshed with the look-back, or built from all rows with
    ``whole_aggregates``.  Models that do not depend on each other are written
    concurrently.  With ``only``, those models and their inputs are built.
    """
    models: dict[str, DataFrame] = {}
    lazy, landed, builders = staged(raw), staged_with_files(raw), model_builders()
    spark = next(iter(raw.values())).sparkSession
    stores = {name: tables.LoadedTable(spark, f"{root}/{name}", adds=name in lazy) for name in MODEL_ORDER}

    def write(name: str) -> DataFrame:
        store = stores[name]
        if name in lazy:
            _stage(landed[name], store)
            return store.read().select(*lazy[name].columns)
        _update_model(name, builders[name], models, stores[staging_model(name)], store, whole_aggregates and name in AGGREGATES)
        return _stored(name, store, builders[name](models).schema if name == "inventory_snapshot" else None)

    def order_days() -> DataFrame:
        store = tables.LoadedTable(spark, f"{root}/{ORDER_DAYS}")
        _update_model(ORDER_DAYS, lambda m, _: customer_history.order_days(m["stg_orders"]), models, stores["stg_orders"], store)
        return store.read()

    for level in levels(with_inputs(only if only is not None else MODEL_ORDER)):
        # Only refreshes need it; a first build reads all orders anyway.
        if not whole_aggregates and any(stores[name].commits() for name in PER_CUSTOMER.intersection(level)):
            models[ORDER_DAYS] = order_days()
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            models.update(zip(level, pool.map(write, level)))
    models.pop(ORDER_DAYS, None)
    return models


def row_counts(models: dict[str, DataFrame], column: str = "model_name") -> DataFrame:
    """A row per table with its ``row_count``."""
    out = None
    for name, df in models.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(column), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def with_failed_rules(per_model: DataFrame, models: dict[str, DataFrame], rules: DataFrame, column: str = "model_name") -> DataFrame:
    """``per_model`` with the number of declared column tests that each model fails."""
    report = quality.quality_report(models, rules).where(F.col("status") == "fail")
    failed = report.groupBy(F.col("model_name").alias(column)).agg(F.count(F.lit(1)).alias("failed_rules"))
    return per_model.join(failed, column, "left").withColumn("failed_rules", F.coalesce("failed_rules", F.lit(0)).cast("bigint"))


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row with the number of rows whose key remains but that differ in another column (null equals null).

    The other columns are compared by a hash of 128 bits, so that wide rows need not be moved.
    """
    others = [c for c in before.columns if c not in key]
    # Nulls leave a hash as it is, so it also takes in which columns are null.
    values = [*map(F.col, others), *[F.col(c).isNull() for c in others]]
    digest = F.struct(F.xxhash64(*values).alias("low"), F.xxhash64(F.lit("row"), *values).alias("high"))
    old = before.select(*[F.col(k).alias(f"_{k}") for k in key], digest.alias("_old"))
    new = after.select(*key, digest.alias("_new"))
    same = [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in key]
    return old.join(new, same).where(~F.col("_old").eqNullSafe(F.col("_new"))).agg(F.count(F.lit(1)).alias("changed_rows"))


def change_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """A row per model: ``first_rows``, ``added_rows`` and ``changed_rows`` from one run to the next."""
    out = None
    for name, new in after.items():
        first = before[name].agg(F.count(F.lit(1)).alias("first_rows"))
        then = new.agg(F.count(F.lit(1)).alias("_rows"))
        key = MODEL_KEYS.get(name)
        changed = changed_rows(before[name], new, key) if key else first.select(F.lit(0).cast("bigint").alias("changed_rows"))
        # Each side is one row.
        one = first.join(then, F.lit(True)).join(changed, F.lit(True)).select(
            F.lit(name).alias("model_name"), "first_rows", (F.col("_rows") - F.col("first_rows")).alias("added_rows"), "changed_rows"
        )
        out = one if out is None else out.unionByName(one)
    return out
