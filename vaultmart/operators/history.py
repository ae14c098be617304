"""Type 2 history: the inventory snapshot and the customer dimension.

The snapshot follows the check strategy over stock and unit cost: a run at
load time ``r`` compares, per product, the latest staged row loaded at or
before ``r`` with the product's open version, closes it at ``r`` when stock
or cost changed (null equals null) and opens a new one.  A product's source
row only changes at runs where the product has rows of its own, so the whole
run sequence is computed at once: one row per product and load, then a
change test against the previous load of the same product.  That is a window
over at most one row per product and load, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.casting import wall_clock
from vaultmart.functions import hex_key
from vaultmart.operators.staging import project_rename

SNAPSHOT_COLUMNS = [
    "hash_product_id", "product_id", "product_name", "stock_quantity", "unit_cost",
    "product_updated_at", "loaded_at", "scd_id", "recorded_at", "valid_from", "valid_to",
]
DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "customer_name", "email", "customer_created_at",
    "valid_from", "valid_to", "is_current",
]
# End of the validity interval of a current dimension row.
OPEN_END = "9999-12-31 23:59:59"
# Text form of run times hashed into snapshot version ids.
SCD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Text form of timestamps hashed into dimension surrogate keys.
SK_TIME_FORMAT = SCD_TIME_FORMAT


def snapshot_source(stg_inventory: DataFrame) -> DataFrame:
    """Snapshot input: one row per product and load time, the latest staged row of that load.

    Of rows sharing a product and load time the greatest product_updated_at,
    then stock, cost and name wins (nulls lowest).  Rows without a product_id
    are left out.
    """
    renamed = project_rename(
        stg_inventory.where(F.col("product_id").isNotNull()),
        {
            "product_id": "product_id",
            "loaded_at": "loaded_at",
            "updated_at": "product_updated_at",
            "stock": "stock_quantity",
            "unit_cost": "unit_cost",
            "product_name": "product_name",
            "hash_product_id": "hash_product_id",
        },
    )
    # Struct order decides the winner: update time, then stock, cost and name (nulls lowest).
    staged = renamed.select(
        "product_id",
        "loaded_at",
        F.struct("product_updated_at", "stock_quantity", "unit_cost", "product_name", "hash_product_id").alias("r"),
    )
    return staged.groupBy("product_id", "loaded_at").agg(F.max("r").alias("r")).select(
        "product_id", "loaded_at", "r.*"
    )


def _changed(prev_stock: Column, prev_cost: Column) -> Column:
    return ~(
        F.col("stock_quantity").eqNullSafe(prev_stock) & F.col("unit_cost").eqNullSafe(prev_cost)
    )


def _finish(versions: DataFrame) -> DataFrame:
    return versions.select(
        "hash_product_id",
        "product_id",
        "product_name",
        "stock_quantity",
        "unit_cost",
        "product_updated_at",
        "loaded_at",
        hex_key("product_id", F.date_format("valid_from", SCD_TIME_FORMAT)).alias("scd_id"),
        F.col("valid_from").alias("recorded_at"),
        "valid_from",
        "valid_to",
    )


def inventory_snapshot(stg_inventory: DataFrame, until: Column | None = None) -> DataFrame:
    """Full snapshot history after every run (every distinct load time), optionally only runs before ``until``."""
    src = snapshot_source(stg_inventory)
    if until is not None:
        src = src.where(F.col("loaded_at") < until)
    w = Window.partitionBy("product_id").orderBy("loaded_at")
    kept = src.select(
        "*",
        F.lag("stock_quantity").over(w).alias("_ps"),
        F.lag("unit_cost").over(w).alias("_pc"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") == 1) | _changed(F.col("_ps"), F.col("_pc")))
    versions = kept.select(
        "*",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )
    return _finish(versions)


def continue_snapshot(history: DataFrame, stg_inventory: DataFrame) -> DataFrame:
    """Apply the runs of loads newer than the history's last run; returns the new full history.

    Loads at or before the newest stored run were applied already, so a
    replayed load changes nothing.  Each product's open version is the
    starting point of its change test; the first new version of a product
    closes it.
    """
    last_run = history.agg(F.max("recorded_at")).first()[0]
    src = snapshot_source(stg_inventory)
    if last_run is not None:
        src = src.where(F.col("loaded_at") > wall_clock(last_run))
    open_rows = history.where(F.col("valid_to").isNull())
    anchors = open_rows.select(
        "product_id",
        F.col("valid_from").alias("loaded_at"),
        "product_updated_at",
        "stock_quantity",
        "unit_cost",
        "product_name",
        "hash_product_id",
        F.lit(True).alias("_stored"),
    )
    both = src.withColumn("_stored", F.lit(False)).unionByName(anchors)
    w = Window.partitionBy("product_id").orderBy("loaded_at")
    marked = both.select(
        "*",
        F.lag("stock_quantity").over(w).alias("_ps"),
        F.lag("unit_cost").over(w).alias("_pc"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_stored") | (F.col("_n") == 1) | _changed(F.col("_ps"), F.col("_pc")))
    chained = marked.select("*", F.lead("loaded_at").over(w).alias("_next"))
    new_versions = chained.where(~F.col("_stored")).select(
        "*", F.col("loaded_at").alias("valid_from"), F.col("_next").alias("valid_to")
    )
    closes = chained.where(F.col("_stored") & F.col("_next").isNotNull()).select(
        "product_id", F.col("loaded_at").alias("_vf"), F.col("_next").alias("_close_at")
    )
    kept = history.join(
        closes,
        (history["product_id"] == closes["product_id"])
        & (history["valid_from"] == closes["_vf"])
        & history["valid_to"].isNull(),
        "left",
    ).select(
        *[history[c] for c in SNAPSHOT_COLUMNS if c != "valid_to"],
        F.coalesce(history["valid_to"], closes["_close_at"]).alias("valid_to"),
    )
    return kept.select(*SNAPSHOT_COLUMNS).unionByName(_finish(new_versions))


def open_versions(history: DataFrame) -> DataFrame:
    """Versions that are still open (valid_to is null)."""
    return history.where(F.col("valid_to").isNull())


def as_of(history: DataFrame, run_ts: Column) -> DataFrame:
    """The history as it stood after the last run before ``run_ts``."""
    return history.where(F.col("valid_from") < run_ts).withColumn(
        "valid_to", F.when(F.col("valid_to") < run_ts, F.col("valid_to"))
    )


def snapshot_run_report(history: DataFrame, run_times: DataFrame) -> DataFrame:
    """Per run: products new at it, versions it closed, and versions open after it.

    ``run_times`` holds one ``run_ts`` per run (runs that changed nothing
    included).  Open versions after a run are the running count of opened
    minus closed versions, so no interval join is needed.
    """
    first = Window.partitionBy("product_id").orderBy("valid_from")
    opened = (
        history.select("valid_from", F.row_number().over(first).alias("_n"))
        .groupBy(F.col("valid_from").alias("run_ts"))
        .agg(
            F.count(F.lit(1)).alias("_opened"),
            F.count(F.when(F.col("_n") == 1, 1)).alias("new_products"),
        )
    )
    closed = (
        history.where(F.col("valid_to").isNotNull())
        .groupBy(F.col("valid_to").alias("run_ts"))
        .agg(F.count(F.lit(1)).alias("changed_products"))
    )
    per_run = (
        run_times.select("run_ts")
        .distinct()
        .join(opened, "run_ts", "left")
        .join(closed, "run_ts", "left")
        .fillna(0, ["_opened", "new_products", "changed_products"])
    )
    # Runs are one row per load time, a small table; the running sum is over runs, not rows.
    running = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.select(
        "run_ts",
        F.col("new_products").cast("bigint"),
        F.col("changed_products").cast("bigint"),
        F.sum(F.col("_opened") - F.col("changed_products")).over(running).cast("bigint").alias("open_versions"),
    )


def dim_customer(hub: DataFrame, sat: DataFrame) -> DataFrame:
    """Type 2 customer dimension: one row per satellite version, validity by load time.

    valid_to is the next version's valid_from, or the open end; is_current is
    taken from the missing next version before the open end is filled in.
    """
    joined = hub.select("hash_customer_id", "customer_id").join(
        sat.select("hash_customer_id", "customer_name", "email", "customer_created_at", F.col("loaded_at").alias("valid_from")),
        "hash_customer_id",
        "inner",
    )
    w = Window.partitionBy("hash_customer_id").orderBy("valid_from")
    nxt = joined.select("*", F.lead("valid_from").over(w).alias("_next"))
    return nxt.select(
        hex_key("customer_id", F.date_format("valid_from", SK_TIME_FORMAT)).alias("customer_sk"),
        "customer_id",
        "customer_name",
        "email",
        "customer_created_at",
        "valid_from",
        F.coalesce(F.col("_next"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def customer_email_changes(sat_customer_details: DataFrame) -> DataFrame:
    """Per customer load: new customers, and versions whose email changed, reverted or stayed.

    A version's email is compared null-safely with the key's previous
    version; a changed email is a reversion when some earlier version of the
    key had it.  Versions that keep the email changed the name only.  The
    window runs over one row per key and load (satellite versions), and the
    set of earlier emails is bounded by the key's number of versions.
    """
    w = Window.partitionBy("hash_customer_id").orderBy("loaded_at")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    versions = sat_customer_details.select(
        "loaded_at",
        "email",
        F.row_number().over(w).alias("_n"),
        F.lag("email").over(w).alias("_prev"),
        F.collect_set("email").over(earlier).alias("_seen"),
    )
    later = F.col("_n") > 1
    changed = later & ~F.col("email").eqNullSafe(F.col("_prev"))
    reverted = changed & F.col("email").isNotNull() & F.array_contains(F.col("_seen"), F.col("email"))
    return versions.groupBy("loaded_at").agg(
        F.count_if(F.col("_n") == 1).alias("new_customers"),
        F.count_if(changed).alias("email_changed"),
        F.count_if(reverted).alias("email_reverted"),
        F.count_if(later & ~changed).alias("email_kept"),
    )


def stock_movements(history: DataFrame) -> DataFrame:
    """Per snapshot run: products restocked or sold down, units added and removed, cost changes.

    Each version after a product's first is compared with the version it
    replaced; a null stock or cost on either side counts as no movement of
    that measure.  The window runs over a product's versions only.
    """
    w = Window.partitionBy("product_id").orderBy("valid_from")
    moves = history.select(
        F.col("valid_from").alias("run_ts"),
        (F.col("stock_quantity") - F.lag("stock_quantity").over(w)).alias("_d"),
        F.lag("unit_cost").over(w).alias("_pc"),
        F.col("unit_cost"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    return moves.groupBy("run_ts").agg(
        F.count_if(F.col("_d") > 0).alias("restocked"),
        F.count_if(F.col("_d") < 0).alias("sold_down"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("units_added"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("units_removed"),
        F.count_if(F.col("unit_cost") != F.col("_pc")).alias("cost_changes"),
    )


def daily_closing_stock(history: DataFrame, run_times: DataFrame) -> DataFrame:
    """Products, units and stock value in force at the end of every day from the first run to the last.

    A version adds its stock on the day it begins and takes it off on the day
    it ends, so each day's figures are running sums over one row per day.
    """
    value = F.col("stock_quantity") * F.col("unit_cost")

    def changes(rows: DataFrame, day: str, sign: int) -> DataFrame:
        amounts = {"products": F.lit(1), "units": F.col("stock_quantity"), "value": value}
        return rows.select(
            F.to_date(day).alias("stock_date"),
            *[(F.coalesce(c, F.lit(0)) * sign).alias(name) for name, c in amounts.items()],
            *[(c.isNotNull().cast("int") * sign).alias(f"{name}_known") for name, c in amounts.items() if name != "products"],
        )

    moves = changes(history, "valid_from", 1).unionByName(changes(history.where(F.col("valid_to").isNotNull()), "valid_to", -1))
    sums = ["products", "units", "value", "units_known", "value_known"]
    per_day = moves.groupBy("stock_date").agg(*[F.sum(c).alias(c) for c in sums])
    span = run_times.agg(F.to_date(F.min("run_ts")).alias("a"), F.to_date(F.max("run_ts")).alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("stock_date"))
    # One row per calendar day.
    so_far = Window.orderBy("stock_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(per_day, "stock_date", "left").select(
        "stock_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums]
    )
    return totals.select(
        "stock_date",
        F.col("products").cast("bigint").alias("products"),
        F.when(F.col("units_known") > 0, F.col("units")).cast("bigint").alias("units"),
        F.when(F.col("value_known") > 0, F.col("value")).cast("decimal(38,2)").alias("stock_value"),
    )
