"""Data Vault loaders: hubs, links and satellites.

Each loader takes the staged rows and, for an incremental load, the rows
already stored, and returns only the rows to append.  Stored rows never
change, so loading batch after batch in load order gives the same tables as
one full load, and replaying a batch appends nothing.

All per-key work is an aggregation with map-side partial results or a window
over rows already reduced to one per key and load time, so a key that recurs
in every load (or a null key shared by many rows) never puts an unbounded
group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAD_COL = "loaded_at"
SOURCE_COL = "source_file_name"


def first_row_per_key(df: DataFrame, key: str, carried: Sequence[str]) -> DataFrame:
    """Each key's earliest row by (loaded_at, source_file_name), with the carried columns."""
    earliest = F.min(
        F.struct(
            F.col(LOAD_COL).alias(LOAD_COL),
            F.col(SOURCE_COL).alias(SOURCE_COL),
            *[F.col(c).alias(c) for c in carried],
        )
    )
    return df.groupBy(key).agg(earliest.alias("_r")).select(key, "_r.*")


def stored_for(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key occurs in the incoming batch."""
    return existing.join(incoming.select(key).distinct(), key, "left_semi")


def load_hub(
    stage: DataFrame, existing: DataFrame | None, key: str, business_key: str
) -> DataFrame:
    """New hub rows: one per key not yet stored, taken from its earliest staged row."""
    new = first_row_per_key(stage, key, [business_key])
    if existing is not None:
        new = new.join(stored_for(existing.select(key), new, key), key, "left_anti")
    return new.select(key, business_key, LOAD_COL, SOURCE_COL)


def load_link(
    stage: DataFrame,
    existing: DataFrame | None,
    key: str,
    foreign_keys: Sequence[str],
) -> DataFrame:
    """New link rows: one per pair key not yet stored, from its earliest staged row."""
    new = first_row_per_key(stage, key, list(foreign_keys))
    if existing is not None:
        new = new.join(stored_for(existing.select(key), new, key), key, "left_anti")
    return new.select(key, *foreign_keys, LOAD_COL, SOURCE_COL)


def load_satellite(
    stage: DataFrame,
    existing: DataFrame | None,
    key: str,
    hashdiff: str,
    payload: Sequence[str],
) -> DataFrame:
    """New satellite versions: rows whose hashdiff differs from the key's previous version.

    Rows sharing a key and load time are reduced to the last by source file
    name, then hashdiff bytes.  In load order a row is kept when it is the
    key's first or its hashdiff differs from the previous row's, so values A,
    A, B, A give three versions.  With stored rows, only rows loaded after the
    key's latest stored version are considered and that version is the
    starting point of the comparison, so old versions are never re-inserted.
    """
    payload = list(payload)
    cols = [key, hashdiff, *payload, LOAD_COL, SOURCE_COL]
    last_of_load = F.max(
        F.struct(
            F.col(SOURCE_COL).alias(SOURCE_COL),
            F.col(hashdiff).alias(hashdiff),
            *[F.col(c).alias(c) for c in payload],
        )
    )
    per_load = (
        stage.groupBy(key, LOAD_COL)
        .agg(last_of_load.alias("_r"))
        .select(key, LOAD_COL, "_r.*")
        .withColumn("_stored", F.lit(False))
    )
    if existing is not None:
        latest = (
            stored_for(existing.select(key, LOAD_COL, hashdiff), per_load, key)
            .groupBy(key)
            .agg(F.max(F.struct(F.col(LOAD_COL).alias(LOAD_COL), F.col(hashdiff).alias(hashdiff))).alias("_r"))
            .select(key, "_r.*")
        )
        anchors = latest.select(
            key,
            LOAD_COL,
            F.lit(None).cast("string").alias(SOURCE_COL),
            hashdiff,
            *[F.lit(None).cast(stage.schema[c].dataType).alias(c) for c in payload],
            F.lit(True).alias("_stored"),
        )
        per_load = per_load.unionByName(anchors)
        by_key = Window.partitionBy(key)
        per_load = per_load.withColumn(
            "_stored_at", F.max(F.when(F.col("_stored"), F.col(LOAD_COL))).over(by_key)
        ).where(
            F.col("_stored")
            | F.col("_stored_at").isNull()
            | (F.col(LOAD_COL) > F.col("_stored_at"))
        )
    # Rows of a file side by side take less room when they are shuffled, as its name is the widest column.
    per_load = per_load.sortWithinPartitions(LOAD_COL, SOURCE_COL)
    w = Window.partitionBy(key).orderBy(F.col(LOAD_COL).asc(), F.col("_stored").desc())
    prev = F.lag(hashdiff).over(w)
    changed = per_load.withColumn("_prev", prev).where(
        ~F.col("_stored") & (F.col("_prev").isNull() | (F.col("_prev") != F.col(hashdiff)))
    )
    return changed.select(*cols)


# Column sets of the retail vault.
HUB_CUSTOMER = ["hash_customer_id", "customer_id", "loaded_at", "source_file_name"]
HUB_ORDER = ["hash_order_id", "order_id", "loaded_at", "source_file_name"]
LINK_ORDER_CUSTOMER = [
    "hash_order_customer_id", "hash_order_id", "hash_customer_id", "loaded_at", "source_file_name",
]
SAT_CUSTOMER_PAYLOAD = ["customer_name", "email", "customer_created_at"]
SAT_ORDER_PAYLOAD = ["order_date", "order_amount", "order_status", "payment_method"]
SAT_CUSTOMER = ["hash_customer_id", "customer_hashdiff", *SAT_CUSTOMER_PAYLOAD, "loaded_at", "source_file_name"]
SAT_ORDER = ["hash_order_id", "order_hashdiff", *SAT_ORDER_PAYLOAD, "loaded_at", "source_file_name"]


def hub_customer(stg_customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_hub(stg_customers, existing, "hash_customer_id", "customer_id")


def hub_order(stg_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_hub(stg_orders, existing, "hash_order_id", "order_id")


def link_order_customer(stg_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_link(
        stg_orders, existing, "hash_order_customer_id", ["hash_order_id", "hash_customer_id"]
    )


def sat_customer_details(stg_customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_satellite(
        stg_customers, existing, "hash_customer_id", "customer_hashdiff", SAT_CUSTOMER_PAYLOAD
    ).select(*SAT_CUSTOMER)


def sat_order_details(stg_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return load_satellite(
        stg_orders, existing, "hash_order_id", "order_hashdiff", SAT_ORDER_PAYLOAD
    ).select(*SAT_ORDER)
