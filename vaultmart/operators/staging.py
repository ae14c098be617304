"""Staging: typed projections of every landed row.

Staging keeps every landed row (no filter, no dedup).  Named top-level JSON
fields are read as text with a declared schema and cast safely; hash keys and
hashdiffs are added for the vault.  Each function is one ``select`` over the
landing table, so Catalyst prunes the JSON fields and columns that a
downstream job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultmart.functions import (
    binary_key,
    hex_key,
    iso_instant,
    iso_wall_clock,
    money,
    record_fields,
    whole_number,
)

CUSTOMER_FIELDS = ["customer_id", "name", "email", "created_at"]
ORDER_FIELDS = ["order_id", "customer_id", "amount", "status", "order_time", "payment_method"]
INVENTORY_FIELDS = ["product_id", "product_name", "stock", "unit_cost", "updated_at"]

STG_CUSTOMERS_COLUMNS = [
    "hash_customer_id", "customer_hashdiff", "customer_id", "customer_name", "email",
    "customer_created_at", "source_file_name", "loaded_at",
]
STG_ORDERS_COLUMNS = [
    "hash_order_id", "hash_customer_id", "hash_order_customer_id", "order_hashdiff",
    "order_id", "customer_id", "order_timestamp", "order_date", "order_amount",
    "order_status", "payment_method", "source_file_name", "loaded_at",
]
STG_INVENTORY_COLUMNS = [
    "hash_product_id", "product_id", "product_name", "stock", "unit_cost", "updated_at",
    "loaded_at",
]


def stg_customers(customers_raw: DataFrame) -> DataFrame:
    """Typed customers: key = H(customer_id), hashdiff = H(customer_name, email)."""
    j = record_fields("raw_data", CUSTOMER_FIELDS)
    typed = customers_raw.select(
        j.getField("customer_id").alias("customer_id"),
        j.getField("name").alias("customer_name"),
        j.getField("email").alias("email"),
        iso_wall_clock(j.getField("created_at")).alias("customer_created_at"),
        F.col("file_name").alias("source_file_name"),
        F.col("load_ts").alias("loaded_at"),
    )
    return typed.select(
        binary_key("customer_id").alias("hash_customer_id"),
        binary_key("customer_name", "email").alias("customer_hashdiff"),
        *typed.columns,
    )


def stg_orders(orders_raw: DataFrame) -> DataFrame:
    """Typed orders with keys for order, customer and the pair, and the change hashdiff.

    The hashdiff covers status, amount (as typed text, ``10.50``) and payment
    method, in that order; order_date is carried but never makes a version.
    """
    j = record_fields("raw_data", ORDER_FIELDS, numeric={"amount": 2})
    typed = orders_raw.select(
        j.getField("order_id").alias("order_id"),
        j.getField("customer_id").alias("customer_id"),
        iso_wall_clock(j.getField("order_time")).alias("order_timestamp"),
        money(j.getField("amount")).alias("order_amount"),
        j.getField("status").alias("order_status"),
        j.getField("payment_method").alias("payment_method"),
        F.col("file_name").alias("source_file_name"),
        F.col("load_ts").alias("loaded_at"),
    )
    return typed.select(
        binary_key("order_id").alias("hash_order_id"),
        binary_key("customer_id").alias("hash_customer_id"),
        binary_key("order_id", "customer_id").alias("hash_order_customer_id"),
        binary_key("order_status", "order_amount", "payment_method").alias("order_hashdiff"),
        "order_id",
        "customer_id",
        "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        "order_amount",
        "order_status",
        "payment_method",
        "source_file_name",
        "loaded_at",
    )


def stg_inventory(inventory_raw: DataFrame, *kept: Column) -> DataFrame:
    """Typed inventory with a hex key; updated_at is an instant (offset applied, UTC default).

    ``kept`` are columns of the landing table to carry along.
    """
    j = record_fields("raw_data", INVENTORY_FIELDS, numeric={"stock": 0, "unit_cost": 2})
    return inventory_raw.select(
        hex_key(j.getField("product_id")).alias("hash_product_id"),
        j.getField("product_id").alias("product_id"),
        j.getField("product_name").alias("product_name"),
        whole_number(j.getField("stock")).alias("stock"),
        money(j.getField("unit_cost")).alias("unit_cost"),
        iso_instant(j.getField("updated_at")).alias("updated_at"),
        F.col("load_ts").alias("loaded_at"),
        *kept,
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging result under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick columns and rename them: ``{"stock": "stock_quantity", "product_id": "product_id"}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
