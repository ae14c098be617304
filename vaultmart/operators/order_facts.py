"""Orders counted once: their latest details, corrections, customers and revenue, from the vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.operators import vault


def current_details(hub_order: DataFrame, sat_order_details: DataFrame) -> DataFrame:
    """A row per order of the hub with its latest satellite version and its number of versions."""
    latest = sat_order_details.groupBy("hash_order_id").agg(
        F.max_by(
            F.struct("order_status", "order_amount", "payment_method", "order_date", "loaded_at"),
            F.col("loaded_at"),
        ).alias("_l"),
        F.count(F.lit(1)).alias("versions"),
    )
    return hub_order.join(latest, "hash_order_id", "left").select(
        "hash_order_id",
        "order_id",
        F.col("_l.order_status").alias("order_status"),
        F.col("_l.order_amount").alias("order_amount"),
        F.col("_l.payment_method").alias("payment_method"),
        F.col("_l.order_date").alias("order_date"),
        F.col("_l.loaded_at").alias("status_loaded_at"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
    )


def linked_orders(stg_orders: DataFrame) -> DataFrame:
    """Each linked (order, customer) pair once with its ids as staged and its first load as ``linked_at``.

    Pairs without an order id are left out; those without a customer id stay.
    """
    pairs = vault.first_row_per_key(
        stg_orders, "hash_order_customer_id", ["hash_order_id", "hash_customer_id", "order_id", "customer_id"]
    )
    return pairs.where(F.col("order_id").isNotNull()).select(
        "hash_order_id", "order_id", "customer_id", F.col("loaded_at").alias("linked_at")
    )


def order_facts(links: DataFrame, details: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """A row per linked pair: the order's latest details and the customer as known when the pair was loaded.

    A customer first loaded later gives its earliest version, one never loaded
    gives nulls.  A customer's versions, at most one per load, are gathered in
    one row, so a customer with very many orders adds no rows to the join.
    """
    version = F.struct("valid_from", "customer_name", "email")
    customers = dim_customer.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(version)).alias("_versions")
    )
    joined = links.join(details.drop("order_id"), "hash_order_id", "left").join(customers, "customer_id", "left")
    known = F.filter("_versions", lambda v: v["valid_from"] <= F.col("linked_at"))
    return joined.withColumn("_c", F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("_versions", F.lit(0)))).select(
        "order_id", "customer_id", "linked_at", "order_date", "order_status", "order_amount", "payment_method",
        F.col("_c.customer_name").alias("customer_name"),
        F.col("_c.email").alias("email"),
        F.col("_c.valid_from").alias("customer_valid_from"),
    )


def lifetime_value(links: DataFrame, details: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each current customer with the number, value and dates of their orders, each counted once.

    An order linked to several customers counts for each of them.
    """
    delivered = F.when(F.col("order_status") == "delivered", F.col("order_amount")).otherwise(F.lit(0))
    per_customer = links.where(F.col("customer_id").isNotNull()).join(details.drop("order_id"), "hash_order_id").groupBy(
        "customer_id"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast("decimal(20,2)").alias("revenue"),
        F.sum(delivered).cast("decimal(20,2)").alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    current = dim_customer.where(F.col("is_current") & F.col("customer_id").isNotNull())
    return current.select("customer_id", "customer_name", "email").join(per_customer, "customer_id", "left").withColumn(
        "orders", F.coalesce("orders", F.lit(0)).cast("bigint")
    )


def amount_corrections(hub_order: DataFrame, sat_order_details: DataFrame) -> DataFrame:
    """Every change of an order's amount from one satellite version to the next; null counts as a value."""
    by_order = Window.partitionBy("hash_order_id").orderBy("loaded_at")
    before = F.lag(F.struct("order_amount")).over(by_order)
    changed = sat_order_details.withColumn("_before", before).where(
        F.col("_before").isNotNull() & ~F.col("order_amount").eqNullSafe(F.col("_before.order_amount"))
    )
    orders = hub_order.where(F.col("order_id").isNotNull()).select("hash_order_id", "order_id")
    return changed.join(orders, "hash_order_id").select(
        "order_id",
        F.col("_before.order_amount").alias("old_amount"),
        F.col("order_amount").alias("new_amount"),
        F.col("loaded_at").alias("corrected_at"),
        "source_file_name",
    )


def resent_revenue(stg_orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per order date, revenue over all staged rows beside revenue with each order counted once.

    Rows without an order id are left out on both sides.
    """

    def per_date(rows: DataFrame, count: str, total: str) -> DataFrame:
        return rows.where(F.col("order_id").isNotNull()).groupBy(F.col("order_date").alias("report_date")).agg(
            F.count(F.lit(1)).alias(count), F.sum("order_amount").alias(total)
        )

    staged, once = per_date(stg_orders, "staged_rows", "staged_revenue"), per_date(details, "orders", "order_revenue")
    return staged.unionByName(once, allowMissingColumns=True).groupBy("report_date").agg(
        F.coalesce(F.sum("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.sum("staged_revenue").cast("decimal(20,2)").alias("staged_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("order_revenue").cast("decimal(20,2)").alias("order_revenue"),
    )
