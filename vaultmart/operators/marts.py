"""Daily aggregates over staged orders and open inventory versions.

Each aggregate groups by a calendar date and also returns the greatest event
time of the date, the high-water mark its next incremental refresh starts
from.  Dates without rows are absent, not zero.  Every staged row counts: an
order sent twice is counted once in distinct counts and twice in sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultmart.functions import utc_date
from vaultmart.operators.sequence import ordered_sequence

MONEY = "decimal(10,2)"
SUM_MONEY = "decimal(20,2)"

# Order of a customer's rows: these columns, each ascending with nulls last.
CUSTOMER_ORDER_KEY = ["order_timestamp", "order_id", "loaded_at", "source_file_name", "order_amount"]

DAILY_REVENUE_COLUMNS = [
    "report_date", "total_orders", "daily_revenue", "delivered_revenue", "last_order_processed_at",
]


def conditional_sum(cond: Column, value: Column, dtype: str = MONEY) -> Column:
    """Sum of ``value`` where ``cond`` holds; other rows add 0 (a null condition counts as false)."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0).cast(dtype)))


def safe_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero; null when den is 0 or null."""
    return F.round(F.try_divide(num, den), places).try_cast(f"decimal(10,{places})")


def daily_revenue(stg_orders: DataFrame) -> DataFrame:
    """Distinct orders, revenue over all statuses and delivered revenue per order date."""
    return stg_orders.groupBy(F.col("order_date").alias("report_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_amount").cast(SUM_MONEY).alias("daily_revenue"),
        conditional_sum(F.col("order_status") == "delivered", F.col("order_amount"))
        .cast(SUM_MONEY)
        .alias("delivered_revenue"),
        F.max("order_timestamp").alias("last_order_processed_at"),
    )


def revenue_realization(stg_orders: DataFrame) -> DataFrame:
    """Delivered revenue / revenue per order date, to four places."""
    agg = stg_orders.groupBy(F.col("order_date").alias("report_date")).agg(
        conditional_sum(F.col("order_status") == "delivered", F.col("order_amount"))
        .cast(SUM_MONEY)
        .alias("delivered"),
        F.sum("order_amount").cast(SUM_MONEY).alias("total"),
        F.max("order_timestamp").alias("last_processed_at"),
    )
    return agg.select(
        "report_date",
        safe_ratio(F.col("delivered"), F.col("total"), 4).alias("revenue_realization_rate"),
        "last_processed_at",
    )


def first_orders(stg_orders: DataFrame) -> DataFrame:
    """Each customer's first staged row (by the customer order key): its date and amount.

    A plain aggregation with map-side partial results, so a customer with a
    huge history costs no more than any other.
    """
    key = []
    for c in CUSTOMER_ORDER_KEY:
        key += [F.col(c).isNull().alias(f"{c}_isnull"), F.col(c).alias(c)]
    first = F.min(F.struct(*key, F.col("order_date").alias("order_date")))
    return (
        stg_orders.groupBy("customer_id")
        .agg(first.alias("f"))
        .select(
            "customer_id",
            F.col("f.order_date").alias("order_date"),
            F.col("f.order_amount").alias("order_amount"),
            F.col("f.order_timestamp").alias("order_timestamp"),
        )
    )


def _since(df: DataFrame, since: Column | None) -> DataFrame:
    return df if since is None else df.where(F.col("order_timestamp") >= since)


def repeat_purchase_share(stg_orders: DataFrame, since: Column | None = None) -> DataFrame:
    """Share of revenue from customers' second and later orders, per order date.

    Positions come from all of ``stg_orders``.  With ``since`` only rows whose
    order_timestamp is at or after it are counted, as an incremental refresh
    does, while positions still come from the whole history.  Repeat revenue
    is the date's revenue minus the revenue of the first orders on that date,
    so no per-row window is needed.
    """
    totals = _since(stg_orders, since).groupBy(F.col("order_date").alias("report_date")).agg(
        F.sum("order_amount").alias("total"),
        F.max("order_timestamp").alias("last_processed_at"),
    )
    first_sums = (
        _since(first_orders(stg_orders), since)
        .groupBy(F.col("order_date").alias("first_date"))
        .agg(F.sum("order_amount").alias("first_total"))
    )
    joined = totals.join(first_sums, F.col("report_date").eqNullSafe(F.col("first_date")), "left")
    repeat = F.col("total") - F.coalesce(F.col("first_total"), F.lit(0).cast(MONEY))
    return joined.select(
        "report_date",
        safe_ratio(repeat, F.col("total"), 4).alias("repeat_revenue_share"),
        "last_processed_at",
    )


def with_previous_order(stg_orders: DataFrame) -> DataFrame:
    """Staged orders with ``customer_order_seq`` and ``previous_order_timestamp``.

    Rows are numbered within each customer's whole history (null customer_id
    is one customer) by the customer order key; see ``ordered_sequence`` for
    how hot customers are spread out.
    """
    narrow = stg_orders.select(
        "customer_id", "order_id", "order_timestamp", "order_date", "loaded_at",
        "source_file_name", "order_amount",
    )
    return ordered_sequence(
        narrow,
        ["customer_id"],
        CUSTOMER_ORDER_KEY,
        previous_cols=["order_timestamp"],
        seq_col="customer_order_seq",
        previous_prefix="previous_",
    )


def repeat_orders(sequenced: DataFrame) -> DataFrame:
    """Rows that have an earlier row of the same customer, with the calendar days since it."""
    return sequenced.where(F.col("customer_order_seq") > 1).select(
        "*",
        F.datediff(F.col("order_date"), F.to_date("previous_order_timestamp")).alias(
            "days_since_previous"
        ),
    )


def repurchase_cycle(sequenced: DataFrame, since: Column | None = None) -> DataFrame:
    """Mean calendar days since the customer's previous order, per order date, to two places.

    Only repeat rows count; dates with only first orders have no row.  The
    mean is an exact decimal sum / count (``avg`` of an int would be a double).
    """
    rows = _since(repeat_orders(sequenced), since)
    agg = rows.groupBy(F.col("order_date").alias("report_date")).agg(
        F.sum("days_since_previous").cast("decimal(20,0)").alias("days"),
        F.count("days_since_previous").cast("decimal(20,0)").alias("n"),
        F.max("order_timestamp").alias("last_processed_at"),
    )
    return agg.select(
        "report_date",
        F.round(F.try_divide(F.col("days"), F.col("n")), 2)
        .try_cast("decimal(10,2)")
        .alias("avg_days_to_repurchase"),
        "last_processed_at",
    )


def inventory_turnover(open_versions: DataFrame) -> DataFrame:
    """Products, units in stock and stock value over open versions, by UTC date of last update."""
    return open_versions.groupBy(utc_date("product_updated_at").alias("report_date")).agg(
        F.count_distinct("product_id").alias("total_unique_products"),
        F.sum("stock_quantity").alias("total_items_in_stock"),
        F.sum(F.col("stock_quantity") * F.col("unit_cost"))
        .cast("decimal(38,2)")
        .alias("total_inventory_value"),
        F.max("product_updated_at").alias("last_inventory_update"),
    )


def kpi_board(
    revenue: DataFrame, realization: DataFrame, repeat_share: DataFrame, cycle: DataFrame
) -> DataFrame:
    """One wide row per non-null report date present in any of the four daily tables."""
    parts = [
        revenue.select("report_date", "total_orders", "daily_revenue", "delivered_revenue"),
        realization.select("report_date", "revenue_realization_rate"),
        repeat_share.select("report_date", "repeat_revenue_share"),
        cycle.select("report_date", "avg_days_to_repurchase"),
    ]
    board = parts[0].where(F.col("report_date").isNotNull())
    for p in parts[1:]:
        board = board.join(p.where(F.col("report_date").isNotNull()), "report_date", "full_outer")
    return board.select(
        "report_date",
        "total_orders",
        "daily_revenue",
        "delivered_revenue",
        "revenue_realization_rate",
        "repeat_revenue_share",
        "avg_days_to_repurchase",
    )


ORDER_STATUSES = ["placed", "shipped", "delivered", "cancelled"]


def fulfilment_lag(sat_order_details: DataFrame) -> DataFrame:
    """Per order date: orders, how many were ever seen in each status, and mean hours to delivery.

    Status changes are observed when loads arrive, so times are load times:
    hours run from the first load that showed the order placed to the first
    that showed it delivered (orders seen in both, delivered not earlier).
    An order's date is that of its first version.  Per-order work is one
    aggregation with map-side partial results.
    """
    first_seen = [
        F.min(F.when(F.col("order_status") == s, F.col("loaded_at"))).alias(f"{s}_at") for s in ORDER_STATUSES
    ]
    per_order = sat_order_details.groupBy("hash_order_id").agg(
        F.min_by("order_date", "loaded_at").alias("order_date"), *first_seen
    )
    both = F.col("placed_at").isNotNull() & (F.col("delivered_at") >= F.col("placed_at"))
    micros = F.when(both, F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("delivered_at")))
    agg = per_order.groupBy(F.col("order_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count(f"{s}_at").alias(s) for s in ORDER_STATUSES],
        F.sum(micros).cast("decimal(38,0)").alias("_micros"),
        F.count(micros).alias("_n"),
    )
    hours = F.try_divide(F.col("_micros"), (F.col("_n") * F.lit(3_600_000_000)).cast("decimal(38,0)"))
    return agg.select(
        "report_date",
        "orders",
        *ORDER_STATUSES,
        F.round(hours, 2).try_cast("decimal(10,2)").alias("avg_hours_to_delivery"),
    )


def customer_cohorts(stg_orders: DataFrame) -> DataFrame:
    """Customers by month of their earliest order, and how many ordered again in each later month.

    ``months_since`` 0 is the cohort month itself (every cohort customer).
    Rows without an order time are left out; a null customer_id is one
    customer, as elsewhere.  Both steps are aggregations with map-side
    partial results, and the join is on at most one row per customer and
    month, so a customer with a huge history is no hot spot.
    """
    month = F.trunc(F.col("order_timestamp"), "month")
    active = (
        stg_orders.where(F.col("order_timestamp").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.lit(1).alias("_x"))
        .select("customer_id", "month")
    )
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, active["customer_id"].eqNullSafe(cohort["customer_id"])).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        F.round(F.try_divide(F.col("customers").cast("decimal(20,0)"), F.col("cohort_size").cast("decimal(20,0)")), 4)
        .try_cast("decimal(10,4)")
        .alias("share"),
    )


def payment_method_mix(stg_orders: DataFrame) -> DataFrame:
    """Per order date and payment method (missing is its own group): distinct orders, revenue, share."""
    by_method = stg_orders.groupBy(F.col("order_date").alias("report_date"), "payment_method").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_amount").cast(SUM_MONEY).alias("revenue"),
    )
    totals = by_method.groupBy(F.col("report_date").alias("_d")).agg(F.sum("revenue").alias("_total"))
    joined = by_method.join(totals, by_method["report_date"].eqNullSafe(totals["_d"]))
    return joined.select(
        "report_date", "payment_method", "orders", "revenue",
        safe_ratio(F.col("revenue"), F.col("_total"), 4).alias("revenue_share"),
    )
