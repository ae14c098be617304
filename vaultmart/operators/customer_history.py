"""What refreshes need of customers' whole histories, kept apart in a small table.

Whether an order is a repeat order, and how long ago its customer ordered
before, depends on orders of any age.  A refresh only looks at recent order
dates, so all it needs of older ones is each customer's last order before them.
``order_days`` is what is stored for that, load by load: the last order time of
each customer and date, three columns of the staged orders' thirteen.  Rows that
arrive late add their dates like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_days(stg_orders: DataFrame) -> DataFrame:
    """(customer_id, order_date, order_timestamp, loaded_at): each customer's last order time by date and load."""
    dated = stg_orders.where(F.col("order_timestamp").isNotNull())
    return dated.groupBy("customer_id", "order_date", "loaded_at").agg(F.max("order_timestamp").alias("order_timestamp")).select(
        "customer_id", "order_date", "order_timestamp", "loaded_at"
    )


def recent_orders(stg_orders: DataFrame, days: DataFrame, cutoff: Column) -> DataFrame:
    """The orders from the cutoff's date on, and for each of their customers the last order before that date.

    Aggregates that number a customer's orders, or look at the one before, give
    the same for rows since the cutoff as with all orders.  The added rows hold
    a customer and a time only; they are older than the cutoff.
    """
    day = F.to_date(cutoff)
    recent = stg_orders.where(F.col("order_date") >= day)
    # Both sides are reduced to a row per customer before they are brought together.
    earlier = days.where(F.col("order_date") < day).select("customer_id", "order_timestamp", F.lit(False).alias("_recent"))
    both = earlier.unionByName(recent.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("order_timestamp"), F.lit(True).alias("_recent")))
    last = both.groupBy("customer_id").agg(F.max("order_timestamp").alias("order_timestamp"), F.max("_recent").alias("_recent"))
    last = last.where(F.col("_recent") & F.col("order_timestamp").isNotNull()).drop("_recent")
    last = last.withColumn("order_date", F.to_date("order_timestamp"))
    return recent.unionByName(last, allowMissingColumns=True)
