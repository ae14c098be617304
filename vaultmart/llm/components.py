"""Connected components of links, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.sources.tables import new_work_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    near = links.union(links.select("low", "high")).toDF("node", "near")
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    moved = near.where(F.col("near") > F.col("node")).join(least, "node")
    return moved.select(F.col("near").alias("high"), F.least("node", "least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")).select("low", "least")
    return least.union(moved).toDF("high", "low")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (high, low), from links (high, low) with high > low.

    Nodes without links and the smallest nodes themselves have no row.  Each
    round halves the distance to the smallest node and is written to the
    session's shared folder, so a lost executor repeats one round at most.
    Smallest neighbours are aggregated before they are joined, so a node with
    very many links is not gathered in one task.
    """
    spark = links.sparkSession
    folder, before, number = new_work_dir(spark, "components"), None, 0
    links = links.distinct()
    while True:
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before, number = state, number + 1
        links = _small_star(_large_star(links).distinct()).distinct()
