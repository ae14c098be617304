"""Running the warehouse run after run as loads arrive.

Runs are grouped by load month here; any in-order grouping gives the same vault
and snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.casting import wall_clock
from vaultmart.plans import warehouse


def incremental_build(raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Updates the warehouse under ``root`` once for each month of loads; one row per table with its final row count."""
    month = F.date_trunc("month", F.col("load_ts")).cast("timestamp_ntz").alias("month")
    # Run boundaries: one per load month, a short list.
    months = reduce(DataFrame.union, [rows.select(month).distinct() for rows in raw.values()]).distinct().collect()
    models = {} if months else warehouse.update(raw, root)
    for start in sorted(r["month"] for r in months):
        end = wall_clock(start) + F.expr("INTERVAL 1 MONTH")
        models = warehouse.update({name: rows.where(F.col("load_ts") < end) for name, rows in raw.items()}, root)
    return warehouse.row_counts(models, "table_name")
