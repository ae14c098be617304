"""From a folder of JSON batch files to the whole warehouse in one run or as they arrive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.plans import warehouse
from vaultmart.sources.incremental_landing import land_folder, landing_tables

#: Measures of the daily tables that are published together.
PUBLISHED = {
    "mart_daily_revenue": ["total_orders", "daily_revenue", "delivered_revenue"],
    "kpi_revenue_realization": ["revenue_realization_rate"],
    "kpi_repeat_purchase_share": ["repeat_revenue_share"],
    "kpi_repurchase_cycle": ["avg_days_to_repurchase"],
    "mart_inventory_turnover": ["total_unique_products", "total_items_in_stock", "total_inventory_value"],
}


def land_and_update(spark: SparkSession, folder: str, root: str, run_at: dt.datetime) -> dict[str, DataFrame]:
    """Land the files that are new in ``folder`` and update the warehouse under ``root``: its 18 tables.

    Files that are no JSON document are kept aside whole.  A run that is tried
    again with the same ``run_at`` takes the files that came since, and every
    table ends as if they had been there at first.
    """
    land_folder(spark, folder, f"{root}/landing", run_at)
    raw = landing_tables(spark, f"{root}/landing")
    return {f"{name}_raw": rows for name, rows in raw.items()} | warehouse.update(raw, f"{root}/models")


def build_from_folder(spark: SparkSession, folder: str, rules: DataFrame, root: str, run_at: dt.datetime) -> DataFrame:
    """One ``land_and_update``; a row per table: table_name, row_count and failed_rules (0 for landing tables)."""
    found = land_and_update(spark, folder, root, run_at)
    models = {name: found[name] for name in warehouse.MODEL_ORDER}
    counts = warehouse.row_counts(found, "table_name")
    return warehouse.with_failed_rules(counts, models, rules, "table_name").select(
        "table_name", F.col("row_count").cast("bigint"), "failed_rules"
    )


def retry_report(first: dict[str, DataFrame], second: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """What a second attempt made of the first one's tables.

    One row per table: table_name, first_rows, row_count, changed_rows (rows of
    the first attempt whose key remains with other values) and failed_rules.
    """
    changes = warehouse.change_report(first, second).withColumnRenamed("model_name", "table_name")
    counts = changes.withColumn("row_count", F.col("first_rows") + F.col("added_rows")).drop("added_rows")
    models = {name: second[name] for name in warehouse.MODEL_ORDER}
    return warehouse.with_failed_rules(counts, models, rules, "table_name").select(
        "table_name", "first_rows", "row_count", "changed_rows", "failed_rules"
    )


def published_figures(models: dict[str, DataFrame]) -> DataFrame:
    """One row per date in any of the five daily tables, with the measures of all; no date is a date of its own."""
    measures = [(name, column) for name, columns in PUBLISHED.items() for column in columns]
    row = lambda name: models[name].select(
        "report_date", *[F.col(c) if of == name else F.lit(None).cast(models[of].schema[c].dataType).alias(c) for of, c in measures]
    )
    rows = reduce(DataFrame.unionByName, map(row, PUBLISHED))
    return rows.groupBy("report_date").agg(*[F.max(c).alias(c) for _, c in measures])


def stream_folder_to_warehouse(spark: SparkSession, folder: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Land the files of ``folder`` as they arrive and keep all models current; the published daily figures.

    Every micro-batch lands its files, with their modification times as load
    times, and updates the models before the next one starts.  The models end as
    a build from all landed rows would make them, however files are grouped and
    whenever the stream is stopped and started again.
    """
    landed = f"{root}/landing"
    update = lambda: warehouse.update(landing_tables(spark, landed), f"{root}/models", whole_aggregates=True)
    land_folder(spark, folder, landed, files_per_trigger=files_per_trigger, after_batch=update)
    return published_figures(update())
