"""Build with column tests as gates, as a build command does.

Models are built in dependency order.  A built model runs its own tests; a
model is skipped when any model it depends on, directly or not, was skipped
or has a failing test.  Only models that are not skipped are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.operators import quality
from vaultmart.plans import warehouse
from vaultmart.sources import tables


def gated_build(spark: SparkSession, raw: dict[str, DataFrame], rules: DataFrame, root: str) -> DataFrame:
    """One row per model: model_name, status (built, failed, skipped) and failed_rules."""
    lazy = warehouse.staged(raw)
    builders = warehouse.model_builders()
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    results = []
    for name in warehouse.MODEL_ORDER:
        if any(dep in blocked for dep in warehouse.DEPENDENCIES[name]):
            blocked.add(name)
            results.append((name, "skipped", None))
            continue
        df = lazy[name] if name in lazy else builders[name](built)
        built[name] = tables.replace_table(df, f"{root}/{name}")
        model_rules = rules.where(F.col("model_name") == name)
        report = quality.quality_report({name: built[name]}, model_rules)
        # One status row per rule of this model: a handful of rows.
        failed = report.where(F.col("status") == "fail").count()
        if failed:
            blocked.add(name)
        results.append((name, "failed" if failed else "built", failed))
    return spark.createDataFrame(results, "model_name string, status string, failed_rules bigint")
