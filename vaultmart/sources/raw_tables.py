"""Landing tables: one row per landed JSON element.

Landing tables hold ``file_name``, ``raw_data`` (the element as JSON text) and
``load_ts`` (when its file was loaded).  The schema is declared, never
inferred, so a table written by another tool is read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("raw_data", StringType(), True),
        StructField("load_ts", TimestampNTZType(), True),
    ]
)

LANDING_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("content", StringType(), True),
        StructField("arrived_at", TimestampNTZType(), True),
    ]
)

QUALITY_RULES_SCHEMA = StructType(
    [
        StructField("rule_name", StringType(), True),
        StructField("model_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("rule_kind", StringType(), True),
        StructField("accepted_values", ArrayType(StringType()), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the landing table of a dataset ('orders', 'customers' or 'inventory')."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, f"{dataset}_raw"))


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of arrived landing files (file_path, content, arrived_at)."""
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(table_path(data_dir, "landing_files"))


def read_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared column tests."""
    return spark.read.schema(QUALITY_RULES_SCHEMA).parquet(table_path(data_dir, "quality_rules"))
