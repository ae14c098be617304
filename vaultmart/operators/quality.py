"""Declared column tests: not-null, unique and accepted-values.

A test returns its offending rows or values and passes when there are none.
The rules come as a small table (one row per declared test); for each model
all of its not-null tests run as one aggregation pass, and each unique or
accepted-values test is one grouped count, so the cost is a handful of scans
whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DateType

RULE_COLUMNS = ["rule_name", "model_name", "column_name", "rule_kind", "accepted_values"]


def value_text(df: DataFrame, column: str) -> Column:
    """A column's values as text: binary as lower-case hex, dates as yyyy-MM-dd, booleans as true/false."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(value_text(df, column).alias("failing_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside the list (exact match), with their counts."""
    text = value_text(df, column)
    return (
        df.where(F.col(column).isNotNull())
        .select(text.alias("failing_value"))
        .where(~F.col("failing_value").isin(values))
        .groupBy("failing_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _rules(rules: DataFrame) -> list[dict]:
    # The rule list is declared metadata (tens of rows), not data.
    return [r.asDict() for r in rules.select(*RULE_COLUMNS).collect()]


def not_null_failures(models: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per not-null rule: rule_name, model_name, column_name, failures (null rows)."""
    spark = rules.sparkSession
    parts = []
    by_model: dict[str, list[dict]] = {}
    for r in _rules(rules):
        if r["rule_kind"] == "not_null":
            by_model.setdefault(r["model_name"], []).append(r)
    for model, rs in sorted(by_model.items()):
        df = models[model]
        counts = df.agg(
            *[F.count_if(df[r["column_name"]].isNull()).alias(f"c{i}") for i, r in enumerate(rs)]
        )
        def text(v: str) -> str:
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

        stack = ", ".join(
            f"{text(r['rule_name'])}, {text(model)}, {text(r['column_name'])}, c{i}" for i, r in enumerate(rs)
        )
        parts.append(
            counts.selectExpr(
                f"stack({len(rs)}, {stack}) as (rule_name, model_name, column_name, failures)"
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "rule_name string, model_name string, column_name string, failures bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_name", "model_name", "column_name", F.col("failures").cast("bigint"))


def value_failures(models: Mapping[str, DataFrame], rules: DataFrame, kind: str) -> DataFrame:
    """One row per failing value of each unique or accepted_values rule."""
    spark = rules.sparkSession
    parts = []
    for r in _rules(rules):
        if r["rule_kind"] != kind:
            continue
        df = models[r["model_name"]]
        if kind == "unique":
            fails = check_unique(df, r["column_name"])
        else:
            fails = check_accepted_values(df, r["column_name"], list(r["accepted_values"] or []))
        parts.append(fails.select(F.lit(r["rule_name"]).alias("rule_name"), "failing_value", "occurrences"))
    if not parts:
        return spark.createDataFrame([], "rule_name string, failing_value string, occurrences bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Every rule with its failure count and pass/fail status; a failure stops nothing.

    Failures are null rows for not_null, distinct duplicated values for
    unique, distinct values outside the list for accepted_values.
    """
    nn = not_null_failures(models, rules).select("rule_name", "failures")
    vals = (
        value_failures(models, rules, "unique")
        .unionByName(value_failures(models, rules, "accepted_values"))
        .groupBy("rule_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    counts = nn.unionByName(vals)
    joined = rules.select("rule_name", "model_name", "column_name", "rule_kind").join(
        counts, "rule_name", "left"
    )
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.select(
        "rule_name",
        "model_name",
        "column_name",
        "rule_kind",
        failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
