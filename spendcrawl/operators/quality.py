"""Declarative data tests: each test is a query for offending rows; none is a pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


@dataclass(frozen=True)
class Rule:
    model: str
    field: str
    test: str  # "not_null" or "unique"


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def stack_counts(counts: DataFrame, rules: list) -> DataFrame:
    """Turn one row of per-rule failure counts ``c0, c1, ...`` into one report row per rule."""
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.model).alias("model"),
                        F.lit(r.field).alias("field"),
                        F.lit(r.test).alias("test"),
                        F.col(f"c{i}").cast("long").alias("failures"),
                    )
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    ).select("r.*")


def _model_checks(df: DataFrame, rules: list) -> DataFrame:
    """All tests of one model in as few passes as possible.

    The first unique test groups rows by its column; the same grouping also
    carries the NULL counts of every not-null test, so a model with one unique
    test and any number of not-null tests is read once. Further unique tests
    take one grouped pass each.
    """
    unique = [r for r in rules if r.test == "unique"]
    not_null = [r for r in rules if r.test == "not_null"]
    unknown = [r.test for r in rules if r.test not in ("unique", "not_null")]
    if unknown:
        raise ValueError(f"unknown tests {unknown}")
    parts = []
    if unique:
        key = unique[0].field
        groups = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(r.field).isNull()).alias(f"__null{i}") for i, r in enumerate(not_null)],
        )
        ordered = [unique[0]] + not_null
        counts = groups.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("__rows") > 1)).alias("c0"),
            *[F.sum(F.col(f"__null{i}")).alias(f"c{i + 1}") for i in range(len(not_null))],
        ).na.fill(0)
        parts.append(stack_counts(counts, ordered))
        rest = unique[1:]
    else:
        if not_null:
            counts = df.agg(
                *[F.count_if(F.col(r.field).isNull()).alias(f"c{i}") for i, r in enumerate(not_null)]
            )
            parts.append(stack_counts(counts, not_null))
        rest = []
    for rule in rest:
        parts.append(
            check_unique(df, rule.field).agg(
                F.lit(rule.model).alias("model"),
                F.lit(rule.field).alias("field"),
                F.lit(rule.test).alias("test"),
                F.count(F.lit(1)).cast("long").alias("failures"),
            )
        )
    return parts


def run_checks(models: dict, rules: list) -> DataFrame:
    """Evaluate all rules into one report ``model, field, test, failures, passed``.

    For unique tests, failures count duplicated values, not rows.
    """
    by_model: dict = {}
    for rule in rules:
        by_model.setdefault(rule.model, []).append(rule)
    parts = []
    for model, model_rules in by_model.items():
        parts.extend(_model_checks(models[model], model_rules))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)
