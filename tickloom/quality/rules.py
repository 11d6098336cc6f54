"""Data quality rules, evaluated in a single pass over a model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tickloom.operators.lookup import lookup_join


@dataclass(frozen=True)
class Rule:
    """An assertion: `failures` is an aggregate over the model, after `accepted` is joined to it."""

    column: str
    name: str
    failures: Column
    accepted: DataFrame | None = None


def not_null(*columns: str) -> list[Rule]:
    """Require each column to be non-null in every row."""
    return [
        Rule(column, "not_null", count_if(col(column).isNull())) for column in columns
    ]


def between(low: float, high: float, *columns: str) -> list[Rule]:
    """Require each column to be null or within the inclusive bounds."""
    return [
        Rule(column, "between", count_if(~col(column).between(low, high)))
        for column in columns
    ]


def accepted_values(column: str, values: Sequence[str] | DataFrame) -> list[Rule]:
    """Require the column to be null or in `values`, a short list or a single-column DataFrame."""
    if not isinstance(values, DataFrame):
        return [Rule(column, "accepted_values", count_if(~col(column).isin(*values)))]
    flag_column = f"{column}_accepted"
    accepted = values.toDF(column).distinct().withColumn(flag_column, lit(True))
    failures = count_if(col(column).isNotNull() & col(flag_column).isNull())
    return [Rule(column, "accepted_values", failures, accepted)]


def row_count_between(low: int, high: int) -> list[Rule]:
    """Require a row count within the inclusive bounds; a violation counts as one failure."""
    return [Rule("*", "row_count", (~count("*").between(low, high)).cast("long"))]


def evaluate_rules(model: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: column_name, rule, failures, passed and the model's row_count."""
    for rule in rules:
        if rule.accepted is not None:
            model = lookup_join(model, rule.accepted, [rule.column], "left")
    outcomes = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            rule.failures.alias("failures"),
            (rule.failures == 0).alias("passed"),
        )
        for rule in rules
    ]
    totals = model.agg(
        array(*outcomes).alias("outcomes"), count("*").alias("row_count")
    )
    return totals.select(inline("outcomes"), "row_count")
