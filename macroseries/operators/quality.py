"""Declarative data quality checks, batched per table to share a scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


@dataclass(frozen=True)
class Check:
    """A rule for one column: "unique", "not_null", "positive" or "non_negative"."""

    name: str
    column: str


def has_value(rows: DataFrame, column: str) -> Column:
    """Return a predicate that is true where `column` is neither null nor a floating-point NaN."""
    is_not_null = F.col(column).isNotNull()
    is_float = isinstance(rows.schema[column].dataType, (DoubleType, FloatType))
    return is_not_null & ~F.isnan(column) if is_float else is_not_null


def violates(rows: DataFrame, check: Check) -> Column:
    """Return a predicate for rows that fail a row-level check. Missing values always fail."""
    is_present = has_value(rows, check.column)
    value = F.col(check.column)
    match check.name:
        case "not_null":
            return ~is_present
        case "positive":
            return ~(is_present & (value > 0))
        case "non_negative":
            return ~(is_present & (value >= 0))
    raise ValueError(f"Unknown check: {check.name}")


def run_checks(
    table_name: str, rows: DataFrame, keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with `failures` and `passed`, even if the table is empty.

    "unique" counts the non-null values that are duplicated within a `keys` group. Row-level
    checks count failing rows and run with the first uniqueness check to avoid an extra scan.
    """
    unique_checks = [check for check in checks if check.name == "unique"]
    row_checks = [check for check in checks if check.name != "unique"]
    results = [
        _count_failures(
            rows, keys, unique_checks[0] if unique_checks else None, row_checks
        )
    ]
    results += [_count_failures(rows, keys, check, []) for check in unique_checks[1:]]
    return reduce(DataFrame.unionByName, results).select(
        F.lit(table_name).alias("table_name"),
        "*",
        (F.col("failures") == 0).alias("passed"),
    )


def _count_failures(
    rows: DataFrame,
    keys: Sequence[str],
    unique_check: Check | None,
    row_checks: Sequence[Check],
) -> DataFrame:
    aliases = {check: f"failures_{i}" for i, check in enumerate(row_checks)}
    counts = [
        F.count_if(violates(rows, check)).alias(name) for check, name in aliases.items()
    ]
    group_cols = []
    if unique_check:
        aliases[unique_check] = "repeats"
        counts.append((F.count(unique_check.column) > 1).cast("long").alias("repeats"))
        group_cols = [*keys, unique_check.column]
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.coalesce(F.sum(name), F.lit(0)).alias("failures"),
        )
        for check, name in aliases.items()
    ]
    totals = (
        rows.groupBy(*group_cols).agg(*counts).agg(F.array(*results).alias("results"))
    )
    return totals.select(F.inline("results"))


def profile(table_name: str, rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, non-null count and the table's shape."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("long").alias("position"),
            F.lit(field.dataType.simpleString()).alias("type_name"),
            F.lit(len(rows.columns)).cast("long").alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_if(has_value(rows, field.name)).alias("non_null"),
        )
        for position, field in enumerate(rows.schema.fields, start=1)
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
