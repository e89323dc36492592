"""Data quality audits of the latest raw snapshots, run before any cleaning.

Each series kind has its own rules. Every audit writes one row of findings per registered series
to the `<kind>_audit` report and exports the rows of passing series to `audited/<kind>`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import percent_change, round_half_even
from macroseries.functions.columns import bind
from macroseries.functions.dates import WEEKEND_GAP_DAYS, days_between, month_start
from macroseries.functions.payloads import (
    count_gaps,
    count_duplicated_values,
    count_where,
)
from macroseries.functions.statistics import array_mean, median_of_sorted
from macroseries.kinds import ACTIVITY, FX, INFLATION, RATE, SeriesKind
from macroseries.operators.windows import moving_sum
from macroseries.plans.bronze.snapshots import (
    USABLE_STATES,
    decode_latest_snapshots,
    explode_records,
)
from macroseries.sources.inputs import filter_by_kind, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import cached


class AuditResult(NamedTuple):
    """The findings and exported rows written by an audit.

    In `findings`, `status` is 'missing' if there is no snapshot, 'unreadable' if the snapshot is
    empty, is not an array of records or has a malformed date, and otherwise 'passed' or 'failed'.
    """

    findings: DataFrame
    exported: DataFrame


def audit_quotes(lake: Lake, registry: DataFrame) -> AuditResult:
    """Check that FX quotes have positive values and unique, non-null dates.

    Long gaps are counted but do not fail the audit.
    """
    metrics = {
        "repeated_dates": count_duplicated_values("dates"),
        "null_dates": count_where("dates", F.isnull),
        "null_values": count_where("values", F.isnull),
        "not_positive": count_where("values", _is_null_or_non_positive),
        "long_gaps": count_gaps("dates", WEEKEND_GAP_DAYS),
    }
    failure_cols = ["repeated_dates", "null_dates", "not_positive"]
    return _audit(lake, registry, FX, metrics, failure_cols, _make_export_transform(FX))


def audit_rates(lake: Lake, registry: DataFrame) -> AuditResult:
    """Check that rates have non-null, non-negative values and unique dates.

    Null dates are treated as equal, so two or more count as one duplicated date.
    """
    null_date_duplicates = (count_where("dates", F.isnull) > 1).cast("long")
    non_null_values = F.array_compact("values")
    metrics = {
        "repeated_dates": count_duplicated_values("dates") + null_date_duplicates,
        "null_values": count_where("values", F.isnull),
        "negative_values": count_where("values", lambda value: value < 0),
        "mean_rate": bind(non_null_values, array_mean),
        "min_rate": F.array_min("values"),
        "median_rate": bind(F.sort_array(non_null_values), median_of_sorted),
        "max_rate": F.array_max("values"),
    }
    failure_cols = ["repeated_dates", "null_values", "negative_values"]
    return _audit(
        lake, registry, RATE, metrics, failure_cols, _make_export_transform(RATE)
    )


def audit_inflation(lake: Lake, registry: DataFrame) -> AuditResult:
    """Check that inflation series have no duplicate months, null dates or null values.

    The export includes a rolling 12-month total, which is null until its 12-row window is full.
    """
    metrics = _monthly_failure_counts()
    return _audit(lake, registry, INFLATION, metrics, list(metrics), _with_annual_total)


def audit_activity(lake: Lake, registry: DataFrame) -> AuditResult:
    """Check that activity series have positive values and no duplicate months or null dates.

    The export includes month-over-month growth.
    """
    metrics = {
        **_monthly_failure_counts(),
        "not_positive": count_where("values", _is_null_or_non_positive),
    }
    return _audit(lake, registry, ACTIVITY, metrics, list(metrics), _with_growth)


def _audit(
    lake: Lake,
    registry: DataFrame,
    kind: SeriesKind,
    metrics: dict[str, Column],
    failure_cols: Sequence[str],
    export_transform: Callable[[DataFrame], DataFrame],
) -> AuditResult:
    """Compute `metrics` on each snapshot's `dates` and `values`, then write findings and exports.

    A snapshot passes if all `failure_cols` are 0.
    """
    is_readable = F.col("status").isin(USABLE_STATES)
    decoded = decode_latest_snapshots(
        filter_by_kind(registry, kind), lake.bronze.read()
    ).withColumns(
        {name: F.when(is_readable, F.col(name)) for name in ("dates", "values")}
    )
    audit_status = (
        F.when(F.col("status") == "missing", "missing")
        .when(F.col("dates").isNull(), "unreadable")
        .when(F.greatest(*failure_cols) == 0, "passed")
        .otherwise("failed")
    )
    audited = decoded.withColumns(metrics).select(
        "series_id",
        audit_status.alias("status"),
        F.array_size("dates").cast("long").alias("records"),
        *metrics,
        "observations",
    )
    with cached(audited):
        findings = lake.write_report(f"{kind.name}_audit", audited.drop("observations"))
        rows = explode_records(
            audited.filter(F.col("status") == "passed"), "observations", "series_id"
        )
        exported = lake.save(f"audited/{kind.name}", export_transform(rows))
    return AuditResult(findings, exported)


def _is_null_or_non_positive(value: Column) -> Column:
    return value.isNull() | (value <= 0)


def _monthly_failure_counts() -> dict[str, Column]:
    return {
        "repeated_months": count_duplicated_values(F.transform("dates", month_start)),
        "null_dates": count_where("dates", F.isnull),
        "null_values": count_where("values", F.isnull),
    }


def _make_export_transform(kind: SeriesKind) -> Callable[[DataFrame], DataFrame]:
    value = F.col("value").alias(kind.value_column)
    return lambda rows: rows.select("series_id", "obs_date", value)


def _month_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("month_start")


def _with_annual_total(rows: DataFrame) -> DataFrame:
    window = _month_window()
    return rows.withColumn("month_start", month_start("obs_date")).select(
        "series_id",
        "month_start",
        F.col("value").alias("inflation"),
        days_between(F.lag("month_start").over(window), "month_start").alias(
            "gap_days"
        ),
        round_half_even(moving_sum("value", window, 12, full_only=True), 2).alias(
            "inflation_12m"
        ),
    )


def _with_growth(rows: DataFrame) -> DataFrame:
    growth = percent_change("value", F.lag("value").over(_month_window()))
    return rows.withColumn("month_start", month_start("obs_date")).select(
        "series_id",
        "month_start",
        F.col("value").alias("activity"),
        round_half_even(growth, 2).alias("growth_mom_pct"),
    )


def fx_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates, nulls, non-positive quotes and gaps in the latest FX snapshots."""
    lake = Lake.for_run(spark, "fx_audit", start_from=data_dir)
    return audit_quotes(lake, read_table(spark, data_dir, "series_registry")).findings


def rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates, nulls, negatives and summary stats for the latest rate snapshots."""
    lake = Lake.for_run(spark, "rate_audit", start_from=data_dir)
    return audit_rates(lake, read_table(spark, data_dir, "series_registry")).findings


def inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inflation series that pass the audit, with totals over full 12-row windows."""
    lake = Lake.for_run(spark, "inflation_audit", start_from=data_dir)
    return audit_inflation(
        lake, read_table(spark, data_dir, "series_registry")
    ).exported


def activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw activity series that pass the audit, with month-over-month growth."""
    lake = Lake.for_run(spark, "activity_audit", start_from=data_dir)
    return audit_activity(lake, read_table(spark, data_dir, "series_registry")).exported
