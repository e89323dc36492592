"""Data quality checks for the published fact tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.evaluation import run_concurrently
from macroseries.operators.quality import Check, run_checks
from macroseries.plans.gold.daily import publish_daily_fact
from macroseries.plans.gold.monthly import publish_monthly_fact
from macroseries.sources import files
from macroseries.sources.inputs import filter_by_kind, read_silver
from macroseries.sources.lake import Lake

DAILY_CHECKS = [
    Check("unique", "obs_date"),
    Check("not_null", "obs_date"),
    Check("not_null", "value"),
]
MONTHLY_CHECKS = [Check("unique", "month_start"), Check("not_null", "month_start")]
QUALITY_REPORT = "gold_quality"

# Callback that receives one message per failed check, so the job can still return its report.
FailureHandler = Callable[[list[str]], None]

_log = logging.getLogger(__name__)


class DataTestsFailed(Exception):
    """Raised when the fact tables were published but at least one data quality check failed."""


def log_failures(failures: list[str]) -> None:
    """Log each failed check as a warning."""
    for message in failures:
        _log.warning(message)


def raise_failures(failures: list[str]) -> None:
    """Raise `DataTestsFailed` listing the failed checks."""
    raise DataTestsFailed("; ".join(failures))


def publish_facts(lake: Lake, silver: DataFrame) -> None:
    """Rebuild the two independent fact tables concurrently from long-format silver data."""
    run_concurrently(
        lake.spark,
        lambda: publish_daily_fact(lake, filter_by_kind(silver, FX)),
        lambda: publish_monthly_fact(lake, silver),
    )


def check_facts(lake: Lake) -> DataFrame:
    """Run all checks on the published fact tables, then write and return the report.

    A failure does not stop the other checks or roll back a table. Failures are listed in a
    `_FAILED` marker file in the report directory, which marks the run as failed; see
    `read_failed_checks`.
    """
    daily_fact = lake.daily_fact.read()
    monthly_fact = lake.monthly_fact.read()
    daily_results = run_checks("daily_fx_fact", daily_fact, MARKET_KEYS, DAILY_CHECKS)
    monthly_results = run_checks(
        "monthly_macro_fact", monthly_fact, MARKET_KEYS, MONTHLY_CHECKS
    )
    report = lake.write_report(
        QUALITY_REPORT, daily_results.unionByName(monthly_results)
    )
    failures = "\n".join(
        f"{row.table_name}.{row.column_name} fails '{row.check_name}' {row.failures} time(s)"
        for row in report.filter(~F.col("passed")).collect()
    )
    if failures:
        files.write_marker(lake.spark, _failure_marker_path(lake), failures)
    return report


def read_failed_checks(lake: Lake) -> list[str]:
    """Return one message per check that failed in the most recent quality run."""
    return (
        files.read_marker(lake.spark, _failure_marker_path(lake)) or ""
    ).splitlines()


def _failure_marker_path(lake: Lake) -> str:
    return f"{lake.report_path(QUALITY_REPORT)}/_FAILED"


def gold_quality_report(
    spark: SparkSession, data_dir: str, on_failure: FailureHandler = log_failures
) -> DataFrame:
    """Publish both fact tables and run their five data quality checks.

    Failures appear as rows with `passed` set to false and are passed to `on_failure`.
    """
    lake = Lake.for_run(spark, "gold_quality_report")
    publish_facts(lake, read_silver(spark, data_dir))
    report = check_facts(lake)
    if failures := read_failed_checks(lake):
        on_failure(failures)
    return report
