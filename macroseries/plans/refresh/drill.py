"""Recovery drills that simulate crashes and failed writes on the storage used by real runs.

Each drill uses an isolated lake. Every restart recreates its objects, as a new process would,
so state from earlier attempts is recovered only from storage.
"""

from contextlib import suppress
from dataclasses import fields
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.kinds import FX, KINDS, MARKET_KEYS
from macroseries.operators.evaluation import run_concurrently
from macroseries.plans.bronze.fetching import DEFAULT_RUN_DAY
from macroseries.plans.gold.daily import with_daily_measures
from macroseries.plans.gold.monthly import build_monthly_fact
from macroseries.plans.gold.quality import (
    FailureHandler,
    read_failed_checks,
    log_failures,
)
from macroseries.plans.refresh.full import Refresh, recorded_refresh, republish
from macroseries.plans.silver.loading import staged_rows
from macroseries.plans.silver.retention import trim_to_lookback
from macroseries.sources.inputs import filter_by_kind, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable
from macroseries.sources.workspace import checkpoint, new_run_folder


class SimulatedCrash(BaseException):
    """Simulates process termination. Like an interrupt, it bypasses the retry logic."""


class StoppingTable(ParquetTable):
    """A table that simulates a crash after writing the files for about half of the markets."""

    @classmethod
    def of(cls, table: ParquetTable) -> "StoppingTable":
        """Return a copy of `table` that crashes mid-write."""
        return cls(*(getattr(table, field.name) for field in fields(table)))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows.filter(F.hash(*MARKET_KEYS) > 0))

    def _mark_complete(self, version: int) -> None:
        raise SimulatedCrash


def simulate_restarts(spark: SparkSession, data_dir: str, lake_root: str) -> Lake:
    """Run a refresh to completion, interrupting it during the silver write and after staging."""

    def create_refresh() -> Refresh:
        return recorded_refresh(
            Lake(spark, lake_root, start_from=data_dir), data_dir, run_id="drill"
        )

    first_attempt = create_refresh()
    first_attempt.lake.silver = StoppingTable.of(first_attempt.lake.silver)
    with suppress(SimulatedCrash):
        first_attempt.run()
    create_refresh().run_through("load")
    final_attempt = create_refresh()
    final_attempt.run()
    return final_attempt.lake


def rehearse_reload(
    table: ParquetTable, rows: DataFrame, day: str, measure: str
) -> DataFrame:
    """Simulate a failed reload, retry it, and summarise what SQL readers see after each attempt."""

    def summarise_table(phase: str) -> DataFrame:
        grouped = table.read_by_name().groupBy(
            F.lit(phase).alias("phase"),
            F.lit(table.sql_name.table).alias("table_name"),
            *MARKET_KEYS,
        )
        return checkpoint(
            grouped.agg(
                F.count("*").alias("row_count"),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
                round_half_away(F.sum(measure), 6).alias("total"),
            )
        )

    with suppress(SimulatedCrash):
        StoppingTable.of(table).overwrite(rows)
        raise RuntimeError(f"The failed write of {table.path} was not reported.")
    after_failure_df = summarise_table("failed")
    table.overwrite(rows)
    return after_failure_df.union(summarise_table("reloaded"))


def refresh_after_stop(
    spark: SparkSession, data_dir: str, on_failure: FailureHandler = log_failures
) -> DataFrame:
    """Interrupt a full refresh twice, resume it each time, and return the published daily fact table."""
    lake = simulate_restarts(
        spark, data_dir, new_run_folder(spark, "refresh_after_stop")
    )
    if failures := read_failed_checks(lake):
        on_failure(failures)
    return lake.daily_fact.read()


def reload_without_outage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Apply retention, fail and retry each staging and fact reload, and report what readers see."""
    lake = Lake.for_run(spark, "reload_without_outage", start_from=data_dir)
    republish(lake)
    trim_to_lookback(lake, read_table(spark, data_dir, "series_registry"), as_of)

    def simulate_reloads(
        *reload_specs: tuple[ParquetTable, DataFrame, str, str]
    ) -> list[DataFrame]:
        return run_concurrently(
            spark, *(partial(rehearse_reload, *spec) for spec in reload_specs)
        )

    silver = lake.silver.read()
    staging_summaries = simulate_reloads(
        *(
            (
                lake.staging.table(kind),
                staged_rows(silver, kind),
                "obs_date",
                kind.value_column,
            )
            for kind in KINDS
        )
    )
    staged_df = lake.staging.read_long()
    fact_summaries = simulate_reloads(
        (
            lake.daily_fact,
            with_daily_measures(filter_by_kind(staged_df, FX)),
            "obs_date",
            "ma_30",
        ),
        (
            lake.monthly_fact,
            build_monthly_fact(staged_df),
            "month_start",
            "inflation_12m",
        ),
    )
    return reduce(DataFrame.union, staging_summaries + fact_summaries)
