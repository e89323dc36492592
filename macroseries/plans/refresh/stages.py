"""Run individual refresh stages against an existing lake."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import KINDS
from macroseries.operators.evaluation import run_concurrently
from macroseries.plans.gold.quality import QUALITY_REPORT, FailureHandler, log_failures
from macroseries.plans.refresh.full import recorded_refresh
from macroseries.sources import files
from macroseries.sources.inputs import filter_by_kind
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable


def summarise_lake_tables(lake: Lake) -> DataFrame:
    """Return each table's row count and date range, plus failure counts for checked fact tables."""

    def read_dates(table: ParquetTable, date_col: str) -> DataFrame:
        if table.published and not table.is_written():
            return lake.spark.range(0).select(F.lit(None).cast("date"))
        return table.read().select(date_col)

    silver = lake.silver.read()
    dates_by_table = {
        "bronze": read_dates(lake.bronze, "snapshot_date"),
        **{
            kind.silver_table: filter_by_kind(silver, kind).select("obs_date")
            for kind in KINDS
        },
        **{
            kind.staging_table: read_dates(lake.staging.table(kind), "obs_date")
            for kind in KINDS
        },
        "daily_fx_fact": read_dates(lake.daily_fact, "obs_date"),
        "monthly_macro_fact": read_dates(lake.monthly_fact, "month_start"),
    }
    dfs = [
        df.toDF("day").withColumn("table_name", F.lit(name))
        for name, df in dates_by_table.items()
    ]
    if files.exists(lake.spark, lake.report_path(QUALITY_REPORT)):
        dfs.append(lake.read_report(QUALITY_REPORT).select("table_name", "failures"))
    table_names_df = lake.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dates_by_table))).alias("table_name"),
        F.lit(None).cast("long").alias("failures"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, table_names_df
    )
    return combined_df.groupBy("table_name").agg(
        F.count("day").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.sum("failures").alias("failures"),
    )


def run_single_stage(
    spark: SparkSession,
    data_dir: str,
    stages: tuple[str, ...] = ("load", "clean", "build", "test", "extract"),
    on_failure: FailureHandler = log_failures,
) -> DataFrame:
    """Run stages individually, in any order, and summarise every table after each run.

    Runs share only the persisted lake. A failed data quality check does not stop later runs.
    """
    lake = Lake.for_run(spark, "run_single_stage", start_from=data_dir)
    run_concurrently(spark, lake.bronze.store_initial, lake.silver.store_initial)
    summaries = []
    for run_number, stage in enumerate(stages, 1):
        refresh = recorded_refresh(
            Lake(spark, lake.root), data_dir, run_id=uuid.uuid4().hex
        )
        if failures := refresh.run_alone(stage):
            on_failure(failures)
        run_cols = F.lit(run_number).cast("long").alias("run_number"), F.lit(
            stage
        ).alias("stage")
        summaries.append(
            lake.write_report(
                f"stock_{run_number}",
                summarise_lake_tables(lake).select(*run_cols, "*"),
            )
        )
    return reduce(DataFrame.union, summaries)
