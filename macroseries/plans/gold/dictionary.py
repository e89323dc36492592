"""Build a data dictionary for the published fact tables from catalog metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.plans.gold.quality import publish_facts
from macroseries.sources.inputs import read_silver
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import new_run_folder


def describe_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per table column with its catalog metadata, row count and non-null count."""
    table = spark.catalog.getTable(table_name)
    entries = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType).alias("type_name"),
            F.lit(column.isPartition).alias("partitioned"),
            F.lit(table.description).cast("string").alias("table_description"),
            F.lit(column.description).cast("string").alias("column_description"),
            F.count("*").alias("row_count"),
            F.count(column.name).alias("non_null"),
        )
        for column in spark.catalog.listColumns(table_name)
    ]
    return (
        spark.table(table_name)
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
    )


def publish_gold_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish both fact tables to the catalog with comments, and return their data dictionary."""
    lake = Lake(spark, new_run_folder(spark, "publish_gold_catalog"), database=database)
    publish_facts(lake, read_silver(spark, data_dir))
    daily, monthly = (describe_table(spark, str(fact.sql_name)) for fact in lake.facts)
    return daily.union(monthly)
