"""Approximate distinct counts of feed series and observations, using mergeable HLL sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.dates import calendar_date
from macroseries.plans.feed.records import OBSERVATION_KEY, valid_records
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_daily_coverage_sketches(feed: DataFrame) -> DataFrame:
    """Count valid rows and build HLL sketches of their series and observations per fetch date."""
    return (
        valid_records(feed)
        .groupBy(calendar_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("valid_rows"),
            F.hll_sketch_agg("series_id", _HLL_LG_CONFIG_K).alias("series"),
            F.hll_sketch_agg(F.xxhash64(*OBSERVATION_KEY), _HLL_LG_CONFIG_K).alias(
                "observations"
            ),
        )
    )


def estimate_coverage_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per day, per month and overall ('all')."""
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_count"),
            F.hll_sketch_estimate(F.hll_union_agg("observations")).alias(
                "observation_count"
            ),
        )
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and observations per day, per month and overall from sketches."""
    daily_sketches = build_daily_coverage_sketches(
        read_table(spark, data_dir, "observation_feed")
    )
    lake = Lake.for_run(spark, "approx_feed_coverage")
    return estimate_coverage_by_period(
        lake.save("summaries/daily_coverage", daily_sketches)
    )
