"""Column profiles per table and value distributions per series."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import FX, KINDS, MARKET_KEYS, SERIES_KEYS
from macroseries.operators.distributions import QUARTILES, TAILS, describe, describe_log
from macroseries.operators.quality import profile
from macroseries.plans.ticks.closes import filter_valid_ticks
from macroseries.sources.inputs import read_series, read_silver, read_table

PROFILED_TABLES = [
    "observation_feed",
    "fx_ticks",
    *(kind.silver_table for kind in KINDS),
]


def describe_quotes(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute exact tail percentiles per market and `grain`: 'daily' closes and 'tick' prices."""
    prices_df = filter_valid_ticks(ticks).withColumnRenamed("price", "value")
    stats_by_grain = {
        "daily": describe(quotes, MARKET_KEYS, TAILS),
        "tick": describe_log(prices_df, MARKET_KEYS, "tick_id", TAILS),
    }
    labelled_dfs = (
        df.select(
            *MARKET_KEYS, F.lit(grain).alias("grain"), *df.drop(*MARKET_KEYS).columns
        )
        for grain, df in stats_by_grain.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure and per-column value counts of the raw logs and silver tables."""
    profiles = (
        profile(name, read_table(spark, data_dir, name)) for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each series."""
    return describe(read_silver(spark, data_dir), SERIES_KEYS, QUARTILES)


def describe_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail percentiles of each market's daily closes and ticks."""
    ticks = read_table(spark, data_dir, "fx_ticks")
    return describe_quotes(read_series(spark, data_dir, FX), ticks)
