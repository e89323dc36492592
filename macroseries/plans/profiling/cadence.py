"""Gap analysis for consecutive observations in a series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.dates import WEEKEND_GAP_DAYS
from macroseries.kinds import FX, MARKET_KEYS, SERIES_KEYS
from macroseries.operators.ranking import top_rows
from macroseries.operators.windows import with_previous
from macroseries.sources.inputs import read_series, read_silver

_GAP_COLUMNS = ["obs_date", "previous_date", "gap_days", "value"]


def measure_cadence(silver: DataFrame) -> DataFrame:
    """Compute the min, max and modal gap in days per series, using the shortest mode on ties."""
    return (
        with_previous(silver, SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.min("gap_days").alias("min_gap"),
            F.max("gap_days").alias("max_gap"),
            F.mode("gap_days", deterministic=True).alias("usual_gap"),
        )
    )


def find_quote_gaps(
    quotes: DataFrame, threshold_days: int = WEEKEND_GAP_DAYS
) -> DataFrame:
    """Return quotes that follow a gap longer than `threshold_days`, with the gap count per market."""
    gaps_df = with_previous(quotes, MARKET_KEYS).filter(
        F.col("gap_days") > threshold_days
    )
    gap_count = F.count("*").over(Window.partitionBy(*MARKET_KEYS))
    return gaps_df.select(*MARKET_KEYS, *_GAP_COLUMNS, gap_count.alias("market_gaps"))


def find_longest_gaps(quotes: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` longest gaps per market, breaking ties by earliest date."""
    longest_gaps_df = top_rows(
        find_quote_gaps(quotes), MARKET_KEYS, [F.desc("gap_days"), "obs_date"], count
    )
    return longest_gaps_df.select(*MARKET_KEYS, "position", *_GAP_COLUMNS)


def cadence_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and modal gap between observations for each series."""
    return measure_cadence(read_silver(spark, data_dir))


def long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each market's quotes that are longer than a regular weekend."""
    return find_quote_gaps(read_series(spark, data_dir, FX))


def top_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest gaps in each market's quotes."""
    return find_longest_gaps(read_series(spark, data_dir, FX))
