"""FX risk metrics: volatility, value at risk (VaR) and return percentiles across all markets."""

import math
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.dates import month_start
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.resample import with_periods
from macroseries.operators.sequences import map_sequences
from macroseries.operators.windows import returns, with_exponential_mean, with_previous
from macroseries.sources.inputs import read_series
from macroseries.sources.lake import Lake

# Standard decay factor for the exponentially weighted variance of daily returns.
DAILY_DECAY = 0.94

VAR_CONFIDENCE = 0.99

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_95 = 3.841459
_POOLED_TAILS = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.15% and uses roughly 50 KB.
_SKETCH_SIZE = 2048
_FRAMES_PER_BATCH = 4096


def with_ewma_volatility(quotes: DataFrame, decay: float = DAILY_DECAY) -> DataFrame:
    """Compute returns and add `volatility`, the square root of the EWMA of squared returns."""
    squared = F.col("return_pct") * F.col("return_pct")
    variances = with_exponential_mean(
        returns(quotes, MARKET_KEYS), MARKET_KEYS, "variance", squared, decay
    )
    return variances.withColumn("volatility", F.sqrt("variance")).drop("variance")


def preceding_percentile(
    values: np.ndarray, rows: int, fraction: float
) -> list[np.ndarray]:
    """Compute the exact rolling percentile of the preceding `rows` values in each column.

    Positions with fewer than `rows` preceding values are NaN.
    """
    result = np.full_like(values, np.nan)
    rank = (rows - 1) * fraction
    lower_idx = math.floor(rank)
    upper_idx = math.ceil(rank)
    batch_size = max(1, _FRAMES_PER_BATCH // values.shape[1])
    for start in range(rows, len(values), batch_size):
        stop = min(start + batch_size, len(values))
        frames = sliding_window_view(
            values[start - rows : stop - 1], rows, axis=0
        ).copy()
        frames.sort()
        delta = frames[..., upper_idx] - frames[..., lower_idx]
        result[start:stop] = frames[..., lower_idx] + (rank - lower_idx) * delta
    return [result]


def backtest_value_at_risk(quotes: DataFrame, lookback_rows: int = 250) -> DataFrame:
    """Compare each change with the 99th percentile of the preceding `lookback_rows` changes.

    Window frames are sorted in NumPy because Spark's percentile rebuilds a hash table per frame.
    """
    changes = with_previous(quotes, MARKET_KEYS).filter(F.col("change_pct").isNotNull())
    compute_var = partial(
        preceding_percentile, rows=lookback_rows, fraction=VAR_CONFIDENCE
    )
    return (
        map_sequences(
            changes, MARKET_KEYS, "obs_date", "change_pct", compute_var, ["var_99"]
        )
        .filter(F.col("var_99").isNotNull())
        .withColumn("var_99", round_half_away("var_99", 4))
        .withColumn("breach", F.col("change_pct") > F.col("var_99"))
    )


def run_kupiec_test(backtest: DataFrame) -> DataFrame:
    """Test whether each market's breach rate is consistent with a 99% VaR.

    Uses Kupiec's proportion-of-failures test at the 5% significance level. The `verdict` is
    'sound' if the test passes; otherwise it reports the VaR as 'too_low' or 'too_high'.
    """
    days = F.col("days")
    breaches = F.col("breaches")
    likelihood_ratio = F.col("likelihood_ratio")

    def lr_term(observed: Column, prob: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.ln(observed / (days * prob))
        ).otherwise(0.0)

    breach_prob = 1 - VAR_CONFIDENCE
    verdict = (
        F.when(likelihood_ratio <= _CHI_SQUARED_95, "sound")
        .when(breaches > days * breach_prob, "too_low")
        .otherwise("too_high")
    )
    return (
        backtest.groupBy(*MARKET_KEYS)
        .agg(F.count("*").alias("days"), F.count_if("breach").alias("breaches"))
        .withColumn(
            "likelihood_ratio",
            lr_term(breaches, breach_prob) + lr_term(days - breaches, 1 - breach_prob),
        )
        .withColumn("verdict", verdict)
    )


def build_monthly_return_sketches(quotes: DataFrame) -> DataFrame:
    """Aggregate returns across all markets into a count and a mergeable KLL sketch per month."""
    return (
        returns(quotes, MARKET_KEYS)
        .groupBy(month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("return_pct", _SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_return_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly return percentiles using only the monthly sketches."""
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(_POOLED_TAILS.values()))
    )
    return (
        with_periods(sketches, ["month", "year"])
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            *[estimates[i].alias(p) for i, p in enumerate(_POOLED_TAILS)]
        )
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's EWMA volatility, which reacts faster than a fixed-window estimate."""
    return with_ewma_volatility(read_series(spark, data_dir, FX))


def fx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily 99% VaR for exchange rate increases, based on the previous 250 changes."""
    return backtest_value_at_risk(read_series(spark, data_dir, FX))


def value_at_risk_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kupiec test on each market's 99% VaR backtest."""
    return run_kupiec_test(fx_value_at_risk(spark, data_dir))


def approx_change_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches of all markets' daily returns and estimate percentiles by month and year."""
    sketches = build_monthly_return_sketches(read_series(spark, data_dir, FX))
    lake = Lake.for_run(spark, "approx_change_tails")
    return estimate_return_percentiles(lake.save("summaries/monthly_returns", sketches))
