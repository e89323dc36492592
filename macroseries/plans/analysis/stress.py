"""FX stress analysis: stress days, episodes, breadth within blocs, and regime forecasts."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.regimes import (
    REGIMES,
    SHOCK_PCT,
    classify_regime,
    stress_flag,
)
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.windows import (
    date_ordered_window,
    expanding_window,
    unbounded_window,
    with_previous,
    with_run_number,
)
from macroseries.sources.inputs import read_series, read_table


def find_sharp_rises(quotes: DataFrame, threshold_pct: float = SHOCK_PCT) -> DataFrame:
    """Return the days on which a quote rose by strictly more than `threshold_pct`.

    This is narrower than the shock definition, which includes the threshold and covers falls.
    """
    return (
        with_previous(quotes, MARKET_KEYS)
        .filter(F.col("change_pct") > threshold_pct)
        .drop("gap_days")
    )


def find_stress_episodes(quotes: DataFrame, max_gap_rows: int = 4) -> DataFrame:
    """Group stress days separated by at most `max_gap_rows` non-stress quotes into episodes."""
    window = date_ordered_window(MARKET_KEYS)
    row_num = F.col("row")
    numbered = with_previous(quotes, MARKET_KEYS).withColumn(
        "row", F.row_number().over(window)
    )
    stress_days = numbered.filter(stress_flag("change_pct") == 1)
    gap_rows = row_num - F.lag(row_num).over(window) - 1
    peak = F.min(F.struct(-F.abs("change_pct"), "obs_date", "change_pct"))
    return (
        with_run_number(stress_days, window, gap_rows > max_gap_rows)
        .groupBy(*MARKET_KEYS, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            (F.max(row_num) - F.min(row_num) + 1).cast("long").alias("trading_days"),
            F.count_if(F.col("change_pct") > 0).alias("shocks_up"),
            F.count_if(F.col("change_pct") < 0).alias("shocks_down"),
            peak["obs_date"].alias("peak_date"),
            peak["change_pct"].alias("peak_change_pct"),
        )
        .drop("run")
    )


def measure_breadth(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the share of quoted markets in shock and the median change, per bloc and day.

    Markets are pre-aggregated into counts per change value. Changes have two decimals, so even the
    largest bloc reduces to a small daily histogram, from which the median is computed.
    """
    group_keys = ["bloc_id", "obs_date"]
    change = F.col("change_pct")
    count = F.col("count")
    members = markets.filter(F.col("bloc_id").isNotNull()).select(
        *MARKET_KEYS, "bloc_id"
    )
    changes = with_previous(quotes.join(members, MARKET_KEYS), MARKET_KEYS).filter(
        change.isNotNull()
    )
    window = Window.partitionBy(*group_keys).orderBy(change)
    median_offset = (
        F.sum(count).over(expanding_window(window))
        - F.sum(count).over(unbounded_window(window)) / 2
    )

    def count_markets_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        changes.groupBy(*group_keys, change)
        .count()
        .withColumn("past_middle", median_offset)
        .withColumn("middle", F.when(F.col("past_middle").between(0, count), change))
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("markets_quoted"),
            count_markets_where(change >= SHOCK_PCT).alias("shocks_up"),
            count_markets_where(change <= -SHOCK_PCT).alias("shocks_down"),
            (count_markets_where(stress_flag(change) == 1) / F.sum(count)).alias(
                "stress_share"
            ),
            round_half_away(F.avg("middle"), 3).alias("median_change_pct"),
        )
    )


def forecast_regimes(
    quotes: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Forecast regime probabilities `horizons` quotes ahead using a Markov chain per market.

    A regime with no observed outgoing transitions is treated as an absorbing state.
    """
    regime_names = F.lit(list(REGIMES))
    states = range(len(REGIMES))
    state = F.col("state")
    next_state = F.col("following")
    transitions = (
        with_previous(quotes, MARKET_KEYS)
        .withColumn(
            "state", F.array_position(regime_names, classify_regime("change_pct")) - 1
        )
        .withColumn("following", F.lead(state).over(date_ordered_window(MARKET_KEYS)))
    )

    def transition_probability(from_state: int, to_state: int) -> Column:
        probability = F.avg(
            F.when(state == from_state, (next_state == to_state).cast("double"))
        )
        return F.coalesce(probability, F.lit(float(from_state == to_state)))

    chains = transitions.groupBy(*MARKET_KEYS).agg(
        F.array(
            *[F.array(*[transition_probability(i, j) for j in states]) for i in states]
        ).alias("matrix"),
        F.max_by(state, "obs_date").alias("state"),
    )

    def apply_transition(probs: Column, _: Column) -> Column:
        matrix = F.col("matrix")
        return F.array(
            *[reduce(add, [probs[i] * matrix[i][j] for i in states]) for j in states]
        )

    initial_probs = F.array(*[(state == i).cast("double") for i in states])
    forecast_probs = F.aggregate(
        F.sequence(F.lit(1), "horizon"), initial_probs, apply_transition
    )
    return (
        chains.withColumn(
            "horizon", F.explode(F.lit(list(horizons)).cast("array<bigint>"))
        )
        .select(
            *MARKET_KEYS,
            "horizon",
            F.explode(F.map_from_arrays(regime_names, forecast_probs))
        )
        .withColumnsRenamed({"key": "regime", "value": "probability"})
    )


def fx_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a market's exchange rate rose by more than 2%."""
    return find_sharp_rises(read_series(spark, data_dir, FX))


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each market's stress days into episodes."""
    return find_stress_episodes(read_series(spark, data_dir, FX))


def bloc_stress_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily breadth of FX stress across the markets in each bloc."""
    return measure_breadth(
        read_series(spark, data_dir, FX), read_table(spark, data_dir, "markets")
    )


def regime_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of each FX regime 1, 5 and 20 trading days ahead."""
    return forecast_regimes(read_series(spark, data_dir, FX))
