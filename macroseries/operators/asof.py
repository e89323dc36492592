"""As-of joins: enrich each row with the values known as of its date."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.kinds import MARKET_KEYS
from macroseries.operators.ranking import first_row, latest_rows
from macroseries.operators.skew import KeyFilter, broadcast_if_small
from macroseries.operators.windows import expanding_window
from macroseries.sources.workspace import checkpoint


def asof_join_ranked(
    rows: DataFrame,
    date_col: str,
    facts: DataFrame,
    keys: Sequence[str],
    known_from: Column,
    fact: Column,
) -> DataFrame:
    """Add `known`: the maximum `fact` with the same key and `known_from` on or before `date_col`.

    `fact` is a struct ranked by its leading fields; `known` is null if no fact is available yet.
    A union and a date-ordered window replace the join, which avoids row fan-out. Reduce both
    inputs to one row per key and day first, so that the date range bounds each window partition.
    """
    dated_facts = facts.select(*keys, known_from.alias(date_col), fact.alias("_fact"))
    timeline = rows.unionByName(dated_facts, allowMissingColumns=True)
    is_left_row = F.col("_fact").isNull()
    window = expanding_window(Window.partitionBy(*keys).orderBy(date_col, is_left_row))
    return (
        timeline.withColumn("known", F.max("_fact").over(window))
        .filter(is_left_row)
        .drop("_fact")
    )


def prune_asof_history(
    series: DataFrame, keys: Sequence[str], cutoff: datetime.date
) -> DataFrame:
    """Return each series' rows on or after `cutoff`, plus its latest row before it.

    An as-of join on later dates can only match these rows, so older history need not be shuffled.
    """
    is_before_cutoff = F.col("obs_date") < cutoff
    latest_before_cutoff = first_row(
        series.filter(is_before_cutoff), keys, [F.desc("obs_date")]
    )
    return series.filter(~is_before_cutoff).unionByName(latest_before_cutoff)


def get_lookback_history(
    series: DataFrame, changes: DataFrame, lookback: int, is_recent: Column
) -> DataFrame:
    """Return each changed market's history from at least `lookback` rows before its first change.

    `is_recent` must select all rows since a cutoff date that precedes every change, and should be
    a predicate on partition columns. Older rows are read only for markets with too few recent ones.
    """
    start_dates = changes.groupBy(*MARKET_KEYS).agg(F.min("obs_date").alias("_start"))
    recent = series.filter(is_recent).join(broadcast_if_small(start_dates), MARKET_KEYS)
    lookback_counts = (
        recent.filter(F.col("obs_date") < F.col("_start")).groupBy(*MARKET_KEYS).count()
    )
    incomplete_markets = start_dates.join(
        lookback_counts.filter(F.col("count") >= lookback), MARKET_KEYS, "left_anti"
    )
    older = KeyFilter(checkpoint(incomplete_markets.select(*MARKET_KEYS))).matching(
        series.filter(~is_recent)
    )
    return recent.drop("_start").unionByName(
        latest_rows(older, MARKET_KEYS, lookback).drop("position")
    )
