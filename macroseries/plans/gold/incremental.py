"""Incrementally update the published tables, recomputing only the affected data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.dates import month_start
from macroseries.kinds import FX, KINDS, MARKET_KEYS
from macroseries.operators.asof import get_lookback_history
from macroseries.operators.evaluation import run_concurrently
from macroseries.operators.skew import KeyFilter, broadcast_if_small
from macroseries.operators.windows import (
    LONG_WINDOW_ROWS,
    date_ordered_window,
    expanding_window,
    unbounded_window,
)
from macroseries.plans.gold.daily import publish_daily_fact, with_daily_measures
from macroseries.plans.gold.monthly import (
    align_months,
    build_monthly_fact,
    with_monthly_measures,
)
from macroseries.plans.silver.loading import staged_rows, update_staging
from macroseries.plans.silver.upsert import latest_by_market, merge_observations
from macroseries.sources.inputs import (
    SERIES_PARTITIONS,
    filter_by_kind,
    read_series,
    read_table,
)
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable
from macroseries.sources.workspace import checkpoint

_KEY = [*MARKET_KEYS, "obs_date"]
_QUOTE_COLUMNS = [*_KEY, "value"]
# Enough calendar days to fill the long window for a market that is quoted on most weekdays.
_DEFAULT_LOOKBACK_DAYS = 2 * LONG_WINDOW_ROWS


def update_daily_fact(lake: Lake, quotes: DataFrame) -> None:
    """Upsert `quotes` into the daily fact table, with the same result as a full rebuild.

    A quote affects its own row and the rows whose long window includes it. Only those rows are
    replaced, and only their year partitions are rewritten. Lookback history comes from the fact
    table itself; older months are read only for new or sparsely quoted markets.
    """
    fact = lake.daily_fact.read()
    incoming = checkpoint(quotes.select(*_QUOTE_COLUMNS))
    if (min_date := incoming.agg(F.min("obs_date")).first()[0]) is None:
        return
    lookback_start = F.date_sub(F.lit(min_date), _DEFAULT_LOOKBACK_DAYS)
    is_recent = (F.col("year") >= F.year(lookback_start)) & (
        F.col("obs_date") >= lookback_start
    )
    history = get_lookback_history(fact, incoming, LONG_WINDOW_ROWS - 1, is_recent)
    row_num = F.col("row")
    window = date_ordered_window(MARKET_KEYS)
    changed_row_num = F.when(~F.col("value").eqNullSafe(F.col("stored")), row_num)
    recompute_input = (
        history.select(*_KEY, F.col("value").alias("stored"))
        .unionByName(incoming, allowMissingColumns=True)
        .repartition(*MARKET_KEYS)
        .groupBy(*_KEY)
        .agg(F.coalesce(F.max("value"), F.max("stored")), F.max("stored"))
        .toDF(*_QUOTE_COLUMNS, "stored")
        .withColumn("row", F.row_number().over(window))
        .withColumns(
            {
                "first_change": F.min(changed_row_num).over(unbounded_window(window)),
                "latest_change": F.max(changed_row_num).over(expanding_window(window)),
            }
        )
        .filter(row_num > F.col("first_change") - LONG_WINDOW_ROWS)
    )
    affected_rows = with_daily_measures(recompute_input).filter(
        row_num < F.col("latest_change") + LONG_WINDOW_ROWS
    )
    lake.daily_fact.upsert(checkpoint(affected_rows), _KEY)


def update_monthly_fact(lake: Lake, observations: DataFrame) -> None:
    """Update the monthly fact table for `observations`, which must already be in silver.

    Only the affected months are re-aggregated from silver. The other months of those markets come
    from the fact table itself, and only year partitions with changed rows are rewritten.
    """
    month_key = [*MARKET_KEYS, "month_start"]
    affected_months = checkpoint(
        observations.select(*MARKET_KEYS, month_start("obs_date"))
        .distinct()
        .toDF(*month_key)
    )
    kinds = F.explode(F.lit([kind.name for kind in KINDS])).alias("series_kind")
    partition_keys = lake.with_partition(
        affected_months.select(
            *MARKET_KEYS, kinds, F.col(month_key[1]).alias("obs_date")
        )
    )
    silver = lake.silver.read(lake.silver.partitions_of(partition_keys))
    month_lookup = broadcast_if_small(affected_months)
    aligned = align_months(
        silver.withColumn(month_key[1], month_start("obs_date")).join(
            month_lookup, month_key
        )
    )
    existing = KeyFilter(affected_months.select(*MARKET_KEYS).distinct()).matching(
        lake.monthly_fact.read()
    )
    other_months = existing.join(month_lookup, month_key, "left_anti").select(
        aligned.columns
    )
    recomputed = with_monthly_measures(other_months.union(aligned)).select(
        existing.columns
    )
    lake.monthly_fact.upsert(
        checkpoint(recomputed.exceptAll(existing)), [*month_key, "seq"]
    )


def apply_feed_updates(lake: Lake, feed: DataFrame, registry: DataFrame) -> None:
    """Apply the latest feed values to silver, staging and both fact tables of an existing lake."""
    # Propagate unchanged values too, since an earlier attempt may have failed after writing silver.
    merged = merge_observations(lake, latest_by_market(feed, registry))
    run_concurrently(
        lake.spark,
        partial(update_staging, lake, merged),
        partial(update_daily_fact, lake, filter_by_kind(merged, FX)),
        partial(update_monthly_fact, lake, merged),
    )


def republish_series(lake: Lake, series: DataFrame) -> None:
    """Sync staging and both fact tables with silver for `series` (`market_id`, `series_kind`).

    Only partitions with changed rows are rewritten. A table that has not been published yet
    is built for all markets.
    """
    silver = lake.silver.read()

    def republish_table(
        table: ParquetTable,
        transform: Callable[[DataFrame], DataFrame],
        affected_series: DataFrame,
    ) -> None:
        recluster = (
            table.partition_by != SERIES_PARTITIONS or not lake.silver.is_written()
        )
        if not table.is_written():
            table.overwrite(transform(silver), recluster)
        elif market_filter := KeyFilter(
            affected_series.select(*MARKET_KEYS, lake.bucket())
        ):
            table.replace(
                market_filter, transform(market_filter.matching(silver)), recluster
            )

    targets = [
        (lake.daily_fact, _build_daily_fact, filter_by_kind(series, FX)),
        (lake.monthly_fact, build_monthly_fact, series),
        *(
            (
                lake.staging.table(k),
                partial(staged_rows, kind=k),
                filter_by_kind(series, k),
            )
            for k in KINDS
        ),
    ]
    run_concurrently(
        lake.spark, *(partial(republish_table, *target) for target in targets)
    )


def _build_daily_fact(silver: DataFrame) -> DataFrame:
    return with_daily_measures(filter_by_kind(silver, FX))


def incremental_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily fact table, then upsert new and revised quotes from the feed."""
    lake = Lake.for_run(spark, "incremental_daily_fact")
    publish_daily_fact(lake, read_series(spark, data_dir, FX))
    registry = filter_by_kind(read_table(spark, data_dir, "series_registry"), FX)
    feed = read_table(spark, data_dir, "observation_feed")
    update_daily_fact(lake, latest_by_market(feed, registry))
    return lake.daily_fact.read()
