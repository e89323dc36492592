"""Comovement of markets within a bloc, measured by the correlation of their daily returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.components import connected_components
from macroseries.operators.correlations import (
    TILE_SERIES,
    find_top_correlated,
    find_local_links,
    tile_series,
)
from macroseries.operators.skew import lookup_join
from macroseries.operators.windows import returns
from macroseries.sources.inputs import read_series, read_table
from macroseries.sources.workspace import checkpoint

# Minimum number of overlapping return dates required to compute a correlation.
MIN_COMMON_DAYS = 60


def _tile_returns(quotes: DataFrame, markets: DataFrame, tile_size: int) -> DataFrame:
    members = markets.select(*MARKET_KEYS, "bloc_id").dropna().toDF("id", "group")
    return tile_series(
        returns(quotes, MARKET_KEYS).toDF("id", "obs_date", "value"), members, tile_size
    )


def find_peers(
    quotes: DataFrame, markets: DataFrame, count: int = 3, tile_size: int = TILE_SERIES
) -> DataFrame:
    """Return each market's top `count` peers within its bloc, ranked by correlation of returns."""
    peers = find_top_correlated(
        _tile_returns(quotes, markets, tile_size), count, MIN_COMMON_DAYS
    )
    return peers.select(
        F.col("id").alias("market_id"),
        "position",
        F.col("partner").alias("peer_id"),
        F.col("common").alias("common_days"),
        "correlation",
    )


def find_correlated_groups(
    quotes: DataFrame,
    markets: DataFrame,
    threshold: float = 0.7,
    tile_size: int = TILE_SERIES,
) -> DataFrame:
    """Group markets into connected components, linked by correlations of at least `threshold`.

    `group_id` is the smallest market id in the group. `links` counts a market's direct neighbours.
    """
    tiled = _tile_returns(quotes, markets, tile_size)
    local_links = checkpoint(find_local_links(tiled, threshold, MIN_COMMON_DAYS))
    members = checkpoint(
        quotes.select(F.col("market_id").alias("id"))
        .distinct()
        .join(connected_components(local_links.select("id", "root")), "id", "left")
        .join(
            local_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .select("id", F.coalesce("root", "id"), F.zeroifnull("links"))
        .toDF(*MARKET_KEYS, "group_id", "links")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = lookup_join(members, group_sizes, ["group_id"])
    return members_with_size.select(*MARKET_KEYS, "group_id", "group_size", "links")


def fx_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top three peers within its bloc, ranked by correlation of FX returns."""
    return find_peers(
        read_series(spark, data_dir, FX), read_table(spark, data_dir, "markets")
    )


def fx_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets that are linked, directly or transitively, by correlated FX returns."""
    return find_correlated_groups(
        read_series(spark, data_dir, FX), read_table(spark, data_dir, "markets")
    )
