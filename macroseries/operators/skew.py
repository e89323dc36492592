"""Data skew handling: heavy key detection and size-based selection of broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAVY_KEY_ROWS_SETTING = "spark.macroseries.heavyKeyRows"
BROADCAST_ROWS_SETTING = "spark.macroseries.broadcastRows"

_DEFAULT_HEAVY_KEY_ROWS = 250_000
_DEFAULT_BROADCAST_ROWS = 1_000_000
# Expected number of sampled rows for a key at the threshold. A key of twice that size is missed
# with probability below 1e-14.
_SAMPLED_ROWS_AT_LIMIT = 100
# Caps the number of heavy keys. Any key beyond the cap holds less than 1/100,000 of the rows,
# which is no more than one task's share under even partitioning.
_MAX_HEAVY_KEYS = 100_000
_MAX_LISTED_KEYS = 100


def get_heavy_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered heavy."""
    return int(spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(_DEFAULT_HEAVY_KEY_ROWS)))


def find_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the heavy keys of `rows` as a broadcastable DataFrame, or None if there are none.

    Row counts are estimated from a sample. The estimate only affects which plan processes a key's
    rows, and every plan gives the same result.
    """
    spark = rows.sparkSession
    threshold = get_heavy_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    heavy_keys = key_counts.filter(F.col("count") > threshold * fraction)
    top_keys = heavy_keys.orderBy(F.desc("count")).limit(_MAX_HEAVY_KEYS).toArrow()
    return (
        spark.createDataFrame(top_keys, key_counts.schema).drop("count")
        if len(top_keys)
        else None
    )


def split_by_keys(
    rows: DataFrame, heavy_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key is not in `heavy_keys` and those whose key is."""
    keys_df = F.broadcast(heavy_keys)
    return rows.join(keys_df, heavy_keys.columns, "left_anti"), rows.join(
        keys_df, heavy_keys.columns, "semi"
    )


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table (a few small columns)."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Count the rows of a narrow table and return whether it is small enough to broadcast."""
    return df.count() <= broadcast_rows(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it fits; otherwise leave it for a shuffle join.

    Without the hint, Spark learns the size of a computed table only after it has already shuffled
    the large side of the join.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


class KeyFilter:
    """Filters DataFrames against a narrow table of keys, which is counted only once.

    Rows are matched on the columns they share with the key table.
    """

    def __init__(self, keys_df: DataFrame):
        self._count = keys_df.count()
        self._listed = keys_df.collect() if self._count <= _MAX_LISTED_KEYS else None
        can_broadcast = self._count <= broadcast_rows(keys_df.sparkSession)
        self._table = F.broadcast(keys_df) if can_broadcast else keys_df

    def __bool__(self) -> bool:
        return self._count > 0

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys.

        Small key sets are also pushed down as filters, so the scan can prune partitions and row groups.
        """
        if self._listed is not None:
            for name in self._shared(rows):
                rows = rows.filter(
                    F.col(name).isin({key[name] for key in self._listed})
                )
            if len(self._shared(rows)) == 1:
                return rows
        return rows.join(self._table, self._shared(rows), "semi").select(rows.columns)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        return rows.join(self._table, self._shared(rows), "anti").select(rows.columns)

    def _shared(self, rows: DataFrame) -> list[str]:
        return [name for name in self._table.columns if name in rows.columns]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow lookup table with one row per key, avoiding skew from heavy keys.

    The lookup is broadcast if its row count is small enough. Otherwise only its rows for the heavy
    keys of `df` are broadcast, and the rest use a shuffle join. `how` is "inner", "left" or "semi".
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    heavy_keys = find_heavy_keys(df, keys)
    if heavy_keys is None:
        return df.join(lookup, keys, how)
    light_df, heavy_df = split_by_keys(df, heavy_keys)
    light_lookup, heavy_lookup = split_by_keys(lookup, heavy_keys)
    return light_df.join(light_lookup, keys, how).unionByName(
        heavy_df.join(F.broadcast(heavy_lookup), keys, how)
    )
