"""Per-group statistics of `value`: count, mean, standard deviation, min, max and exact percentiles.

The percentile at fraction p is the sorted value at position p * (n - 1), interpolated linearly.
`percentiles` maps each output column name to its fraction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.statistics import sample_stddev
from macroseries.operators.long_series import with_position
from macroseries.operators.skew import find_heavy_keys, split_by_keys

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TAILS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def describe(
    rows: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute statistics for groups of bounded size, such as series with one row per date."""
    percentile_values = F.percentile("value", list(percentiles.values()))
    return _summarise(
        rows,
        keys,
        [percentile_values[i].alias(name) for i, name in enumerate(percentiles)],
    )


def describe_log(
    log_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute statistics for groups of any size, deduplicating on `keys`, `id_col` and `value`.

    Spark's exact percentile holds a group's values in one task's memory. Heavy keys use a
    distributed sort instead, and their percentiles are looked up by position.
    """
    log_df = log_df.select(*keys, id_col, "value")
    heavy_keys = find_heavy_keys(log_df, keys)
    if heavy_keys is None:
        return describe(log_df.repartition(*keys).distinct(), keys, percentiles)
    light_rows, heavy_rows = split_by_keys(log_df, heavy_keys)
    ranked = with_position(heavy_rows.distinct(), keys, ["value", id_col])
    percentile_exprs = [
        _interpolate_percentile(fraction).alias(name)
        for name, fraction in percentiles.items()
    ]
    return describe(
        light_rows.repartition(*keys).distinct(), keys, percentiles
    ).unionByName(_summarise(ranked, keys, percentile_exprs))


def _interpolate_percentile(fraction: float) -> Column:
    rank = (F.col("series_rows") - 1) * fraction
    lower = F.max(F.when(F.col("position") == F.floor(rank), F.col("value")))
    upper = F.max(F.when(F.col("position") == F.ceil(rank), F.col("value")))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def _summarise(
    rows: DataFrame, keys: Sequence[str], percentile_exprs: list[Column]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean_value"),
        sample_stddev("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        *percentile_exprs,
        F.max("value").alias("max_value"),
    )
