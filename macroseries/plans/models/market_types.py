"""Market clustering by exchange-rate volatility, policy rate and inflation."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.statistics import has_variance
from macroseries.kinds import FX, INFLATION, MARKET_KEYS, RATE, SERIES_KEYS
from macroseries.operators.evaluation import run_concurrently
from macroseries.operators.resample import when_kind
from macroseries.operators.windows import returns
from macroseries.sources.inputs import filter_by_kind, read_silver
from macroseries.sources.workspace import checkpoint

_FEATURE_KINDS = {
    "typical_move": FX,
    "typical_rate": RATE,
    "typical_inflation": INFLATION,
}


def compute_median_features(silver: DataFrame) -> DataFrame:
    """Compute the exact median absolute return, rate and inflation for markets with all three."""
    abs_returns_df = returns(filter_by_kind(silver, FX), SERIES_KEYS).withColumn(
        "value", F.abs("return_pct")
    )
    levels_df = filter_by_kind(silver, RATE, INFLATION)
    values_df = abs_returns_df.select(*SERIES_KEYS, "value").unionByName(
        levels_df.select(*SERIES_KEYS, "value")
    )
    medians = [
        F.median(when_kind(kind)).alias(name) for name, kind in _FEATURE_KINDS.items()
    ]
    return values_df.groupBy(*MARKET_KEYS).agg(*medians).dropna()


def cluster_markets(
    silver: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return each market's median features and its `cluster` from k-means on the standardised features.

    K-means finds a local optimum, so it runs to convergence from `num_inits` seeds and keeps the
    model with the lowest training cost. Clusters are numbered by ascending centroid coordinate sum.
    """
    markets_df = checkpoint(
        compute_median_features(silver).sortWithinPartitions(*MARKET_KEYS)
    )
    num_markets, means, stddevs = markets_df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in _FEATURE_KINDS]),
        F.array(
            *[F.when(has_variance(name), F.stddev_pop(name)) for name in _FEATURE_KINDS]
        ),
    ).first()
    if not num_markets:
        return markets_df.withColumn("cluster", F.lit(0).cast("long"))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(_FEATURE_KINDS, means, stddevs)
    ]
    features_df = markets_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    fit_tasks = [
        partial(
            KMeans(
                k=num_clusters, seed=seed, initSteps=3, maxIter=100, solver="row"
            ).fit,
            features_df,
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(silver.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_ranks = (
        np.sum(best_model.clusterCenters(), axis=1).argsort().argsort().tolist()
    )
    cluster = F.lit(cluster_ranks)[F.col("prediction")].cast("long").alias("cluster")
    return best_model.transform(features_df).select(*markets_df.columns, cluster)


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into four clusters by volatility, policy rate and inflation."""
    return cluster_markets(read_silver(spark, data_dir, FX, RATE, INFLATION))
