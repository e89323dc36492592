"""Regression models fitted across all markets with Spark ML and scored as column expressions.

Features must be non-null numeric columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.sources.workspace import checkpoint

# Train/test split date: models are trained on earlier data and tested on the rest.
DEFAULT_TEST_START = date(2024, 1, 1)

# Minimal L2 regularisation, to ensure a unique solution with collinear features or separable classes.
_RIDGE = 1e-4
# Round coefficients to remove floating-point noise from Spark's non-deterministic summation order.
_COEFFICIENT_DECIMALS = 8


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> Column:
    """Fit a linear regression and return its prediction of `target`, or 0 if `train_df` is empty."""
    if train_df.isEmpty():
        return F.lit(0.0)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE)
    return _score(
        estimator.fit(_with_features_and_label(train_df, feature_cols, target)),
        feature_cols,
    )


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior: float,
    bin_width: float = 0.1,
) -> Column:
    """Fit a logistic regression and return P(`label_col` = 1), or `prior` if `train_df` is empty.

    The solver makes dozens of passes over its input, so the features are first binned by
    `bin_width` and aggregated into weighted rows, whose number does not grow with the data.
    """
    binned_features = [
        (F.rint(F.col(name) / bin_width) * bin_width).alias(name)
        for name in feature_cols
    ]
    binned_df = checkpoint(train_df.groupBy(*binned_features, label_col).count())
    if binned_df.isEmpty():
        return F.lit(prior)
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-4, weightCol="count")
    log_odds = _score(
        estimator.fit(
            _with_features_and_label(binned_df, feature_cols, F.col(label_col))
        ),
        feature_cols,
    )
    return 1.0 / (1.0 + F.exp(-log_odds))


def _with_features_and_label(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*feature_cols))
    return df.withColumns({"features": vector, "label": label.cast("double")})


def _score(model: Model, feature_cols: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    intercept = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)), intercept
    )
