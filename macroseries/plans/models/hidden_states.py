"""Calm and turbulent volatility regimes estimated from each market's returns, without fixed thresholds.

The model is a two-state hidden Markov model (HMM) with zero-mean Gaussian emissions.
It is fitted per market by expectation maximisation (Baum-Welch). With two states, the forward and
backward passes each reduce to one ratio per day, so no rescaling is needed.

The NumPy functions operate on arrays of shape (days, markets).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.sequences import map_sequences
from macroseries.operators.windows import returns
from macroseries.sources.inputs import read_series

_OUTPUT_COLUMNS = [
    "p_turbulent",
    "p_turbulent_known",
    "calm_volatility",
    "turbulent_volatility",
]
# Initial parameters, also used as a weak prior: the state variances as multiples of the
# market's overall variance, and the expected state duration in days.
_INITIAL_VARIANCES = np.array([[0.5], [2.5]])
_INITIAL_STATE_DURATION_DAYS = 20.0
DEFAULT_OUTLIER_CAP = 9.0
_MIN_VARIANCE = 1e-10
_MAX_LOG_RATIO = 50.0
_SEQUENTIAL_SCAN_MIN_MARKETS = 256


def fit_states(
    changes: np.ndarray,
    iterations: int,
    outlier_cap: float | None = DEFAULT_OUTLIER_CAP,
) -> list[np.ndarray]:
    """Fit the HMM and return a (days, markets) array for each of `_OUTPUT_COLUMNS`."""
    observed = ~np.isnan(changes)
    cap = (outlier_cap or 0) * np.nanpercentile(changes**2, 95, axis=0)
    squared_returns = np.minimum(
        np.nan_to_num(changes) ** 2, np.where(cap > 0, cap, np.inf)
    )
    prior_variances = _INITIAL_VARIANCES * np.maximum(
        squared_returns.sum(0) / observed.sum(0), _MIN_VARIANCE
    )
    variances, exit_probs = prior_variances, np.full_like(
        prior_variances, 1 / _INITIAL_STATE_DURATION_DAYS
    )
    for _ in range(iterations):
        p_turbulent, _, transitions = _forward_backward(
            _likelihood_ratios(squared_returns, observed, variances), exit_probs
        )
        weights = np.stack([1 - p_turbulent, p_turbulent]) * observed
        variances = ((weights * squared_returns).sum(1) + prior_variances) / (
            weights.sum(1) + 1
        )
        occupancy = (weights[:, :-1] * observed[1:]).sum(1)
        exit_probs = ((transitions * observed[1:]).sum(1) + 1) / (
            occupancy + _INITIAL_STATE_DURATION_DAYS
        )
        state_order = variances.argsort(0)
        variances = np.take_along_axis(variances, state_order, 0)
        exit_probs = np.take_along_axis(exit_probs, state_order, 0)
    p_turbulent, p_filtered, _ = _forward_backward(
        _likelihood_ratios(squared_returns, observed, variances), exit_probs
    )
    return [
        p_turbulent,
        p_filtered,
        *(np.broadcast_to(v, changes.shape) for v in np.sqrt(variances)),
    ]


def _likelihood_ratios(
    squared_returns: np.ndarray, observed: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute the turbulent-to-calm emission likelihood ratio for each return."""
    calm_var, turbulent_var = variances
    log_ratio = (
        np.log(calm_var / turbulent_var)
        + squared_returns * (1 / calm_var - 1 / turbulent_var)
    ) / 2
    return np.exp(np.minimum(log_ratio, _MAX_LOG_RATIO) * observed)


def _forward_backward(
    emission_ratios: np.ndarray, exit_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the smoothed and filtered turbulent-state probabilities and the transition posteriors."""
    (p_to_turbulent, p_to_calm), (p_stay_calm, p_stay_turbulent) = (
        exit_probs,
        1 - exit_probs,
    )

    def build_coefficients(
        ratios: np.ndarray, p_in: np.ndarray, p_out: np.ndarray
    ) -> Sequence[np.ndarray]:
        return np.broadcast_arrays(
            ratios * p_stay_turbulent, ratios * p_in, p_out, p_stay_calm
        )

    forward_odds = _solve_recurrence(
        build_coefficients(emission_ratios, p_to_turbulent, p_to_calm),
        start=p_to_turbulent / p_to_calm,
    )
    backward_ratios = _solve_recurrence(
        build_coefficients(emission_ratios[::-1], p_to_calm, p_to_turbulent),
        start=np.ones_like(p_to_turbulent),
    )[::-1]
    p_turbulent = 1 - emission_ratios / (
        emission_ratios + forward_odds * backward_ratios
    )
    calm_to_turbulent = (
        (1 - p_turbulent[:-1])
        * p_to_turbulent
        * backward_ratios[1:]
        / (p_stay_calm + p_to_turbulent * backward_ratios[1:])
    )
    turbulent_to_calm = (
        p_turbulent[:-1]
        * p_to_calm
        / (p_to_calm + p_stay_turbulent * backward_ratios[1:])
    )
    return (
        p_turbulent,
        1 - 1 / (1 + forward_odds),
        np.stack([calm_to_turbulent, turbulent_to_calm]),
    )


def _solve_recurrence(
    coefficients: Sequence[np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Evaluate the recurrence x = (a * x + b) / (c * x + d) given each day's four coefficients.

    Two steps compose into one of the same form. When there are too few markets to vectorise
    efficiently, consecutive days are combined in pairs, halving the loop at each recursion level.
    """
    num_days, num_markets = coefficients[0].shape
    result = np.empty((num_days + 1, num_markets))
    result[0] = start
    if num_days < 2 or num_markets >= _SEQUENTIAL_SCAN_MIN_MARKETS:
        for day, (a, b, c, d) in enumerate(zip(*coefficients)):
            result[day + 1] = (a * result[day] + b) / (c * result[day] + d)
        return result[1:]
    (a, b, c, d), (p, q, r, s) = (x[:-1:2] for x in coefficients), (
        x[1::2] for x in coefficients
    )
    scale = r * b + s * d
    pair_coefficients = [
        (p * a + q * c) / scale,
        (p * b + q * d) / scale,
        (r * a + s * c) / scale,
    ]
    result[2::2] = _solve_recurrence(
        np.broadcast_arrays(*pair_coefficients, 1.0), start
    )
    a, b, c, d = (x[::2] for x in coefficients)
    result[1::2] = (a * result[:-1:2] + b) / (c * result[:-1:2] + d)
    return result[1:]


def fit_volatility_hmm(
    quotes: DataFrame,
    iterations: int = 25,
    outlier_cap: float | None = DEFAULT_OUTLIER_CAP,
) -> DataFrame:
    """Label each daily return with both state probabilities and the most likely `state`.

    `p_turbulent` is smoothed over the whole series. `p_turbulent_known` is filtered on returns up to
    that day, but uses the same fitted parameters. Volatilities are per market, in percent per day.

    Squared returns are capped at `outlier_cap` times the market's 95th percentile, so that a
    single bad quote cannot dominate the turbulent state. Pass None to disable the cap.
    """
    fit_fn = partial(fit_states, iterations=iterations, outlier_cap=outlier_cap)
    states_df = map_sequences(
        returns(quotes, MARKET_KEYS),
        MARKET_KEYS,
        "obs_date",
        "return_pct",
        fit_fn,
        _OUTPUT_COLUMNS,
    )
    p_turbulent = F.col("p_turbulent")
    state = F.when(p_turbulent > 0.5, "turbulent").otherwise("calm")
    return states_df.withColumns({"state": state, "p_calm": 1 - p_turbulent}).select(
        *MARKET_KEYS, "obs_date", "return_pct", "state", "p_calm", *_OUTPUT_COLUMNS
    )


def hidden_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily volatility regime with its calm and turbulent probabilities."""
    return fit_volatility_hmm(read_series(spark, data_dir, FX))
