"""Market regime classification based on a quote's rounded percent change."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column

# Minimum absolute percent change for the shock and elevated regimes.
SHOCK_PCT = 2.0
ELEVATED_PCT = 1.0

SHOCK_UP, SHOCK_DOWN, ELEVATED, NORMAL = REGIMES = (
    "shock_up",
    "shock_down",
    "elevated",
    "normal",
)


def classify_regime(
    change_pct: ColumnOrName,
    shock: float = SHOCK_PCT,
    elevated: float = ELEVATED_PCT,
    labels: Sequence[str] = REGIMES,
) -> Column:
    """Classify a percent change using `labels`, ordered as in `REGIMES`. Null maps to normal."""
    shock_up_label, shock_down_label, elevated_label, normal_label = labels
    change = as_column(change_pct)
    return (
        F.when(change >= shock, shock_up_label)
        .when(change <= -shock, shock_down_label)
        .when(F.abs(change) >= elevated, elevated_label)
        .otherwise(normal_label)
    )


def stress_flag(change_pct: ColumnOrName, shock: float = SHOCK_PCT) -> Column:
    """Return 1 for a shock in either direction, otherwise 0."""
    return F.when(F.abs(change_pct) >= shock, 1).otherwise(0).cast("long")
