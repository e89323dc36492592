"""The four kinds of series that a market can have, and the key columns that identify a series."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesKind:
    """Metadata for a kind of series: its measure, observation frequency and sign constraint."""

    name: str
    value_column: str
    monthly: bool
    sign_rule: str | None

    @property
    def silver_table(self) -> str:
        """The name of this kind's silver input table."""
        return f"silver_{self.name}"

    @property
    def staging_table(self) -> str:
        """The name of this kind's staging table."""
        return f"stg_{self.name}"


FX = SeriesKind("fx", "fx_quote", monthly=False, sign_rule="positive")
RATE = SeriesKind("rate", "daily_rate", monthly=False, sign_rule="non_negative")
INFLATION = SeriesKind("inflation", "inflation_pct", monthly=True, sign_rule=None)
ACTIVITY = SeriesKind("activity", "activity_index", monthly=True, sign_rule="positive")

KINDS = (FX, RATE, INFLATION, ACTIVITY)
MONTHLY_KIND_NAMES = [kind.name for kind in KINDS if kind.monthly]

# Series key columns for single-kind and multi-kind tables, respectively.
MARKET_KEYS = ["market_id"]
SERIES_KEYS = ["market_id", "series_kind"]
