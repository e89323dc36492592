"""Moving series between grains: days to months, months to years, sparse to dense."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import growth_factor, round_half_away
from macroseries.functions.columns import ColumnOrName
from macroseries.functions.dates import month_number, month_start
from macroseries.kinds import ACTIVITY, FX, INFLATION, MARKET_KEYS, RATE, SeriesKind
from macroseries.operators.windows import date_ordered_window

GRAINS = ("month", "quarter", "year")


def when_kind(kind: SeriesKind, column: str = "value") -> Column:
    """A column of the long form on the rows of one kind, and null on all others."""
    return F.when(F.col("series_kind") == kind.name, F.col(column))


def monthly_panel(silver: DataFrame) -> DataFrame:
    """Align the long form by month: one row per market and month in which any series has data.

    `fx_avg` and `rate_avg` are means at the published four decimals. `rate_mean` is unrounded,
    `rate_sum` adds the daily rates and `rate_factor` compounds them. `inflation` and `activity`
    are the month's earliest-dated values. Each is null where its series has no data.

    One aggregation does the work of a chain of full joins, and only the columns that a caller
    uses are computed.
    """
    by_month = silver.groupBy(
        *MARKET_KEYS, month_start("obs_date").alias("month_start")
    )
    return by_month.agg(
        round_half_away(F.avg(when_kind(FX)), 4).alias("fx_avg"),
        round_half_away(F.avg(when_kind(RATE)), 4).alias("rate_avg"),
        F.avg(when_kind(RATE)).alias("rate_mean"),
        F.sum(when_kind(RATE)).alias("rate_sum"),
        F.product(growth_factor(when_kind(RATE))).alias("rate_factor"),
        F.min_by("value", when_kind(INFLATION, "obs_date")).alias("inflation"),
        F.min_by("value", when_kind(ACTIVITY, "obs_date")).alias("activity"),
    ).withColumn("month_number", month_number("month_start"))


def calendar_month_window(first: int, last: int) -> WindowSpec:
    """The rows of a monthly panel from `first` to `last` calendar months after the current one."""
    return (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy("month_number")
        .rangeBetween(first, last)
    )


def lead_months(column: ColumnOrName, months: int) -> Column:
    """A panel's column that many calendar months later; null if that month has no row."""
    return F.first(column).over(calendar_month_window(months, months))


def lag_months(column: ColumnOrName, months: int = 1) -> Column:
    """A panel's column that many calendar months earlier; null if that month has no row."""
    return lead_months(column, -months)


def with_periods(months: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Repeat each monthly row for every `grain`, with the `period_start` its month falls under."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("month_start", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return months.select("*", F.inline(F.array(*periods)))


def roll_up(
    series: DataFrame, keys: Sequence[str], grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Count, total, extremes and first and last value per series, `grain` and `period_start`.

    The observations are read once, into months; longer periods are put together from those.
    """
    months = series.groupBy(*keys, month_start("obs_date").alias("month_start")).agg(
        F.count("value").alias("n"),
        F.sum("value").alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by("value", "obs_date").alias("first_value"),
        F.max_by("value", "obs_date").alias("last_value"),
    )
    return (
        with_periods(months, grains)
        .groupBy(*keys, "grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sum_value").alias("sum_value"),
            (F.sum("sum_value") / F.sum("n")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.min_by("first_value", "month_start").alias("first_value"),
            F.max_by("last_value", "month_start").alias("last_value"),
        )
    )


def forward_fill(series: DataFrame, keys: Sequence[str], monthly: Column) -> DataFrame:
    """Carry each value into the days up to the next one, or the month starts where `monthly`.

    Every observation emits the rows that it fills, so no calendar table is joined. `source_date`
    is the date of that observation, and `filled` marks the added rows.
    """
    source = F.col("source_date")
    next_date = F.lead("obs_date").over(date_ordered_window(keys))
    spans = series.select(
        *keys,
        "value",
        F.col("obs_date").alias("source_date"),
        F.coalesce(F.date_sub(next_date, 1), "obs_date").alias("last_date"),
    )
    steps = F.when(monthly, month_number("last_date") - month_number(source)).otherwise(
        F.datediff("last_date", source)
    )
    step = F.col("step")
    day = (
        F.when(step == 0, source)
        .when(monthly, F.add_months(month_start(source), step))
        .otherwise(F.date_add(source, step))
    )
    return spans.withColumn("step", F.explode(F.sequence(F.lit(0), steps))).select(
        *keys, day.alias("obs_date"), "value", source, (step > 0).alias("filled")
    )
