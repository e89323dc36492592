"""Streaming jobs on live ticks: daily regimes, stress alerts and quote sessions."""

from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import rounded_percent_change
from macroseries.functions.dates import calendar_date, hour_start
from macroseries.functions.regimes import NORMAL, classify_regime, stress_flag
from macroseries.kinds import FX, MARKET_KEYS
from macroseries.operators.asof import (
    asof_join_ranked,
    get_lookback_history,
    prune_asof_history,
)
from macroseries.operators.evaluation import run_concurrently
from macroseries.operators.ranking import first_row
from macroseries.operators.skew import lookup_join
from macroseries.operators.windows import (
    earlier,
    date_ordered_window,
    trailing,
    with_run_number,
)
from macroseries.plans.ticks.closes import (
    TICK_ORDER,
    sortable_tick_struct,
    filter_valid_ticks,
)
from macroseries.sources.inputs import read_series
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import cached, checkpoint
from macroseries.streaming.runner import StreamJob, replay
from macroseries.streaming.seen import SeenIds

# An inactivity gap longer than this ends a session. It must be at least one hour, so that ticks
# in the same clock hour always belong to the same session.
SESSION_GAP = timedelta(minutes=60)
# Covers both the arrival delay and the market's previous close for nearly every tick.
# The remaining ticks require a scan of older history, but are never dropped.
_DEFAULT_LOOKBACK = timedelta(days=7)


class DailyRegime(StreamJob):
    """Maintains the daily close, percent change and regime per market.

    A late tick can change a close, which affects that day and the market's next day with ticks.
    Only those days are rewritten. Older history is read only for markets with no recent close.
    """

    name = "daily_regime"
    source = "fx_ticks"
    arrival = "tick_id"

    _KEY = [*MARKET_KEYS, "obs_date"]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = (
            "market_id bigint, obs_date date, close_price double, change_pct double,"
            " regime string, stress_flag bigint,"
            " last_tick struct<quoted_at: timestamp_ntz, tick_id: bigint, price: double>"
        )
        self.days = self.table("days", schema, "obs_date", *MARKET_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ticks = filter_valid_ticks(batch)
        if (min_date := _lookback_start_date(ticks)) is None:
            return
        window = date_ordered_window(MARKET_KEYS)
        close = F.col("last_tick.price")
        updates = ticks.groupBy(
            *MARKET_KEYS, calendar_date("quoted_at").alias("obs_date")
        ).agg(
            F.max(sortable_tick_struct()).alias("last_tick"),
            F.lit(True).alias("touched"),
        )
        updates = checkpoint(updates)
        is_recent = F.col("obs_date") >= F.date_sub(
            F.lit(min_date), _DEFAULT_LOOKBACK.days
        )
        history = get_lookback_history(self.days.read(), updates, 1, is_recent)
        recomputed = (
            updates.union(history.select(*self._KEY, "last_tick", F.lit(False)))
            .repartition(*MARKET_KEYS)
            .groupBy(*self._KEY)
            .agg(
                F.max("last_tick").alias("last_tick"), F.max("touched").alias("touched")
            )
            .withColumns(
                {
                    "close_price": close,
                    "change_pct": rounded_percent_change(
                        close, F.lag(close).over(window)
                    ),
                    "reached": F.max("touched").over(trailing(window, 2)),
                }
            )
            .filter("reached")
            .withColumns(
                {
                    "regime": classify_regime("change_pct"),
                    "stress_flag": stress_flag("change_pct"),
                }
            )
        )
        self.days.upsert(checkpoint(recomputed), self._KEY)

    def result(self) -> DataFrame:
        return self.days.read().drop("last_tick")


class StressAlerts(StreamJob):
    """Keeps the earliest tick per market, day and regime with an abnormal move from the last close.

    The close history is pruned once to each market's recent closes plus the one preceding them.
    The full history is read again only when a tick predates that range.
    """

    name = "stress_alerts"
    source = "fx_ticks"
    arrival = "tick_id"

    _DAY = [*MARKET_KEYS, "alert_date"]

    def __init__(self, lake: Lake, quotes: DataFrame):
        super().__init__(lake)
        self._quotes = self._recent_quotes = quotes
        self._recent_from = date.max
        schema = (
            "market_id bigint, alert_date date, regime string, tick_id bigint,"
            " quoted_at timestamp_ntz, price double, base_quote double, change_pct double"
        )
        self.alerts = self.table("alerts", schema, "alert_date", *MARKET_KEYS, "regime")

    @classmethod
    def from_inputs(cls, lake: Lake, data_dir: str) -> Self:
        return cls(lake, read_series(lake.spark, data_dir, FX))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ticks = filter_valid_ticks(batch).withColumn(
            "alert_date", calendar_date("quoted_at")
        )
        if (min_date := _lookback_start_date(ticks)) is None:
            return
        base_quotes = checkpoint(
            self._base_quotes(ticks.select(*self._DAY).distinct(), min_date)
        )
        price_changes = (
            lookup_join(ticks, base_quotes, self._DAY)
            .withColumn("change_pct", rounded_percent_change("price", "base_quote"))
            .withColumn("regime", classify_regime("change_pct"))
        )
        with cached(
            self._earliest(price_changes.filter(F.col("regime") != NORMAL))
        ) as alerts:
            self.alerts.rewrite(
                alerts, lambda existing: self._earliest(existing.unionByName(alerts))
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _base_quotes(self, market_days: DataFrame, min_date: date) -> DataFrame:
        if min_date < self._recent_from:
            since = min_date - min(_DEFAULT_LOOKBACK, min_date - date.min)
            self._recent_quotes = checkpoint(
                prune_asof_history(self._quotes, MARKET_KEYS, since)
            )
            self._recent_from = since
        quotes = self._recent_quotes
        close = F.struct("obs_date", "value")
        valid_from = F.date_add("obs_date", 1)
        joined = asof_join_ranked(
            market_days, "alert_date", quotes, MARKET_KEYS, valid_from, close
        )
        base_quote = F.col("known.value")
        return joined.filter(base_quote > 0).select(
            *self._DAY, base_quote.alias("base_quote")
        )

    def _earliest(self, price_changes: DataFrame) -> DataFrame:
        return first_row(price_changes, [*self._DAY, "regime"], TICK_ORDER)


class QuoteSessions(StreamJob):
    """Maintains gap-based quote sessions per market, partitioned by end date.

    A batch's new ticks are pre-aggregated into one segment per market and clock hour, which bounds
    the row count even for the busiest market. Only the partitions holding those segments or the
    sessions they may merge with are rewritten. Each session stores the ID of the last batch merged
    into it, so retries do not double count ticks.
    """

    name = "quote_sessions"
    source = "fx_ticks"
    arrival = "tick_id"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._seen = SeenIds(self, "tick_id", calendar_date("quoted_at"))
        schema = (
            "market_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, ticks bigint,"
            " low_price double, high_price double, batch_id bigint, end_date date"
        )
        self.sessions = self.table(
            "sessions", schema, "end_date", *MARKET_KEYS, "started_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ticks = filter_valid_ticks(batch)
        if (since := _lookback_start_date(ticks, less=SESSION_GAP)) is None:
            return
        seen_ids = self._seen.before(ticks, batch_id)
        run_concurrently(
            self.lake.spark,
            partial(self._add_once, ticks, seen_ids, since, batch_id),
            partial(self._seen.remember, ticks, batch_id),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("batch_id", "end_date")

    def _add_once(
        self, ticks: DataFrame, seen_ids: DataFrame, since: date, batch_id: int
    ) -> None:
        recent_sessions = self.sessions.read().filter(F.col("end_date") >= since)
        if not recent_sessions.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        new_ticks = ticks.dropDuplicates(["tick_id"]).join(
            seen_ids, "tick_id", "left_anti"
        )
        segments = checkpoint(_build_hourly_segments(new_ticks, batch_id))
        daily_bounds = segments.groupBy(
            *MARKET_KEYS, F.col("end_date").alias("day")
        ).agg(
            (F.min("started_at") - SESSION_GAP).alias("reaches_from"),
            (F.max("ended_at") + SESSION_GAP).alias("reaches_to"),
        )
        days = F.sequence(
            calendar_date(F.col("started_at") - SESSION_GAP), F.col("end_date") + 1
        )
        overlapping = (
            recent_sessions.withColumn("day", F.explode(days))
            .join(daily_bounds, [*MARKET_KEYS, "day"])
            .filter("ended_at >= reaches_from AND started_at <= reaches_to")
        )
        partitions = overlapping.select("end_date").union(segments.select("end_date"))
        self.sessions.rewrite(
            partitions,
            lambda existing: _sessionise_segments(existing.unionByName(segments)),
        )


def _lookback_start_date(
    ticks: DataFrame, less: timedelta = timedelta()
) -> date | None:
    """Return the date of the earliest tick time minus `less`, or None if there are no ticks."""
    return ticks.agg(calendar_date(F.min("quoted_at") - less)).first()[0]


def _build_hourly_segments(ticks: DataFrame, batch_id: int) -> DataFrame:
    tick_segments = ticks.withColumns(
        {
            "started_at": F.col("quoted_at"),
            "ended_at": F.col("quoted_at"),
            "ticks": F.lit(1),
            "low_price": F.col("price"),
            "high_price": F.col("price"),
            "batch_id": F.lit(batch_id),
        }
    )
    return _aggregate_segments(tick_segments, hour_start("quoted_at"))


def _sessionise_segments(segments: DataFrame) -> DataFrame:
    window = Window.partitionBy(*MARKET_KEYS).orderBy("started_at", "ended_at")
    is_new_session = (
        F.col("started_at") > F.max("ended_at").over(earlier(window)) + SESSION_GAP
    )
    return _aggregate_segments(
        with_run_number(segments, window, is_new_session), F.col("run")
    )


def _aggregate_segments(segments: DataFrame, session_key: Column) -> DataFrame:
    aggregated = segments.groupBy(*MARKET_KEYS, session_key.alias("session")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("ticks").alias("ticks"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.max("batch_id").alias("batch_id"),
    )
    return aggregated.drop("session").withColumn("end_date", calendar_date("ended_at"))


def stream_daily_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return the daily close, percent change and regime per market."""
    return replay(spark, data_dir, DailyRegime)


def stream_stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return one alert per market, day and regime.

    Alerts flag abnormal price moves relative to the last official close.
    """
    return replay(spark, data_dir, StressAlerts)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return the quote sessions per market."""
    return replay(spark, data_dir, QuoteSessions)
