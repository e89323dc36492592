"""Streaming jobs on the raw feed: latest observations, monthly totals and feed health metrics."""

from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.arithmetic import round_half_away
from macroseries.functions.dates import calendar_date, hour_start, month_start
from macroseries.functions.parsing import is_malformed, is_missing
from macroseries.operators.evaluation import run_concurrently
from macroseries.operators.skew import KeyFilter, lookup_join
from macroseries.plans.feed.records import (
    OBSERVATION_KEY,
    get_latest_records,
    parse_feed_records,
    valid_records,
)
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import cached
from macroseries.streaming.runner import StreamJob, replay
from macroseries.streaming.seen import SeenIds


class CleanFeed(StreamJob):
    """Maintains the latest valid record per observation, partitioned by observation month.

    Each micro-batch appends only its own latest records, and readers deduplicate across batches
    (merge-on-read). Every `compact_every` batches, the partitions in that batch are compacted.
    """

    name = "clean_feed"
    source = "observation_feed"
    arrival = "record_id"
    compact_every = 20

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = (
            "series_id bigint, obs_date date, value double, fetched_at timestamp_ntz,"
            " record_id bigint, month_start date"
        )
        self.observations = self.table(
            "observations", schema, "month_start", *OBSERVATION_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_latest_by_month(valid_records(batch))) as latest_records:
            self.observations.append(latest_records)
            if (batch_id + 1) % self.compact_every == 0:
                self.observations.rewrite(latest_records, _latest_by_month)
            self.derive(latest_records)

    def derive(self, latest_records: DataFrame) -> None:
        """Hook for updating derived tables after a batch's `latest_records` are written."""

    def result(self) -> DataFrame:
        return get_latest_records(self.observations.read())


class MonthlyTotals(CleanFeed):
    """Maintains the monthly mean, sum and day count per series.

    A revision replaces a value instead of adding to it, so each affected series and month is
    recomputed from its latest observations.
    """

    name = "monthly_totals"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = (
            "series_id bigint, month_start date, days bigint, mean_value double,"
            " sum_value double, last_date date"
        )
        self.totals = self.table("totals", schema, "month_start", "series_id")

    def derive(self, latest_records: DataFrame) -> None:
        key = ["series_id", "month_start"]
        affected_keys = latest_records.select(key).distinct()
        existing = self.observations.read(
            self.observations.partitions_of(affected_keys)
        )
        current = _latest_by_month(KeyFilter(affected_keys).matching(existing))
        totals = current.groupBy(key).agg(
            F.count("*").alias("days"),
            round_half_away(F.avg("value"), 4).alias("mean_value"),
            round_half_away(F.sum("value"), 4).alias("sum_value"),
            F.max("obs_date").alias("last_date"),
        )
        with cached(totals):
            self.totals.upsert(totals, key)

    def result(self) -> DataFrame:
        return self.totals.read()


def _latest_by_month(records: DataFrame) -> DataFrame:
    return get_latest_records(records).withColumn(
        "month_start", month_start("obs_date")
    )


class FeedHealth(StreamJob):
    """Counts rows, distinct records and data quality issues per clock hour and series kind.

    Each row stores the ID of the last batch merged into it, so retries do not double count.
    """

    name = "feed_health"
    source = "observation_feed"
    arrival = "record_id"

    _KEY = ["hour_start", "series_kind"]

    def __init__(self, lake: Lake, registry: DataFrame):
        super().__init__(lake)
        self._kinds = registry.select("series_id", "series_kind")
        self._traits = _record_count_conditions()
        self._counts = ["received", *self._traits]
        self._month = month_start(calendar_date("fetched_at"))
        self._seen = SeenIds(self, "record_id", self._month)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._counts)
        schema = (
            f"hour_start timestamp_ntz, series_kind string, {counts_ddl}, batch_id bigint,"
            " month_start date"
        )
        self.hours = self.table("hours", schema, "month_start", *self._KEY)

    @classmethod
    def from_inputs(cls, lake: Lake, data_dir: str) -> Self:
        return cls(lake, read_table(lake.spark, data_dir, "series_registry"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self._count(batch, known=self._seen.before(batch, batch_id))
        partitions = batch.select(self._month.alias("month_start"))
        run_concurrently(
            self.lake.spark,
            partial(
                self.hours.rewrite,
                partitions,
                partial(self._add_once, deltas, batch_id),
            ),
            partial(self._seen.remember, batch, batch_id),
        )

    def result(self) -> DataFrame:
        return self.hours.read().select(*self._KEY, *self._counts)

    def _count(self, batch: DataFrame, known: DataFrame) -> DataFrame:
        """Compute one batch's counts. Records with an ID in `known` only add to `received`."""
        records = (
            parse_feed_records(batch)
            .groupBy("record_id")
            .agg(
                F.count("*").alias("copies"),
                *[F.max(name).alias(name) for name in ("series_id", "fetched_at")],
                *[
                    F.max(condition).alias(name)
                    for name, condition in self._traits.items()
                ],
            )
            .join(known.withColumn("known", F.lit(True)), "record_id", "left")
        )
        is_new = F.col("known").isNull()
        return (
            lookup_join(records, self._kinds, ["series_id"], "left")
            .groupBy(
                hour_start("fetched_at").alias("hour_start"),
                F.coalesce("series_kind", F.lit("unregistered")).alias("series_kind"),
                self._month.alias("month_start"),
            )
            .agg(
                F.sum("copies").alias("received"),
                *[
                    F.count_if(is_new & F.col(name)).alias(name)
                    for name in self._traits
                ],
            )
        )

    def _add_once(
        self, deltas: DataFrame, batch_id: int, existing: DataFrame
    ) -> DataFrame:
        applied = existing.filter(F.col("batch_id") == batch_id)
        pending = deltas.join(applied, self._KEY, "left_anti").withColumn(
            "batch_id", F.lit(batch_id)
        )
        totals = [F.sum(name).alias(name) for name in self._counts]
        by_hour = existing.unionByName(pending).groupBy(*self._KEY, "month_start")
        return by_hour.agg(*totals, F.max("batch_id").alias("batch_id"))


def _record_count_conditions() -> dict[str, Column]:
    """Map each count column to the condition a parsed record must meet to be counted."""
    has_value = F.col("value").isNotNull()
    return {
        "records": F.lit(True),
        "missing_dates": is_missing("raw_date"),
        "malformed_dates": is_malformed("raw_date", "obs_date"),
        "bad_values": ~has_value,
        "valid_records": has_value & F.col("obs_date").isNotNull(),
    }


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the latest valid record per observation."""
    return replay(spark, data_dir, CleanFeed)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the monthly mean, sum and day count per series."""
    return replay(spark, data_dir, MonthlyTotals)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return volume, duplicate and quality metrics per hour and series kind."""
    return replay(spark, data_dir, FeedHealth)
