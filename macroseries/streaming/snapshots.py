"""Refresh the silver and fact tables as snapshots arrive, instead of on a schedule."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import SERIES_KEYS
from macroseries.operators.evaluation import spread
from macroseries.operators.ranking import first_row_with_narrow_shuffle
from macroseries.operators.skew import broadcast_if_small
from macroseries.plans.bronze.landing import upsert_snapshots
from macroseries.plans.bronze.snapshots import (
    USABLE_STATES,
    decode,
    snapshot_recency_key,
)
from macroseries.plans.gold.incremental import republish_series
from macroseries.plans.silver.cleaning import record_snapshot_watermarks, replace_series
from macroseries.sources.inputs import SERIES_PARTITIONS, read_table
from macroseries.sources.lake import Lake
from macroseries.streaming.runner import StreamJob, replay


class SnapshotRefresh(StreamJob):
    """Keeps silver, staging and fact tables in sync with each series' latest usable snapshot.

    Every snapshot is landed in bronze, where later batch cleaning runs can read it. The batch and
    streaming paths share a per-series snapshot watermark, so a late-arriving older snapshot is
    never decoded. If several snapshots of a series arrive together, only the latest is applied, so
    missed runs are not replayed.
    """

    name = "snapshot_refresh"
    source = "bronze_snapshots"
    arrival = "unix_date(snapshot_date)"

    def __init__(self, lake: Lake, registry: DataFrame):
        super().__init__(lake)
        self._series = registry.select("series_id", *SERIES_KEYS)
        lake.size_for(registry)

    @classmethod
    def from_inputs(cls, lake: Lake, data_dir: str) -> Self:
        return cls(lake, read_table(lake.spark, data_dir, "series_registry"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_snapshots(self.lake, batch, "streamed")
        watermarks = self.lake.standing_snapshots.read().groupBy("series_id")
        watermarks = watermarks.agg(F.max(snapshot_recency_key()).alias("standing"))
        newer = (
            spread(batch)
            .join(
                broadcast_if_small(self._series.join(watermarks, "series_id", "left")),
                "series_id",
            )
            .filter(
                F.col("standing").isNull()
                | (snapshot_recency_key() > F.col("standing"))
            )
        )
        usable = decode(newer).filter(F.col("status").isin(USABLE_STATES))
        latest_snapshots = first_row_with_narrow_shuffle(
            usable.select(
                "series_id",
                *SERIES_KEYS,
                "snapshot_date",
                "modified_at",
                "observations"
            ),
            ["series_id"],
            [snapshot_recency_key().desc()],
        )
        if latest_snapshots.isEmpty():
            return
        replace_series(self.lake, latest_snapshots)
        republish_series(self.lake, latest_snapshots.select(*SERIES_KEYS))
        # Advance the watermarks last, so a retry after a failure reprocesses the same snapshots.
        record_snapshot_watermarks(self.lake, latest_snapshots)

    def result(self) -> DataFrame:
        return self.lake.silver.read().drop(*SERIES_PARTITIONS)


def refresh_on_new_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze snapshots into silver and both fact tables, and return silver."""
    return replay(spark, data_dir, SnapshotRefresh)
