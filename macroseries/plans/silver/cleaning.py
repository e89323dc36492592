"""Clean bronze snapshots and write them to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.kinds import SERIES_KEYS
from macroseries.operators.skew import KeyFilter
from macroseries.plans.bronze.snapshots import (
    USABLE_STATES,
    decode_latest_snapshots,
    explode_records,
)
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.workspace import cached


def replace_series(lake: Lake, decoded: DataFrame) -> None:
    """Overwrite each series in `decoded` with its `observations`, which may be empty.

    Only partitions with changed rows are rewritten. Call `record_snapshot_watermarks` afterwards.
    """
    rows = explode_records(decoded, "observations", *SERIES_KEYS, "snapshot_date")
    lake.silver.replace(
        KeyFilter(decoded.select(*SERIES_KEYS, lake.bucket())),
        lake.with_partition(rows),
    )


def record_snapshot_watermarks(lake: Lake, decoded: DataFrame) -> None:
    """Upsert each series' snapshot watermark so that older snapshots cannot overwrite its data."""
    watermarks = decoded.select(
        "series_id", "snapshot_date", "modified_at", lake.bucket()
    )
    lake.standing_snapshots.upsert(watermarks, ["series_id", "bucket"])


def clean(lake: Lake, registry: DataFrame) -> None:
    """Overwrite every registered series in silver with the valid records of its latest snapshot.

    A series is skipped if its latest snapshot is missing or empty, and rejected if the snapshot is
    unreadable or has a malformed date. Either way it keeps its existing rows, with no fallback to
    an older snapshot. The `cleaning` report lists each series' `outcome` and `reason`.
    """
    status = F.col("status")
    outcome = (
        F.when(status == "ok", "refreshed")
        .when(status == "no_valid_record", "emptied")
        .when(status.isin("missing", "empty"), "skipped")
        .otherwise("rejected")
    )
    lake.size_for(registry)
    snapshot_columns = ["series_id", *SERIES_KEYS, "snapshot_date"]
    latest = decode_latest_snapshots(registry, lake.bronze.read())
    with cached(
        latest.select(*snapshot_columns, "modified_at", "status", "observations")
    ) as decoded:
        report = decoded.select(
            *snapshot_columns, outcome.alias("outcome"), status.alias("reason")
        )
        lake.write_report("cleaning", report)
        usable_snapshots = decoded.filter(status.isin(USABLE_STATES))
        replace_series(lake, usable_snapshots)
        record_snapshot_watermarks(lake, usable_snapshots)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver from each registered series' latest snapshot and return the full table."""
    lake = Lake.for_run(spark, "bronze_to_silver", start_from=data_dir)
    clean(lake, read_table(spark, data_dir, "series_registry"))
    is_refreshed = F.col("snapshot_date").isNotNull()
    return lake.silver.read().select(
        *SERIES_KEYS, "obs_date", "value", is_refreshed.alias("refreshed")
    )
