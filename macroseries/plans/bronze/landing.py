"""Land fetched API responses in the bronze store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.addresses import object_key
from macroseries.functions.dates import calendar_date
from macroseries.functions.payloads import array_length
from macroseries.operators.evaluation import evaluate_once
from macroseries.operators.ranking import first_row
from macroseries.operators.skew import broadcast_if_small
from macroseries.plans.bronze.fetching import recorded_source
from macroseries.plans.bronze.snapshots import SNAPSHOT_KEY
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.remote import attempt_outcome
from macroseries.sources.workspace import checkpoint


def select_daily_responses(attempts: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the latest successful attempt per registered series and day.

    Falls back to the latest failed attempt if none succeeded.
    """
    classified = evaluate_once(attempts, outcome=attempt_outcome())
    with_date = classified.withColumn("snapshot_date", calendar_date("requested_at"))
    sort_order = [
        F.col("outcome") != "ok",
        F.desc("requested_at"),
        F.desc("response_id"),
    ]
    codes = registry.select("series_id", "series_code")
    return first_row(with_date, SNAPSHOT_KEY, sort_order).join(
        broadcast_if_small(codes), "series_id"
    )


def land(lake: Lake, attempts: DataFrame, registry: DataFrame) -> None:
    """Upsert successful responses into bronze as one snapshot per series and day.

    Only the affected date partitions are rewritten. Series and days with no successful response
    are written to the `failed_fetches` report.
    """
    # The checkpoint also prevents recomputation from resending requests to a live source.
    responses = checkpoint(select_daily_responses(attempts, registry))
    succeeded = F.col("outcome") == "ok"
    snapshots = responses.filter(succeeded).select(
        object_key("series_code", "snapshot_date").alias("object_key"),
        *SNAPSHOT_KEY,
        F.col("requested_at").alias("modified_at"),
        F.col("body").alias("payload"),
        F.lit("fetched").alias("origin"),
    )
    lake.bronze.upsert(snapshots, SNAPSHOT_KEY)
    failed = responses.filter(~succeeded).select(
        *SNAPSHOT_KEY, "outcome", "http_status", "response_id"
    )
    lake.write_report("failed_fetches", failed)


def upsert_snapshots(
    lake: Lake,
    snapshots: DataFrame,
    origin: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert snapshots that are missing from bronze or were modified after the stored version.

    `enrich` is applied only to those snapshots, so it can add payloads that are expensive to load.
    """
    stored = lake.bronze.read(lake.bronze.partitions_of(snapshots))
    stored_versions = stored.select(
        *SNAPSHOT_KEY, F.col("modified_at").alias("known_at")
    )
    updates = snapshots.join(
        broadcast_if_small(stored_versions), SNAPSHOT_KEY, "left"
    ).filter(F.col("known_at").isNull() | (F.col("modified_at") > F.col("known_at")))
    # Run this check before the checkpoint so that it does not read any payloads.
    if updates.isEmpty():
        return
    latest = checkpoint(
        first_row(updates, SNAPSHOT_KEY, [F.desc("modified_at"), "object_key"])
    )
    enriched = enrich(latest).withColumn("origin", F.lit(origin))
    lake.bronze.upsert(enriched, SNAPSHOT_KEY, outline=latest)


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded responses in the bronze store and list all stored snapshots."""
    lake = Lake.for_run(spark, "extract_to_bronze", start_from=data_dir)
    registry = read_table(spark, data_dir, "series_registry")
    land(lake, recorded_source(spark, data_dir)(registry), registry)
    return lake.bronze.read().select(
        *SNAPSHOT_KEY,
        "object_key",
        "modified_at",
        "origin",
        array_length("payload").alias("records"),
    )
