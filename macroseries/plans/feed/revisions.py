"""Track revisions to observation values across polls."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macroseries.operators.long_series import Windows, apply_per_series
from macroseries.plans.feed.records import (
    OBSERVATION_KEY,
    record_precedence_key,
    valid_records,
)
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake


def versions(feed: DataFrame) -> DataFrame:
    """Build each observation's SCD Type 2 history, merging consecutive polls with the same value.

    A version is valid from its first poll until the next version starts; the current version has
    a null `known_to`. Heavily polled series are processed in blocks.
    """
    return apply_per_series(feed, ["series_id"], _build_version_history)


def _build_version_history(feed: DataFrame, windows: Windows) -> DataFrame:
    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_value": F.lag("value").over(window)}

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "known_to": F.lead("known_from").over(window),
            "polls_after": F.lead("polls_from_here", default=0).over(window),
        }

    polls = (
        valid_records(feed)
        .groupBy(*OBSERVATION_KEY, "fetched_at")
        .agg(F.min_by("value", "record_id").alias("value"))
    )
    version_starts = (
        windows(polls, OBSERVATION_KEY, ["fetched_at"], build_lag_columns, before=1)
        .filter(~F.col("value").eqNullSafe(F.col("previous_value")))
        .select(
            *OBSERVATION_KEY,
            "value",
            F.col("fetched_at").alias("known_from"),
            (F.col("series_rows") - F.col("position")).alias("polls_from_here"),
        )
    )
    return windows(
        version_starts, OBSERVATION_KEY, ["known_from"], build_lead_columns, after=1
    ).select(
        *OBSERVATION_KEY,
        (F.col("position") + 1).alias("version"),
        "value",
        "known_from",
        "known_to",
        (F.col("polls_from_here") - F.col("polls_after")).alias("deliveries"),
    )


def summarise_revisions(feed: DataFrame) -> DataFrame:
    """Summarise the count and size of revisions (latest minus first value) per series."""
    first_record = F.min(F.struct("fetched_at", "record_id", "value"))
    observations = (
        valid_records(feed)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            (F.max(record_precedence_key())["value"] - first_record["value"]).alias(
                "revision"
            )
        )
    )
    revision = F.col("revision")
    return observations.groupBy("series_id").agg(
        F.count("*").alias("observations"),
        F.count_if(revision > 0).alias("revised_up"),
        F.count_if(revision < 0).alias("revised_down"),
        F.avg(F.abs(revision)).alias("mean_abs_revision"),
        F.max(F.abs(revision)).alias("max_abs_revision"),
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each observation with its validity interval."""
    history = versions(read_table(spark, data_dir, "observation_feed"))
    return Lake.for_run(spark, "revision_history").save("feed/versions", history)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each series' initial values were revised."""
    return summarise_revisions(read_table(spark, data_dir, "observation_feed"))
