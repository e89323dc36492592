"""Parse feed records and quarantine the invalid ones."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.parsing import is_missing, parse_date, parse_number
from macroseries.operators.evaluation import evaluate_once
from macroseries.operators.skew import lookup_join
from macroseries.sources.inputs import SCHEMAS, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.tables import ParquetTable

OBSERVATION_KEY = ["series_id", "obs_date"]
_RECORD_COLUMNS = ["record_id", "series_id", "fetched_at"]


class FeedSplit(NamedTuple):
    """A feed's stored valid and quarantined records. Each distinct record appears exactly once."""

    valid: DataFrame
    quarantine: DataFrame


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Add `obs_date` and `value`, each null where its raw text cannot be parsed."""
    return evaluate_once(
        feed, obs_date=parse_date("raw_date"), value=parse_number("raw_value")
    )


def valid_records(feed: DataFrame) -> DataFrame:
    """Return parsed records that have a valid date and value. Duplicates are not removed."""
    return (
        parse_feed_records(feed).select(*_RECORD_COLUMNS, "obs_date", "value").dropna()
    )


def parse_registered_records(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return valid records for the series in `registry`, dropping other series before parsing."""
    return valid_records(
        lookup_join(feed, registry.select("series_id"), ["series_id"], "semi")
    )


def record_precedence_key() -> Column:
    """Return a sort key whose max is the last fetched record. Ties go to the lowest record id.

    The struct ends with `record_id` and `value`, so both can be read directly from the max.
    """
    return F.struct(
        "fetched_at", F.bitwise_not("record_id").alias("tie"), "record_id", "value"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each observation.

    The max is partially aggregated map-side and ignores duplicates, so frequently polled series
    and heavily duplicated records do not skew the shuffle. The operation is idempotent.
    """
    latest = records.groupBy(*OBSERVATION_KEY).agg(
        F.max(record_precedence_key()).alias("latest")
    )
    return latest.select(
        *OBSERVATION_KEY, "latest.value", "latest.fetched_at", "latest.record_id"
    )


def rejection_reason() -> Column:
    """Return the reason a parsed record is invalid, or null if it is valid."""
    return (
        F.when(is_missing("raw_date"), "missing_date")
        .when(F.col("obs_date").isNull(), "malformed_date")
        .when(is_missing("raw_value"), "missing_value")
        .when(F.col("value").isNull(), "not_a_number")
    )


def split_feed_by_validity(lake: Lake, feed: DataFrame) -> FeedSplit:
    """Write parsed valid records, and quarantine the rest with their raw text and a reason.

    A single pass writes both as partitions of one table and counts them for the `feed_counts`
    report.
    """
    table = ParquetTable(
        lake.spark,
        f"{lake.root}/feed/records",
        f"{SCHEMAS['observation_feed']}, obs_date date, value double, reason string, part string",
        partition_by=["part"],
    )
    is_rejected = F.col("reason").isNotNull()
    validated = parse_feed_records(feed.distinct()).withColumn(
        "reason", rejection_reason()
    )
    routed = validated.withColumns(
        {
            "part": F.when(is_rejected, "quarantine").otherwise("valid"),
            "raw_date": F.when(is_rejected, F.col("raw_date")),
            "raw_value": F.when(is_rejected, F.col("raw_value")),
        }
    )
    metrics = Observation()
    count_exprs = [
        F.count_if(~is_rejected).alias("valid"),
        F.count_if(is_rejected).alias("quarantined"),
    ]
    table.overwrite(routed.observe(metrics, *count_exprs), recluster=False)
    lake.write_counts("feed_counts", metrics.get)
    return FeedSplit(
        table.read(["part=valid"]).select(*_RECORD_COLUMNS, "obs_date", "value"),
        table.read(["part=quarantine"]).select(
            *_RECORD_COLUMNS, "raw_date", "raw_value", "reason"
        ),
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed and return the quarantined records with their rejection reasons."""
    feed = read_table(spark, data_dir, "observation_feed")
    return split_feed_by_validity(
        Lake.for_run(spark, "quarantine_records"), feed
    ).quarantine
