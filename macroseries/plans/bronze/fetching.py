"""Plan a run's requests and send them with a timeout and retries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.addresses import object_key, request_url
from macroseries.functions.dates import lookback_start
from macroseries.functions.parsing import format_date
from macroseries.operators.evaluation import evaluate_once, spread
from macroseries.operators.ranking import first_row, top_rows
from macroseries.operators.windows import expanding_window
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.remote import (
    MAX_ATTEMPTS,
    TIMEOUT_MS,
    LiveSource,
    RecordedSource,
    Source,
    attempt_outcome,
)

DEFAULT_RUN_DAY = date(2025, 1, 13)


def plan_requests(registry: DataFrame, run_day: date) -> DataFrame:
    """Build the date range, request URL and object key for each registered series on `run_day`."""
    date_from = format_date(lookback_start(run_day, "lookback_years"))
    date_to = format_date(F.lit(run_day))
    return registry.select(
        "series_id",
        date_from.alias("date_from"),
        date_to.alias("date_to"),
        request_url("source_url", date_from, date_to).alias("request_url"),
        object_key("series_code", F.lit(run_day)).alias("object_key"),
    )


def resolve_request_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the final request outcome per series and run, with the `body` if it succeeded.

    A request ends at its first success or after its last allowed attempt. `waited_ms` is the total
    wait across those attempts, with each attempt capped at the timeout.
    """
    request_keys = ["series_id", "run_at"]
    succeeded = F.col("outcome") == "ok"
    classified = evaluate_once(attempts, outcome=attempt_outcome())
    deduplicated = classified.withColumn(
        "body", F.when(succeeded, F.col("body"))
    ).distinct()
    allowed_attempts = top_rows(
        deduplicated, request_keys, ["requested_at", "response_id"], MAX_ATTEMPTS
    )
    wait_ms = F.least(F.coalesce("wait_ms", F.lit(0)), F.lit(TIMEOUT_MS))
    with_total_wait = allowed_attempts.withColumn(
        "waited_ms",
        F.sum(wait_ms).over(
            expanding_window(Window.partitionBy(*request_keys).orderBy("position"))
        ),
    )
    first_success = F.when(succeeded, F.col("position")).asc_nulls_last()
    return first_row(
        with_total_wait, request_keys, [first_success, F.desc("position")]
    ).select(
        *request_keys,
        F.col("position").alias("attempts"),
        "outcome",
        "response_id",
        "waited_ms",
        "body"
    )


def fetch(lake: Lake, requests: DataFrame, source: Source) -> DataFrame:
    """Send `requests` to `source` once, then save and return the outcomes and response bodies."""
    return lake.save("bronze/fetched", resolve_request_outcomes(source(requests)))


def recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Create a source that replays responses from the `api_responses` input table."""
    return RecordedSource(spread(read_table(spark, data_dir, "api_responses")))


def request_plan(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the lookback range, URL and object key for each registered series on `run_day`."""
    return plan_requests(read_table(spark, data_dir, "series_registry"), run_day)


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch from the recorded source with a timeout and two retries, and return the outcomes."""
    lake = Lake.for_run(spark, "fetch_with_retries")
    return fetch(
        lake, request_plan(spark, data_dir), recorded_source(spark, data_dir)
    ).drop("body")


def fetch_live_source(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Download every registered series from its URL and return each request's outcome.

    `options` are passed to `LiveSource`.
    """
    now = datetime.now(UTC)
    lake = Lake.for_run(spark, "fetch_live_source")
    fetched = fetch(
        lake, request_plan(spark, data_dir, now.date()), LiveSource(now, **options)
    )
    return fetched.select(
        "series_id",
        "attempts",
        "outcome",
        F.octet_length("body").cast("long").alias("body_bytes"),
    )
