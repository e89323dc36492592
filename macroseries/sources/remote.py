"""Sources for series requests: the live API, or a replay of recorded responses.

A source maps a DataFrame of requests (`series_id`, `request_url`) to an attempt log with the
schema of the `api_responses` input table. Failed attempts are recorded as ordinary rows, so one
failing series never aborts the others.
"""

import json
import math
import time
from bisect import insort
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from operator import attrgetter
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macroseries.functions.payloads import is_valid_json
from macroseries.operators.skew import lookup_join

TIMEOUT_MS = 15_000
# The initial attempt plus two retries.
MAX_ATTEMPTS = 3
FIRST_ERROR_STATUS = 400

Source = Callable[[DataFrame], DataFrame]
# Takes a URL and a timeout in seconds; returns the status and the body, or raises.
Transport = Callable[[str, float], tuple[int, str | None]]

_CONNECTIONS_PER_TASK = 4
# Limits the number of responses a task holds in memory.
_REQUESTS_PER_BATCH = 256
_CHUNK_BYTES = 1 << 16
_ATTEMPT_SCHEMA = pa.schema(
    [
        ("series_id", pa.int64()),
        ("attempt", pa.int32()),
        ("requested_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("wait_ms", pa.int32()),
        ("body", pa.string()),
    ]
)


def attempt_outcome() -> Column:
    """Classify each row of the attempt log as 'ok' or by its first matching failure reason."""
    status = F.col("http_status")
    wait_ms = F.col("wait_ms")
    return (
        F.when(wait_ms > TIMEOUT_MS, "timeout")
        .when(status.isNull() | wait_ms.isNull(), "no_answer")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~is_valid_json("body"), "bad_json")
        .otherwise("ok")
    )


@dataclass(frozen=True)
class RecordedSource:
    """Replays all recorded attempts for each requested series, without network access."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return lookup_join(
            self.responses, requests.select("series_id"), ["series_id"], "semi"
        )


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request. The timeout also acts as a deadline for slowly streamed responses."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url}")
    deadline = time.monotonic() + timeout
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as error:
        with error:
            return error.code, None
    with response:
        body = bytearray()
        while chunk := response.read1(_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(url)
            body += chunk
        return response.status, body.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class LiveSource:
    """Sends the requests from the executors.

    Attributes:
        run_at: the run's start time, in UTC.
        connections: the maximum number of concurrent requests across the cluster. Each task
            keeps several open, so that network I/O ties up few cores.
        retry_pause: the backoff in seconds before the first retry; doubled for the second.
    """

    run_at: datetime
    transport: Transport = http_get
    connections: int = 16
    retry_pause: float = 1.0

    def __call__(self, requests: DataFrame) -> DataFrame:
        num_tasks = math.ceil(self.connections / _CONNECTIONS_PER_TASK)
        request_urls = requests.select("series_id", "request_url")
        attempts = request_urls.repartition(num_tasks, "series_id").mapInArrow(
            partial(self._send_all, self.connections // num_tasks),
            from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True),
        )
        run_at = F.lit(self.run_at.replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        return attempts.select(
            F.xxhash64("series_id", run_at, "attempt").alias("response_id"),
            "series_id",
            run_at.alias("run_at"),
            "requested_at",
            "http_status",
            "wait_ms",
            "body",
        )

    def _send_all(
        self, connections: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send requests in batches, continuing with new batches while failed requests back off.

        Due retries take priority over new requests, so only recent failures stay queued.
        """
        pending = (
            record_batch.slice(offset, _REQUESTS_PER_BATCH).to_pylist()
            for record_batch in record_batches
            for offset in range(0, len(record_batch), _REQUESTS_PER_BATCH)
        )
        retry_queue: list[_RequestBatch] = []
        with ThreadPoolExecutor(connections) as pool:
            while batch := _next_request_batch(pending, retry_queue):
                time.sleep(max(batch.due - time.monotonic(), 0))
                results = list(
                    pool.map(partial(self._attempt, batch.number), batch.requests)
                )
                failed = [
                    request
                    for request, result in zip(batch.requests, results)
                    if request["request_url"] and not _succeeded(result)
                ]
                if failed and (attempt := batch.number + 1) < MAX_ATTEMPTS:
                    retry = _RequestBatch(
                        time.monotonic() + self.retry_pause * attempt, attempt, failed
                    )
                    insort(retry_queue, retry, key=attrgetter("due"))
                yield pa.RecordBatch.from_pylist(results, _ATTEMPT_SCHEMA)

    def _attempt(self, attempt: int, request: dict) -> dict:
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.monotonic()
        status, body = self._answer(request["request_url"])
        wait_ms = math.ceil((time.monotonic() - start_time) * 1000)
        values = (request["series_id"], attempt, requested_at, status, wait_ms, body)
        return dict(zip(_ATTEMPT_SCHEMA.names, values))

    def _answer(self, url: str | None) -> tuple[int | None, str | None]:
        if not url:
            return None, None
        try:
            return self.transport(url, TIMEOUT_MS / 1000)
        except (OSError, HTTPException, ValueError, LookupError):
            return None, None


class _RequestBatch(NamedTuple):
    """Requests to send as attempt `number` once the monotonic clock reaches `due`."""

    due: float
    number: int
    requests: list[dict]


def _next_request_batch(
    pending: Iterator[list[dict]], retry_queue: list[_RequestBatch]
) -> _RequestBatch | None:
    """Dequeue the next batch by priority: a due retry, new requests, then the earliest retry."""
    now = time.monotonic()
    if (not retry_queue or retry_queue[0].due > now) and (
        requests := next(pending, None)
    ):
        return _RequestBatch(now, 0, requests)
    return retry_queue.pop(0) if retry_queue else None


def _succeeded(result: dict) -> bool:
    status_ok = (result["http_status"] or FIRST_ERROR_STATUS) < FIRST_ERROR_STATUS
    return status_ok and result["wait_ms"] <= TIMEOUT_MS and _is_json(result["body"])


def _is_json(body: str | None) -> bool:
    try:
        # `int` rejects NaN and Infinity, which Python accepts but are not valid JSON.
        json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return True
