"""Tests for bronze fetching, landing and auditing. All responses and payloads are synthetic."""

import io
import json
import os
import time
from datetime import date, datetime
from email.message import Message
from itertools import accumulate
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from macroseries import cli
from macroseries.plans.bronze.audits import audit_inflation, audit_quotes
from macroseries.plans.bronze.fetching import fetch, fetch_live_source, plan_requests
from macroseries.plans.bronze.landing import land
from macroseries.plans.bronze.trees import import_files
from macroseries.sources import remote
from macroseries.sources.inputs import read_table
from macroseries.sources.remote import LiveSource, http_get
from macroseries.sources.snapshot_files import write_files
from tests.awkward import payload
from tests.support import (
    data_files,
    make_df,
    local_path,
    make_registry,
    store_snapshots,
    tuples,
    write_inputs,
)

RUN_AT = datetime(2025, 1, 13, 19)


def test_request_lookback_uses_365_day_years(spark):
    registry_rows = [(1, 1, "fx", "fx_a", 3, "https://source.invalid/a?f=json", None)]
    (plan,) = plan_requests(
        make_df(spark, registry_rows, "series_registry"), RUN_AT.date()
    ).collect()
    assert plan.request_url == (
        "https://source.invalid/a?f=json&dataInicial=14%2F01%2F2022&dataFinal=13%2F01%2F2025"
    )
    assert plan.object_key == "bronze/fx_a/fx_a_2025-01-13.json"


def test_live_source_retries_twice_and_stops_on_success(spark, lake):
    responses_by_url = {
        "prompt": [(200, "[1]")],
        "recovers": [(503, None), (200, "<html>"), (200, "[2]")],
        "refuses": [(500, None), (500, None), (404, None), (200, "[3]")],
        "silent": [TimeoutError(), ConnectionResetError(), OSError()],
    }

    def fake_transport(url, timeout):
        assert timeout == 15
        response = responses_by_url[url].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    request_rows = list(enumerate([*responses_by_url, None]))
    requests_df = make_df(spark, request_rows, "series_id bigint, request_url string")
    fetched_df = fetch(
        lake, requests_df, LiveSource(RUN_AT, fake_transport, retry_pause=0.001)
    )
    assert tuples(fetched_df, "series_id", "attempts", "outcome", "body") == [
        (0, 1, "ok", "[1]"),
        (1, 3, "ok", "[2]"),
        (2, 3, "http_error", None),
        (3, 3, "no_answer", None),
        (4, 1, "no_answer", None),
    ]


def test_refused_connection_is_retried_with_backoff(spark):
    def fake_transport(url, timeout):
        raise ConnectionRefusedError

    requests_df = make_df(
        spark, [(1, "anywhere")], "series_id bigint, request_url string"
    )
    attempts_df = LiveSource(RUN_AT, fake_transport, retry_pause=0.1)(requests_df)
    (first,), (second,), (third,) = tuples(attempts_df, "requested_at")
    assert (second - first).total_seconds() >= 0.1
    assert (third - second).total_seconds() >= 0.2


def test_retry_backoff_does_not_block_other_requests(spark):
    def fake_transport(url, timeout):
        raise ConnectionRefusedError

    requests_df = spark.range(1000).selectExpr(
        "id AS series_id", "'anywhere' AS request_url"
    )
    attempts_df = LiveSource(RUN_AT, fake_transport, connections=4)(requests_df)
    timestamps = [ts for _, ts in tuples(attempts_df, "series_id", "requested_at")]
    assert len(timestamps) == 3000
    assert max(timestamps[::3]) < min(timestamps[1::3])
    for first, second, third in zip(
        timestamps[::3], timestamps[1::3], timestamps[2::3]
    ):
        assert (second - first).total_seconds() >= 1
        assert (third - second).total_seconds() >= 2


def test_live_source_respects_connection_limit(spark, lake):
    def fake_transport(url, timeout):
        opened_at = time.time()
        time.sleep(0.02)
        return 200, json.dumps([[opened_at, 1], [time.time(), -1]])

    requests_df = spark.range(600).selectExpr(
        "id AS series_id", "'anywhere' AS request_url"
    )
    bodies = tuples(
        fetch(lake, requests_df, LiveSource(RUN_AT, fake_transport, connections=7)),
        "body",
    )
    events = sorted(event for (body,) in bodies for event in json.loads(body))
    assert len(bodies) == 600
    assert 2 < max(accumulate(delta for _, delta in events)) <= 7


def test_live_fetch_reports_every_registered_series(spark, awkward_dir):
    report_df = fetch_live_source(
        spark, awkward_dir, transport=lambda url, timeout: (200, "[]")
    )
    registry_df = read_table(spark, awkward_dir, "series_registry")
    assert tuples(report_df) == [
        (series_id, 1, "ok", 2) if url else (series_id, 1, "no_answer", None)
        for series_id, url in tuples(registry_df, "series_id", "source_url")
    ]


def test_http_get_returns_status_and_decoded_body(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise HTTPError(request.full_url, 410, "Gone", Message(), io.BytesIO())
        response = io.BytesIO('["é"]'.encode())
        response.status, response.headers = 200, Message()
        return response

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    assert http_get("https://source.invalid/here", 15) == (200, '["é"]')
    assert http_get("https://source.invalid/gone", 15) == (410, None)
    with pytest.raises(TimeoutError):
        http_get("https://source.invalid/here", -1)
    with pytest.raises(ValueError, match="Not a web address"):
        http_get("file:///some/file", 15)


def test_rerun_overwrites_only_matching_series_and_date(spark, lake):
    def make_responses_df(*rows):
        attempts = [
            (n, series_id, RUN_AT, datetime(2025, 1, day, 19, n), status, 5, body)
            for n, (series_id, day, status, body) in enumerate(rows)
        ]
        return make_df(spark, attempts, "api_responses")

    registry_df = make_registry(spark, "fx", [1, 2])
    land(
        lake,
        make_responses_df(
            (1, 10, 200, "[0]"), (1, 13, 200, "[1]"), (2, 13, 200, "[2]")
        ),
        registry_df,
    )
    files_before = data_files(lake.bronze.path)
    rerun_df = make_responses_df(
        (1, 13, 200, "[3]"), (1, 13, 200, "["), (2, 13, 500, "[]"), (9, 13, 200, "[]")
    )
    for _ in range(2):
        land(lake, rerun_df, registry_df)
        stored_rows = tuples(lake.bronze.read(), "series_id", "payload")
        assert stored_rows == [(1, "[0]"), (1, "[3]"), (2, "[2]")]
    assert all(
        "2025-01-13" in name for name in files_before ^ data_files(lake.bronze.path)
    )
    assert tuples(lake.read_report("failed_fetches"), "series_id", "outcome") == [
        (2, "http_error")
    ]


def test_audit_exports_only_passing_series_in_date_order(spark, lake):
    valid_payload = payload(
        ("09/01/2024", "5.1"), ("02/01/2024", "4.9"), ("03/01/2024", "5")
    )
    store_snapshots(lake, {1: valid_payload, 2: payload(("02/01/2024", "0")), 3: "[]"})
    audit = audit_quotes(lake, make_registry(spark, "fx", [1, 2, 3, 4]))
    assert tuples(audit.findings, "series_id", "status", "long_gaps") == [
        (1, "passed", 1),
        (2, "failed", 0),
        (3, "unreadable", None),
        (4, "missing", None),
    ]
    exported_table = pq.read_table(local_path(lake.root) / "audited" / "fx")
    assert exported_table["fx_quote"].to_pylist() == [4.9, 5.0, 5.1]


def test_monthly_audit_reports_failure_reasons(spark, lake):
    store_snapshots(
        lake, {1: payload(("01/01/2024", "0.1"), ("15/01/2024", "x"), (None, "1"))}
    )
    audit = audit_inflation(lake, make_registry(spark, "inflation", [1]))
    assert tuples(lake.read_report("inflation_audit")) == [(1, "failed", 3, 1, 1, 1)]
    assert audit.exported.isEmpty()


def test_import_reports_unreadable_files_and_unknown_paths(spark, lake, tmp_path):
    bodies = [payload(("02/01/2024", "1"), indent=2), "[]", "{}", "[1]", "[{"]
    rows = [
        (f"2025-01-06/{series_id}.json", RUN_AT, body)
        for series_id, body in enumerate(bodies)
    ]
    rows.append(("bronze/fx_1/fx_1_2025-01-10.json", RUN_AT, bodies[0]))
    snapshots_df = make_df(
        spark, rows, "object_key string, modified_at timestamp_ntz, payload string"
    )
    write_files(snapshots_df, str(tmp_path / "files"))
    assert tuples(
        import_files(lake, str(tmp_path / "files")), "series_id", "value"
    ) == [(0, 1.0)]
    assert tuples(lake.read_report("unreadable_files"), "series_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert tuples(lake.read_report("unknown_paths")) == [(rows[-1][0],)]


def test_import_by_series_code_loads_last_modified_file_into_silver(lake, tmp_path):
    def write_snapshot(object_key, value, mtime):
        path = tmp_path / "tree" / object_key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(payload(("02/01/2024", value), indent=4))
        os.utime(path, (mtime, mtime))

    series_codes = ["dolar", "twin", "twin"]
    registry_rows = [
        (n, n, "fx", code, 3, None, None) for n, code in enumerate(series_codes)
    ]
    path_args = [
        "--inputs",
        write_inputs(tmp_path, series_registry=registry_rows),
        "--lake",
        lake.root,
    ]
    unmatched_keys = [
        "bronze/dolar/dolar_2025-02-30.json",
        "bronze/dolar/old/dolar_2025-01-10.json",
        "bronze/other/other_2025-01-10.json",
        "bronze/twin/twin_2025-01-10.json",
        "notes.txt",
    ]
    for key in unmatched_keys:
        write_snapshot(key, "9", 9000)
    write_snapshot("bronze/dolar/dolar_2025-01-09.json", "4.9", 2000)
    write_snapshot("bronze/dolar/dolar_2025-01-10.json", "5.0", 1000)

    def import_and_clean():
        assert cli.main(["import", "--tree", str(tmp_path / "tree"), *path_args]) == 0
        assert cli.main(["stage", "clean", *path_args]) == 0
        return tuples(lake.silver.read(), "market_id", "value", "snapshot_date")

    assert import_and_clean() == [(0, 4.9, date(2025, 1, 9))]
    unmatched_df = lake.read_report("imported_files").filter("series_id IS NULL")
    assert tuples(unmatched_df, "object_key", "snapshot_date") == [
        (key, None) for key in unmatched_keys
    ]
    files_before = data_files(lake.bronze.path) | data_files(lake.silver.path)
    import_and_clean()
    assert data_files(lake.bronze.path) | data_files(lake.silver.path) == files_before
    write_snapshot("bronze/dolar/dolar_2025-01-10.json", "5.1", 3000)
    assert import_and_clean() == [(0, 5.1, date(2025, 1, 10))]
