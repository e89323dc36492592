"""Tests for the full refresh: idempotency, restarts, retries and the CLI."""

from dataclasses import dataclass, field
from functools import partial

import pytest

from macroseries import cli
from macroseries.plans.gold.quality import QUALITY_REPORT
from macroseries.plans.refresh.drill import simulate_restarts
from macroseries.plans.refresh.full import STAGES, Refresh, recorded_refresh, republish
from macroseries.sources.inputs import read_silver
from macroseries.sources.lake import Lake
from macroseries.sources.remote import LiveSource
from macroseries.sources.tables import ParquetTable
from tests.support import (
    SimulatedInterrupt,
    assert_matches_sql,
    assert_published_from_silver,
    data_files,
    interrupt,
    tuples,
)


def collect_layers(lake):
    tables = [lake.bronze, lake.silver, lake.daily_fact, lake.monthly_fact]
    other_dfs = [lake.staging.read_long(), lake.read_report(QUALITY_REPORT)]
    return [tuples(df) for df in [*(table.read() for table in tables), *other_dfs]]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("unbroken")), start_from=awkward_dir)
    recorded_refresh(lake, awkward_dir, "first").run()
    return lake


def test_run_restarted_twice_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, unbroken
):
    assert collect_layers(
        simulate_restarts(spark, awkward_dir, str(tmp_path))
    ) == collect_layers(unbroken)


def test_rerun_is_idempotent_even_if_interrupted(awkward_dir, unbroken, monkeypatch):
    before = collect_layers(unbroken)
    rerun = recorded_refresh(unbroken, awkward_dir, "second")
    rerun.run_through("extract")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ParquetTable, "_publish", interrupt)
        rerun.run()
    assert not rerun.is_finished("clean")
    rerun.run()
    assert collect_layers(unbroken) == before


@dataclass(frozen=True)
class ScriptedRefresh(Refresh):
    """Refresh stub that records stage attempts and fails a stage once per entry in `failures`."""

    started: list[str] = field(default_factory=list)
    failures: list[str] = field(default_factory=list)

    def stages(self):
        return {
            name: lambda name=name: self._start(name)
            for name in ("bronze", "silver", "facts")
        }

    def _start(self, name):
        self.started.append(name)
        if name in self.failures:
            self.failures.remove(name)
            raise OSError(name)


def test_retries_stage_twice_and_skips_completed_stages_on_resume(lake):
    run = ScriptedRefresh(
        lake, None, None, "run", failures=["bronze"] * 2 + ["silver"] * 3
    )
    with pytest.raises(OSError, match="silver"):
        run.run_through("facts")
    assert run.started == ["bronze"] * 3 + ["silver"] * 3
    resumed_run = ScriptedRefresh(lake, None, None, "run")
    resumed_run.run_through("facts")
    assert resumed_run.started == ["silver", "facts"]


def test_refresh_command_exits_nonzero_on_failed_data_tests(
    spark, awkward_dir, tmp_path
):
    path_args = [
        "--inputs",
        awkward_dir,
        "--start-from",
        awkward_dir,
        "--lake",
        str(tmp_path),
    ]
    assert cli.main(["refresh", "--recorded", *path_args]) == cli.EXIT_TESTS_FAILED
    assert_matches_sql(
        Lake(spark, str(tmp_path)).monthly_fact.read(), "full_refresh", awkward_dir
    )


def test_run_command_writes_output_of_listed_job(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "current_fx " in capsys.readouterr().out
    output = str(tmp_path / "result")
    assert (
        cli.main(["run", "current_fx", "--inputs", awkward_dir, "--output", output])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), "current_fx", awkward_dir)


@pytest.fixture
def built(spark, awkward_dir, tmp_path):
    """Return a lake with staging and fact tables published from the input silver data."""
    lake = Lake(spark, str(tmp_path), start_from=awkward_dir, buckets=2)
    lake.silver.store_initial()
    republish(lake)
    return lake


def test_merge_command_propagates_to_downstream_layers(awkward_dir, built):
    assert cli.main(["merge", "--inputs", awkward_dir, "--lake", built.root]) == 0
    assert_matches_sql(built.daily_fact.read(), "incremental_daily_fact", awkward_dir)
    assert_published_from_silver(built)


def test_trim_command_propagates_to_downstream_layers(awkward_dir, built):
    count_before = built.daily_fact.read().count()
    path_args = ["--inputs", awkward_dir, "--lake", built.root]
    assert cli.main(["trim", "--as-of", "2025-01-13", *path_args]) == 0
    assert_matches_sql(
        built.read_report("retention"), "lookback_retention", awkward_dir
    )
    assert built.daily_fact.read().count() < count_before
    assert_published_from_silver(built)


def test_individual_stages_rerun_without_calling_source(
    awkward_dir, built, monkeypatch
):
    monkeypatch.setattr(LiveSource, "__call__", interrupt)
    path_args = ["--inputs", awkward_dir, "--lake", built.root]
    for _ in range(2):
        before = data_files(built.root)
        assert cli.main(["stage", "build", *path_args]) == 0
        assert {name.split("/")[0] for name in before ^ data_files(built.root)} == {
            "gold"
        }
        assert cli.main(["stage", "test", *path_args]) == cli.EXIT_TESTS_FAILED


def test_same_day_refresh_resumes_only_incomplete_run(empty_dir, tmp_path, monkeypatch):
    started = []
    stages = {name: partial(started.append, name) for name in STAGES}
    command = [
        "refresh",
        "--run-day",
        "2025-01-13",
        "--inputs",
        empty_dir,
        "--lake",
        str(tmp_path),
    ]
    monkeypatch.setattr(Refresh, "stages", lambda self: {**stages, "load": interrupt})
    with pytest.raises(SimulatedInterrupt):
        cli.main(command)
    monkeypatch.setattr(Refresh, "stages", lambda self: stages)
    assert cli.main(command) == cli.main(command) == 0
    assert started == [*STAGES, *STAGES]


@pytest.mark.parametrize("job", ["gold_quality_report", "full_refresh"])
def test_run_command_writes_output_and_reports_failed_data_tests(
    spark, awkward_dir, tmp_path, job
):
    output = str(tmp_path / "result")
    assert (
        cli.main(["run", job, "--inputs", awkward_dir, "--output", output])
        == cli.EXIT_TESTS_FAILED
    )
    assert_matches_sql(spark.read.parquet(output), job, awkward_dir)


def test_refreshed_lake_is_readable_as_analysis_input(spark, unbroken):
    staging_df = read_silver(spark, unbroken.staging.path)
    assert tuples(staging_df) == tuples(unbroken.silver.read(), *staging_df.columns)


def test_run_command_forwards_date_arguments(spark, awkward_dir, capsys):
    cli.main(
        ["run", "request_plan", "--inputs", awkward_dir, "--run-day", "2030-02-01"]
    )
    assert "01/02/2030" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no as_of"):
        cli.main(
            ["run", "current_fx", "--inputs", awkward_dir, "--as-of", "2030-02-01"]
        )
