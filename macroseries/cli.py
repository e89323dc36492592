"""Command-line interface: `python -m macroseries <command>`. Use `--help` to list commands."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.plans.bronze.fetching import recorded_source
from macroseries.plans.bronze.trees import import_tree
from macroseries.plans.gold.incremental import apply_feed_updates
from macroseries.plans.gold.quality import log_failures
from macroseries.plans.refresh.full import STAGES, Refresh, next_run_id, republish
from macroseries.plans.silver.retention import trim_to_lookback
from macroseries.session import build_session
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.remote import LiveSource
from macroseries.streaming.feed import CleanFeed, FeedHealth, MonthlyTotals
from macroseries.streaming.runner import follow
from macroseries.streaming.snapshots import SnapshotRefresh
from macroseries.streaming.ticks import DailyRegime, QuoteSessions, StressAlerts

STREAMS = {
    job.name: job
    for job in (
        SnapshotRefresh,
        CleanFeed,
        MonthlyTotals,
        FeedHealth,
        DailyRegime,
        StressAlerts,
        QuoteSessions,
    )
}
DAY_OPTIONS = ["run_day", "as_of", "first_day", "last_day"]
# Exit code for a command that ran to completion but had a data quality test fail.
EXIT_TESTS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("macroseries").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macroseries", description="Economic series on Spark."
    )
    commands = parser.add_subparsers(required=True)
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    lake = argparse.ArgumentParser(add_help=False, parents=[inputs])
    lake.add_argument("--lake", required=True, help="the root of the lake")
    lake.add_argument(
        "--start-from", help="input tables whose bronze and silver a new lake holds"
    )
    lake.add_argument("--buckets", type=int, help="groups of markets in a new lake")
    lake.add_argument(
        "--database", help="the catalog database of staging and the facts"
    )

    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)

    run = commands.add_parser("run", parents=[inputs], help="run one job")
    run.add_argument("job", choices=catalog.jobs(), metavar="job")
    run.add_argument(
        "--output", help="a new folder for the result; otherwise its top is shown"
    )
    for name in DAY_OPTIONS:
        flag = f"--{name.replace('_', '-')}"
        run.add_argument(
            flag, type=date.fromisoformat, help="for the jobs that take this day"
        )
    run.add_argument(
        "--instant", type=datetime.fromisoformat, help="for a vintage, in UTC"
    )
    run.add_argument("--database", help="for the job that publishes the catalog")
    run.set_defaults(command=_cmd_run)

    source = argparse.ArgumentParser(add_help=False, parents=[lake])
    source.add_argument(
        "--run-day", type=date.fromisoformat, help="by default today, in UTC"
    )
    source.add_argument(
        "--recorded", action="store_true", help="use the recorded answers"
    )
    source.add_argument("--connections", type=int, default=LiveSource.connections)
    source.add_argument(
        "--retry-pause", type=float, default=180, help="seconds between tries"
    )

    refresh = commands.add_parser(
        "refresh", parents=[source], help="refresh every layer of a lake"
    )
    refresh.add_argument(
        "--run-id", help="by default the day's unfinished run, or else a new one"
    )
    refresh.set_defaults(
        command=lambda options: _get_exit_code(_build_refresh(options).run())
    )

    stage = commands.add_parser(
        "stage", parents=[source], help="run one stage of the refresh"
    )
    stage.add_argument("stage", choices=STAGES)
    stage.set_defaults(command=_cmd_stage, run_id="single stage")

    tree = commands.add_parser(
        "import", parents=[lake], help="land a tree of JSON files in bronze"
    )
    tree.add_argument(
        "--tree", required=True, help="the folder that holds bronze/<code>/"
    )
    tree.set_defaults(command=_cmd_import)

    merge = commands.add_parser(
        "merge", parents=[lake], help="merge the feed into a lake"
    )
    merge.set_defaults(command=_cmd_merge)

    trim = commands.add_parser(
        "trim", parents=[lake], help="trim a lake to the lookbacks"
    )
    trim.add_argument("--as-of", type=date.fromisoformat, required=True)
    trim.set_defaults(command=_cmd_trim)

    stream = commands.add_parser("follow", parents=[lake], help="run a streaming job")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help='such as "5 minutes"; otherwise stop when caught up'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(command=_cmd_follow)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(
        _get_or_create_session(),
        options.lake,
        options.start_from,
        options.buckets,
        options.database,
    )


def _load_lake_and_registry(options: argparse.Namespace) -> tuple[Lake, DataFrame]:
    lake = _open_lake(options)
    registry = read_table(lake.spark, options.inputs, "series_registry")
    lake.size_for(registry)
    return lake, registry


def _get_exit_code(failures: list[str]) -> int:
    log_failures(failures)
    return EXIT_TESTS_FAILED if failures else 0


def _cmd_list(options: argparse.Namespace) -> int:
    jobs = sorted(catalog.jobs().items())
    sys.stdout.write(
        "".join(f"{name:27} {job.__doc__.splitlines()[0]}\n" for name, job in jobs)
    )
    return 0


def _cmd_run(options: argparse.Namespace) -> int:
    job, failures = catalog.jobs()[options.job], []
    job_params = inspect.signature(job).parameters.keys()
    kwargs = {
        k: v for k in [*DAY_OPTIONS, "instant", "database"] if (v := vars(options)[k])
    }
    if unsupported := kwargs.keys() - job_params:
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    if "on_failure" in job_params:
        kwargs["on_failure"] = failures.extend
    result_df = job(_get_or_create_session(), options.inputs, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return _get_exit_code(failures)


def _build_refresh(options: argparse.Namespace) -> Refresh:
    (lake, registry), now = _load_lake_and_registry(options), datetime.now(UTC)
    run_day = options.run_day or now.date()
    if options.recorded:
        source = recorded_source(lake.spark, options.inputs)
    else:
        source = LiveSource(now, connections=options.connections)
    run_id = options.run_id or next_run_id(lake, run_day)
    return Refresh(lake, registry, source, run_id, run_day, options.retry_pause)


def _cmd_stage(options: argparse.Namespace) -> int:
    return _get_exit_code(_build_refresh(options).run_alone(options.stage))


def _cmd_import(options: argparse.Namespace) -> int:
    lake, registry = _load_lake_and_registry(options)
    report = import_tree(lake, options.tree, registry)
    counts = report.select(
        F.count("*").alias("files"), F.count("series_id").alias("understood")
    )
    lake.write_counts("import_counts", counts.first().asDict())
    return 0


def _cmd_merge(options: argparse.Namespace) -> int:
    lake, registry = _load_lake_and_registry(options)
    apply_feed_updates(
        lake, read_table(lake.spark, options.inputs, "observation_feed"), registry
    )
    return 0


def _cmd_trim(options: argparse.Namespace) -> int:
    lake, registry = _load_lake_and_registry(options)
    lake.write_report("retention", trim_to_lookback(lake, registry, options.as_of))
    republish(lake)
    return 0


def _cmd_follow(options: argparse.Namespace) -> int:
    job = STREAMS[options.stream].from_inputs(_open_lake(options), options.inputs)
    follow(
        job, options.inbox, options.every, options.files_per_batch
    ).awaitTermination()
    return 0
