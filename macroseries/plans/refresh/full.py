"""Resumable full refresh of every layer."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from macroseries.operators.evaluation import run_concurrently
from macroseries.plans.bronze.fetching import (
    DEFAULT_RUN_DAY,
    plan_requests,
    recorded_source,
)
from macroseries.plans.bronze.landing import land
from macroseries.plans.gold.quality import (
    FailureHandler,
    check_facts,
    read_failed_checks,
    log_failures,
    publish_facts,
)
from macroseries.plans.silver.cleaning import clean
from macroseries.plans.silver.loading import reload_staging
from macroseries.sources import files
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.remote import Source
from macroseries.sources.workspace import new_run_folder

STAGES = ("extract", "clean", "load", "build", "test")
STAGE_RETRIES = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """A single run of all five pipeline stages on a lake.

    Every stage is idempotent and has its completion marker stored in the lake under the `run_id`.
    Rerunning with the same id resumes at the first unfinished stage, while a new id
    refreshes everything.

    Attributes:
        run_day: the end date of each series' lookback window.
        retry_pause: seconds to wait before retrying a failed stage.
    """

    lake: Lake
    registry: DataFrame
    source: Source
    run_id: str
    run_day: date = DEFAULT_RUN_DAY
    retry_pause: float = 0.0

    def stages(self) -> dict[str, Callable[[], object]]:
        """Return the stages in execution order. Each reads the previous stage's output."""
        lake, registry = self.lake, self.registry
        build_requests = partial(plan_requests, registry, self.run_day)
        return {
            "extract": lambda: land(lake, self.source(build_requests()), registry),
            "clean": lambda: clean(lake, registry),
            "load": lambda: reload_staging(lake),
            "build": lambda: publish_facts(lake, lake.staging.read_long()),
            "test": lambda: check_facts(lake),
        }

    def is_finished(self, stage: str) -> bool:
        """Return whether this run has completed `stage`."""
        return files.exists(self.lake.spark, self._marker(stage))

    def run_through(self, last_stage: str) -> None:
        """Run the unfinished stages up to and including `last_stage`."""
        stages = self.stages()
        for name in list(stages)[: list(stages).index(last_stage) + 1]:
            if not self.is_finished(name):
                self._attempt(name, stages[name])
                files.write_marker(self.lake.spark, self._marker(name))

    def run(self) -> list[str]:
        """Run all unfinished stages and return a message for each failed data quality check."""
        self.run_through(STAGES[-1])
        return read_failed_checks(self.lake)

    def run_alone(self, stage: str) -> list[str]:
        """Run one stage on the existing lake, even if finished, and return its failed quality checks."""
        self._attempt(stage, self.stages()[stage])
        return read_failed_checks(self.lake) if stage == STAGES[-1] else []

    def _attempt(self, name: str, stage_fn: Callable[[], object]) -> None:
        _log.info("Run %s: starting stage %s", self.run_id, name)
        for _ in range(STAGE_RETRIES):
            try:
                stage_fn()
                return
            except Exception:
                _log.exception("Stage %s failed and will be tried again", name)
                time.sleep(self.retry_pause)
        stage_fn()

    def _marker(self, stage: str) -> str:
        return _finished_marker_path(self.lake, self.run_id, stage)


def _finished_marker_path(lake: Lake, run_id: str, stage: str) -> str:
    return f"{lake.root}/runs/{run_id}/{stage}.finished"


def next_run_id(lake: Lake, run_day: date) -> str:
    """Return the id of the unfinished run for `run_day`, or a new id if there is none."""
    run_ids = (f"{run_day}.{run_number}" for run_number in count(1))
    return next(
        run_id
        for run_id in run_ids
        if not files.exists(lake.spark, _finished_marker_path(lake, run_id, "test"))
    )


def republish(lake: Lake) -> None:
    """Rebuild staging and both fact tables from silver after most of its series have changed."""
    silver = lake.silver.read()
    run_concurrently(
        lake.spark, partial(reload_staging, lake), partial(publish_facts, lake, silver)
    )


def recorded_refresh(lake: Lake, data_dir: str, run_id: str) -> Refresh:
    """Create a refresh of `lake` that uses the registry and recorded responses in `data_dir`."""
    registry = read_table(lake.spark, data_dir, "series_registry")

    def replay_responses(requests: DataFrame) -> DataFrame:
        return recorded_source(lake.spark, data_dir)(requests)

    return Refresh(lake, registry, replay_responses, run_id)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    on_failure: FailureHandler = log_failures,
) -> DataFrame:
    """Refresh every layer from recorded responses and return the published monthly fact table.

    Layers are written under `lake_root`, which defaults to a new directory in the shared workspace.
    Failed data quality checks are passed to `on_failure`.
    """
    lake = Lake(
        spark, lake_root or new_run_folder(spark, "full_refresh"), start_from=data_dir
    )
    if failures := recorded_refresh(lake, data_dir, run_id=uuid.uuid4().hex).run():
        on_failure(failures)
    return lake.monthly_fact.read()
