"""Tests that every job with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from macroseries import catalog
from macroseries.operators.skew import BROADCAST_ROWS_SETTING, HEAVY_KEY_ROWS_SETTING
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(filter(catalog.has_sql, catalog.jobs()))
CASES = [
    *[("sample", name) for name in JOBS_WITH_SQL],
    *[("awkward", name) for name in JOBS_WITH_SQL],
    *[("empty", name) for name in sorted(catalog.jobs())],
]

# The data dictionary lists columns even when the tables are empty.
EMPTY_INPUT_ROW_COUNTS = {"publish_gold_catalog": 31}

# Force the query plans used for very large inputs, in a time zone with a DST gap.
NON_DEFAULT_SETTINGS = {
    HEAVY_KEY_ROWS_SETTING: "70",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def compare(spark, data_dir, name):
    result_df = catalog.jobs()[name](spark, data_dir)
    if catalog.has_sql(name):
        assert_matches_sql(result_df, name, data_dir)
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    non_default_spark = spark.newSession()
    for key, value in NON_DEFAULT_SETTINGS.items():
        non_default_spark.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (non_default_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(compare, *inputs[dataset], name)
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
