"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.skew import BROADCAST_ROWS_SETTING, HEAVY_KEY_ROWS_SETTING
from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

# Force the query plans used for large, skewed inputs.
LARGE_SCALE_SETTINGS = {
    HEAVY_KEY_ROWS_SETTING: 5,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "ÉÀ İ ß ﬁ 漢字かな 😀😀 é no break   wide　 ﻿",
    "nul\x00inside\x00",
    "back\\slash\\ and 'quotes' \"too\" it's 12,345.6\n\n\nend\n",
]

_SYLLABLES = ["th", "er", "on", "an", "re", "ing", "st", "ou", "é", "ble", "tion", "ly"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return make_df(spark, rows, TEXT_SCHEMA).repartition(3)


def with_extra_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add a placeholder column for each of the given names."""
    return rows.withColumns({name: F.lit("clutter") for name in names})


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*rows.to_pydict().values(), strict=True))


def reference_components(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def row_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, rows.select(*columns or rows.columns).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
