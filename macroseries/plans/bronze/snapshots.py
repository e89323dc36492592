"""Select and decode bronze snapshots, and build reports directly from them."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions import payloads
from macroseries.functions.columns import ColumnOrName, bind
from macroseries.operators.evaluation import evaluate_once, estimate_num_partitions
from macroseries.operators.skew import broadcast_rows
from macroseries.sources.inputs import read_table

SNAPSHOT_KEY = ["series_id", "snapshot_date"]
# A snapshot in one of these states overwrites its series in silver; 'no_valid_record' clears it.
USABLE_STATES = ["ok", "no_valid_record"]
# Number of narrow rows that one payload is equivalent to when sizing partitions.
_ROWS_PER_PAYLOAD = 250


def snapshot_recency_key() -> Column:
    """Return a sort key whose max is the last modified snapshot. Ties go to the earlier date."""
    return F.struct(
        "modified_at",
        (-F.unix_date("snapshot_date")).alias("earliness"),
        "snapshot_date",
    )


def repartition_snapshots(snapshots: DataFrame, count: int) -> DataFrame:
    """Repartition `count` snapshots to use all cores while keeping partition size bounded."""
    spark = snapshots.sparkSession
    num_partitions = max(
        estimate_num_partitions(spark, count * _ROWS_PER_PAYLOAD),
        spark.sparkContext.defaultParallelism,
    )
    return snapshots.repartition(num_partitions, *SNAPSHOT_KEY)


def get_latest_snapshots(
    snapshots: DataFrame, series: DataFrame | None = None
) -> DataFrame:
    """Return the latest snapshot of each series, inner-joined with `series` if given.

    The latest keys are computed from three narrow columns, and payloads are read only for their
    dates. Dates with few keys, such as those of stale series, use a broadcast join up to the
    broadcast row limit. Payloads are shuffled at most once and never sorted.
    """
    latest_keys = snapshots.groupBy("series_id").agg(
        F.max(snapshot_recency_key())["snapshot_date"].alias("snapshot_date")
    )
    if series is not None:
        latest_keys = latest_keys.join(series, "series_id")
    date_counts = sorted(
        (count, day)
        for day, count in latest_keys.groupBy("snapshot_date").count().collect()
    )
    broadcast_limit = broadcast_rows(snapshots.sparkSession)
    split_index = sum(
        total <= broadcast_limit
        for total in accumulate(count for count, _ in date_counts)
    )

    def join_snapshots(selected_counts: list[tuple], join_hint: str) -> DataFrame:
        date_filter = F.col("snapshot_date").isin([day for _, day in selected_counts])
        filtered = snapshots.filter(date_filter)
        joined = filtered.join(
            latest_keys.filter(date_filter).hint(join_hint), SNAPSHOT_KEY
        )
        if join_hint != "broadcast":
            return joined
        return repartition_snapshots(joined, sum(count for count, _ in selected_counts))

    return join_snapshots(date_counts[:split_index], "broadcast").union(
        join_snapshots(date_counts[split_index:], "shuffle_hash")
    )


def decode(snapshots: DataFrame) -> DataFrame:
    """Replace `payload` with its parsed columns, keeping one row per snapshot.

    `raw_dates`, `dates`, `values`: all records in payload order, null where parsing fails.
    `observations`: the first valid record for each date, sorted by date.
    `records`: the length of the JSON array.
    `status`: 'missing', 'empty', 'unreadable', 'bad_date', 'no_valid_record' or 'ok'.

    The arrays are null unless the payload is a JSON array of objects.
    """
    status = (
        F.when(F.col("payload").isNull(), "missing")
        .when(payloads.is_empty_document("payload"), "empty")
        .when(F.col("dates").isNull(), "unreadable")
        .when(payloads.has_malformed_date("raw_dates", "dates"), "bad_date")
        .when(~payloads.has_valid_record("dates", "values"), "no_valid_record")
        .otherwise("ok")
    )
    typed = bind(payloads.parse_raw_records("payload"), payloads.typed_columns)
    parsed = evaluate_once(snapshots, typed=typed).select(*snapshots.columns, "typed.*")
    return parsed.withColumns(
        {
            "observations": payloads.first_valid_per_date("dates", "values"),
            "records": F.coalesce(
                F.array_size("dates"), payloads.array_length("payload")
            ),
            "status": status,
        }
    ).drop("payload")


def decode_latest_snapshots(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per registered series with its market, kind and decoded latest snapshot."""
    series = registry.select("series_id", "market_id", "series_kind")
    latest = get_latest_snapshots(snapshots, series)
    # Avoid an outer join: Spark only knows the payloads' compressed size and could broadcast them.
    missing_series = series.join(
        snapshots.select("series_id").distinct(), "series_id", "left_anti"
    )
    return decode(latest.unionByName(missing_series, allowMissingColumns=True))


def explode_records(
    decoded: DataFrame, records: ColumnOrName, *columns: str
) -> DataFrame:
    """Explode the `records` array into one row per struct, with `columns` and the struct fields."""
    # A plain explode makes Catalyst add a filter that evaluates the array two more times.
    exploded = decoded.select(*columns, F.explode_outer(records).alias("record"))
    return exploded.filter(F.col("record").isNotNull()).select(*columns, "record.*")


def all_records() -> Column:
    """Return an array of a decoded snapshot's records, valid or not, each with its `ordinal`."""
    return payloads.zip_records(
        ordinal=payloads.array_indices("dates"),
        raw_date="raw_dates",
        obs_date="dates",
        value="values",
    )


def report_snapshot_status(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each registered series' snapshot count and its latest snapshot's cleaning status."""
    clean_rows = F.when(
        F.col("status") == "ok", F.array_size("observations")
    ).otherwise(0)
    latest = decode_latest_snapshots(registry, snapshots).select(
        "series_id",
        "snapshot_date",
        "status",
        "records",
        clean_rows.alias("clean_rows"),
    )
    return latest.join(
        snapshots.groupBy("series_id").count(), "series_id", "left"
    ).select(
        "series_id",
        F.coalesce("count", F.lit(0)).alias("snapshots"),
        "snapshot_date",
        "status",
        "records",
        F.col("clean_rows").cast("long"),
    )


def preview_snapshots(snapshots: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` records of each series' latest snapshot, valid or not."""
    parsed = evaluate_once(
        get_latest_snapshots(snapshots), raw=payloads.parse_raw_records("payload")
    )
    previews = parsed.select(
        *SNAPSHOT_KEY,
        F.array_size("raw").cast("long").alias("records"),
        payloads.typed_columns(F.slice("raw", 1, count)).alias("head"),
    )
    return explode_records(
        previews.select("*", "head.*"), all_records(), *SNAPSHOT_KEY, "records"
    ).select("series_id", "ordinal", "snapshot_date", "records", "raw_date", "value")


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered series' latest snapshot, if any, and whether it can be cleaned."""
    registry = read_table(spark, data_dir, "series_registry")
    return report_snapshot_status(
        registry, read_table(spark, data_dir, "bronze_snapshots")
    )


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw records of each series' latest snapshot."""
    return preview_snapshots(read_table(spark, data_dir, "bronze_snapshots"))
