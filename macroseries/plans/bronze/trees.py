"""Import directory trees of JSON files named by series code or by date and series id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.kinds import SERIES_KEYS
from macroseries.operators.evaluation import spread
from macroseries.plans.bronze.landing import upsert_snapshots
from macroseries.plans.bronze.snapshots import (
    SNAPSHOT_KEY,
    USABLE_STATES,
    all_records,
    decode,
    repartition_snapshots,
    explode_records,
)
from macroseries.plans.silver.cleaning import clean
from macroseries.sources.inputs import read_table
from macroseries.sources.lake import Lake
from macroseries.sources.snapshot_files import list_files, with_payloads, write_files

_DAY = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_CODE_PATH_PATTERN = rf"(?s)\Abronze/(.+)/\1_{_DAY}\.json\z"
_DAY_PATH_PATTERN = rf"\A{_DAY}/(-?[0-9]+)\.json\z"


def import_tree(lake: Lake, root: str, registry: DataFrame) -> DataFrame:
    """Ingest the `bronze/<code>/<code>_<day>.json` files under `root` into bronze.

    A path is recognised if it has a valid date and a code matching exactly one registered series.
    Returns the `imported_files` report with one row per file; `series_id` and `snapshot_date` are
    null for unrecognised paths. Only new or modified files are read, so the import is idempotent.
    """
    series_per_code = F.count("*").over(Window.partitionBy("series_code"))
    codes = registry.select(
        "series_id", "series_code", series_per_code.alias("sharing")
    )
    code = _extract_path_part(_CODE_PATH_PATTERN, 1)
    snapshot_date = _extract_path_part(_CODE_PATH_PATTERN, 2).try_cast("date")
    # Use the path itself as the join key when it cannot be parsed, to avoid skew on a single key.
    code = F.when(F.year(snapshot_date) > 0, code).otherwise(
        F.concat(F.lit("/"), "object_key")
    )
    file_listing = list_files(lake.spark, root).withColumn("series_code", code)
    resolved_files = file_listing.join(
        codes.filter(F.col("sharing") == 1), "series_code", "left"
    ).select(
        "object_key",
        "series_id",
        F.when(F.col("series_id").isNotNull(), snapshot_date).alias("snapshot_date"),
        "modified_at",
    )
    report = lake.write_report("imported_files", resolved_files)
    upsert_snapshots(
        lake,
        report.dropna(),
        "imported",
        lambda changed_files: _load_payloads(changed_files, root),
    )
    return report


def import_files(lake: Lake, root: str) -> DataFrame:
    """Parse all records in the `<day>/<series id>.json` files, keeping their position in the file.

    Each file is read once. Files without an array of records are listed in the
    `unreadable_files` report, and paths that do not match the pattern in `unknown_paths`.
    """
    key_columns = {
        "series_id": _extract_path_part(_DAY_PATH_PATTERN, 2).try_cast("long"),
        "snapshot_date": _extract_path_part(_DAY_PATH_PATTERN, 1).try_cast("date"),
    }
    file_listing = lake.save(
        "bronze/listed", list_files(lake.spark, root).withColumns(key_columns)
    )
    is_valid_path = F.col("series_id").isNotNull() & F.col("snapshot_date").isNotNull()
    lake.write_report(
        "unknown_paths", file_listing.filter(~is_valid_path).select("object_key")
    )
    decoded = decode(_load_payloads(file_listing.filter(is_valid_path), root))
    stored = lake.save("bronze/records", decoded.drop("observations", "records"))
    unreadable = stored.filter(F.col("dates").isNull()).select(*SNAPSHOT_KEY, "status")
    lake.write_report("unreadable_files", unreadable)
    return explode_records(stored, all_records(), *SNAPSHOT_KEY)


def _load_payloads(file_listing: DataFrame, root: str) -> DataFrame:
    return with_payloads(
        repartition_snapshots(file_listing, file_listing.count()), root
    )


def _extract_path_part(layout: str, group: int) -> Column:
    return F.regexp_extract("object_key", layout, group)


def read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as a directory tree of JSON files and read it back as typed records."""
    lake = Lake.for_run(spark, "read_bronze_files")
    root = f"{lake.root}/bronze/files"
    object_key = F.format_string(
        "%s/%s.json", F.col("snapshot_date").cast("string"), "series_id"
    )
    snapshots = spread(read_table(spark, data_dir, "bronze_snapshots"))
    write_files(snapshots.withColumn("object_key", object_key), root)
    return import_files(lake, root)


def import_bronze_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as files named by series code, import and clean them, and report on each."""
    lake = Lake.for_run(spark, "import_bronze_tree")
    root = f"{lake.root}/exported"
    registry = read_table(spark, data_dir, "series_registry")
    write_files(spread(read_table(spark, data_dir, "bronze_snapshots")), root)
    imported = import_tree(lake, root, registry)
    clean(lake, registry)

    cleaning_report = lake.read_report("cleaning").select(
        *SNAPSHOT_KEY, *SERIES_KEYS, "reason"
    )
    silver_stats = (
        lake.silver.read()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("silver_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    status = (
        F.when(F.col("series_id").isNull(), "unknown_path")
        .when(F.col("reason").isNull(), "superseded")
        .when(F.col("reason").isin(USABLE_STATES), "cleaned")
        .otherwise("skipped")
    )
    return (
        imported.join(
            cleaning_report.join(silver_stats, SERIES_KEYS, "left"),
            SNAPSHOT_KEY,
            "left",
        )
        .select(
            *imported.columns,
            status.alias("status"),
            *silver_stats.drop(*SERIES_KEYS).columns,
        )
        .fillna(0, "silver_rows")
    )
