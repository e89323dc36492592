"""Detect schema drift in source payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.payloads import infer_record_schemas
from macroseries.operators.evaluation import evaluate_once, spread
from macroseries.plans.bronze.snapshots import SNAPSHOT_KEY
from macroseries.sources.inputs import read_table

_FIELD_TYPE_KEY = ["field_name", "json_type"]


def detect_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Count records per snapshot, field and JSON type, and classify the schema drift.

    Only payloads that are non-empty arrays of objects are used. `drift` is relative to the series'
    previous such snapshot: 'first' (no previous snapshot), 'appeared', 'vanished' (zero
    occurrences) or 'stable'. Each payload is pre-aggregated to a few field and type counts in the
    task that parses it.
    """
    parsed = evaluate_once(snapshots, shapes=infer_record_schemas("payload"))
    fields = parsed.filter(F.array_size("shapes") > 0).select(
        *SNAPSHOT_KEY,
        F.array_size("shapes").cast("long").alias("records"),
        F.inline_outer(F.flatten("shapes")),
    )
    field_counts = (
        fields.groupBy(*SNAPSHOT_KEY, "records", *_FIELD_TYPE_KEY)
        .count()
        .repartition("series_id")
    )
    schemas = field_counts.groupBy(*SNAPSHOT_KEY, "records").agg(
        F.collect_list(F.struct(*_FIELD_TYPE_KEY, "count")).alias("shapes")
    )
    # Emit each field and type for both its own snapshot and the next to detect additions and removals.
    window = Window.partitionBy("series_id").orderBy("snapshot_date")
    current = F.struct("snapshot_date", "records")
    with_next = schemas.withColumns(
        {
            "pair": F.array(current, F.lead(current).over(window)),
            "first": F.rank().over(window) == 1,
        }
    )
    exploded = with_next.select(
        "series_id", "first", "pair", F.inline("shapes")
    ).select("*", F.posexplode(F.array_compact("pair")).alias("earlier", "snapshot"))
    is_current = F.col("earlier") == 0
    occurrences = F.zeroifnull(F.max(F.when(is_current, F.col("count"))))
    drift = (
        F.when(F.max(is_current & F.col("first")), "first")
        .when(F.min(is_current), "appeared")
        .when(occurrences == 0, "vanished")
        .otherwise("stable")
    )
    named_fields = exploded.filter(F.col("field_name").isNotNull())
    return named_fields.groupBy(
        "series_id", "snapshot.snapshot_date", *_FIELD_TYPE_KEY, "snapshot.records"
    ).agg(occurrences.alias("occurrences"), drift.alias("drift"))


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each snapshot and flag those added or removed."""
    return detect_schema_drift(spread(read_table(spark, data_dir, "bronze_snapshots")))
