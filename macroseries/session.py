"""Build a Spark session tuned for these jobs.

These settings only affect performance and cleanup; the jobs give the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing and sliding windows cost far more per byte than Spark's defaults assume, so even a
    # small input or shuffle is worth distributing across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Every sort and aggregation first zeroes a full memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # A refresh or micro-batch generates several times the 100 classes Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams checkpoint in every micro-batch, so let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("macroseries")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
