"""Run a streaming job on a landing directory, or replay a recorded log through it."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macroseries.operators.evaluation import spread
from macroseries.sources.inputs import SCHEMAS, read_table
from macroseries.sources.lake import Lake
from macroseries.sources.tables import COMPRESSION, ParquetTable


class StreamJob(ABC):
    """Base class for jobs that incrementally update lake tables from a stream.

    Attributes:
        name: the job's directory name in the lake.
        source: the input table that defines the stream's schema.
        arrival: an integer SQL expression that orders a recorded log by arrival.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    arrival: ClassVar[str]

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = f"{lake.root}/streams/{self.name}"

    @classmethod
    def from_inputs(cls, lake: Lake, data_dir: str) -> Self:
        """Create the job, reading any static tables it needs from `data_dir`."""
        return cls(lake)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent if the latest batch is retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def table(
        self, name: str, schema: str, partition_column: str, *sort_by: str
    ) -> ParquetTable:
        """Return a Parquet table stored under the job's directory."""
        path = f"{self.folder}/{name}"
        return ParquetTable(
            self.lake.spark, path, schema, [partition_column], sort_by=sort_by
        )


def follow(
    job: StreamJob,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start `job` on the Parquet files in `landing_dir`, resuming from its checkpoint.

    If `every` is a trigger interval such as "5 minutes", the query keeps running. Otherwise it
    processes the available files and stops.
    """
    reader = job.lake.spark.readStream.schema(SCHEMAS[job.source])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(job.apply)
    triggered = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered.option("checkpointLocation", f"{job.folder}/checkpoint").start()


def replay(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], num_chunks: int = 3
) -> DataFrame:
    """Stream a full recorded input table through a job in a new lake and return its result.

    The log is written in chunks, in arrival order. The query stops after each chunk and resumes
    from its checkpoint, as it does in scheduled runs.
    """
    job = job_type.from_inputs(
        Lake.for_run(spark, job_type.name, start_from=data_dir), data_dir
    )
    events = read_table(spark, data_dir, job.source)
    landing_dir = f"{job.folder}/inbox"
    arrival = F.expr(job.arrival)
    min_arrival, max_arrival = events.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return job.result()
    chunk_width = (max_arrival - min_arrival) // num_chunks + 1
    for start in range(min_arrival, max_arrival + 1, chunk_width):
        chunk = events.filter(
            arrival.between(start, min(start + chunk_width - 1, max_arrival))
        )
        spread(chunk).write.mode("append").parquet(landing_dir, compression=COMPRESSION)
        follow(job, landing_dir).awaitTermination()
    return job.result()
