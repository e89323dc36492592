"""State for deduplicating across micro-batches, however late a duplicate arrives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.streaming.runner import StreamJob


class SeenIds:
    """Tracks the IDs seen in each micro-batch of a job.

    A duplicate has the same event time as its original, so IDs are partitioned by a `period`
    derived from that time and a batch reads only its own range of partitions. Each entry stores its
    batch ID, so a retried batch can ignore the entries from its previous attempt.
    """

    def __init__(self, job: StreamJob, id_column: str, period: Column):
        self._id = id_column
        self._period = period.alias("period")
        schema = f"{id_column} bigint, batch_id bigint, period date"
        self._table = job.table("seen_ids", schema, "period", id_column)

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return distinct IDs from earlier batches within the ID and period ranges of `batch`.

        IDs increase with arrival, so the ID range filter also skips most files in those partitions.
        """
        entries = self._table.read().filter(F.col("batch_id") < batch_id)
        if self._table.is_written():
            batch_keys = batch.select(self._id, self._period)
            min_id, max_id, min_period, max_period = batch_keys.agg(
                F.min(self._id), F.max(self._id), F.min("period"), F.max("period")
            ).first()
            entries = entries.filter(
                F.col(self._id).between(min_id, max_id)
                & F.col("period").between(min_period, max_period)
            )
        return entries.select(self._id).distinct()

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's IDs to the state table."""
        batch_id_column = F.lit(batch_id).cast("long").alias("batch_id")
        self._table.append(rows.select(self._id, batch_id_column, self._period))
