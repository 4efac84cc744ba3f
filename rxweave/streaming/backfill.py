"""Backfill a streaming job by replaying static tables in sequential batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.times import epoch_seconds
from rxweave.sources import filesystem
from rxweave.streaming.job import StreamJob
from rxweave.workspace import new_scratch_path

DEFAULT_NUM_BATCHES = 3

_ARRIVAL_TIME_COLUMN = "received_at"


class BatchedFileSource:
    """A streaming file source that replays a table in ``deliveries`` batches.

    A table with a ``received_at`` column is split into equal time ranges on that column. Any other
    table is split by row hash.
    """

    def __init__(self, table: DataFrame, deliveries: int) -> None:
        self._spark = table.sparkSession
        self._folder = new_scratch_path(self._spark, "inbox")
        batched_table = table.withColumn(
            "delivery", _assign_batch_number(table, deliveries)
        )
        batched_table.write.partitionBy("delivery").parquet(f"{self._folder}/pending")
        filesystem.make_dir(self._spark, f"{self._folder}/arrived")
        reader = self._spark.readStream.schema(table.schema)
        self.stream = reader.parquet(
            f"{self._folder}/arrived", recursiveFileLookup=True
        )

    def deliver(self, batch_number: int) -> None:
        """Move the batch with the given zero-based number into the stream's input directory."""
        pending_path = f"{self._folder}/pending/delivery={batch_number}"
        if filesystem.exists(self._spark, pending_path):
            filesystem.move(
                self._spark, pending_path, f"{self._folder}/arrived/{batch_number}"
            )


def backfill(
    job: StreamJob, *tables: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay entire tables through a streaming job and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, like a
    scheduled incremental run.
    """
    sources = [BatchedFileSource(table, deliveries) for table in tables]
    for batch_number in range(deliveries):
        for source in sources:
            source.deliver(batch_number)
        job.start(*[source.stream for source in sources]).awaitTermination()
    return job.result()


def _assign_batch_number(table: DataFrame, deliveries: int) -> Column:
    if _ARRIVAL_TIME_COLUMN not in table.columns:
        return F.pmod(F.hash(*table.columns), F.lit(deliveries))
    arrival_ts = epoch_seconds(_ARRIVAL_TIME_COLUMN)
    min_ts, max_ts = table.agg(
        F.zeroifnull(F.min(arrival_ts)), F.zeroifnull(F.max(arrival_ts))
    ).first()
    return F.floor((arrival_ts - min_ts) * deliveries / (max_ts - min_ts + 1))
