"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxweave.sources.versioned import VersionedTable, empty_table
from rxweave.workspace import new_scratch_path, scratch_scope


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory.

    Spark delivers every micro-batch at least once, so table writes are idempotent: each carries
    the batch's tag and is skipped if already committed. A job restarted on the same directory
    neither loses nor duplicates input, regardless of where it stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.batch_session = spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``, such as ``"1 minute"``.

        Without an interval, process all available data and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> VersionedTable:
        """Return a versioned table in the job's directory, empty until first written."""
        return VersionedTable(
            f"{self.folder}/{name}", empty_table(self.spark, schema), key, merge
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            # Stage the batch so the source is read only once and the job's own session, where
            # adaptive query execution stays enabled, gets the rows with accurate size statistics.
            path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            staged_batch = self.batch_session.read.schema(batch.schema).parquet(path)
            self.apply(staged_batch, f"{query_id}.{batch_id}")
