"""Base classes and helpers for streaming jobs on the live feed.

Deliveries can arrive days late and must still be processed, so no job sets a watermark. Stateful jobs keep
state in RocksDB for every game seen.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gamerank.operators.games import filter_timed_games
from gamerank.plans.scratch import new_scratch_path, scratch_scope
from gamerank.session import settings

FIRST_REVISION = 1

# Keep state off the executor heap, and checkpoint only each micro-batch's state changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def filter_initial_deliveries(feed: DataFrame) -> DataFrame:
    """Return first-revision deliveries with a valid start time, as produced by `filter_timed_games`."""
    return filter_timed_games(feed.where(col("revision") == FIRST_REVISION))


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including the job's transformations and sink."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". Without one, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(feed)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        # A query copies the session configuration when it starts.
        with settings(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def follow(self, feed: DataFrame, every: str | None = None) -> None:
        """Like `start`, but block until the query terminates."""
        self.start(feed, every).awaitTermination()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data delivered since the last run and return the `result`."""
        self.follow(feed)
        return self.result()


class AppendJob(FeedJob):
    """A job with an append-only output table. Spark's file sink commits each micro-batch exactly once."""

    schema: str

    @abstractmethod
    def additions(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into a stream of final rows to append."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            self.additions(feed)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )


class UpsertJob(FeedJob):
    """A job that upserts each micro-batch into tables versioned by batch ID.

    Writes are idempotent: a batch replayed after a restart is a no-op if its version is already written.
    """

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into a stream of new or updated rows."""

    @abstractmethod
    def apply(self, changes: DataFrame, version: int) -> None:
        """Apply one micro-batch of `changes`, advancing the tables to `version`."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            self.changes(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materialize the batch so its stateful operators run exactly once, however often it is read.
            # Reading it back in the job's own session enables adaptive query execution for downstream joins.
            path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.apply(self.spark.read.schema(batch.schema).parquet(path), batch_id)
