"""Helpers to validate checkpoints, start streaming queries and await their termination."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorweir import filesystem
from sensorweir.sinks.file_table import FileTable

AVAILABLE_NOW = "available-now"

_POLL_SECONDS = 1


class CheckpointMismatchError(RuntimeError):
    """Raised when a table's committed batches are inconsistent with its query's checkpoint."""


class StreamingSink(Protocol):
    path: str

    def last_batch(self, spark: SparkSession) -> int | None: ...


@dataclass(frozen=True)
class StreamSpec:
    """A streaming query's name, checkpoint location and trigger.

    `trigger` is an interval such as "10 seconds" for a query that runs until it is stopped, or
    `AVAILABLE_NOW` for one that stops after processing all available data.
    """

    name: str
    checkpoint: str
    trigger: str = AVAILABLE_NOW

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.queryName(self.name).option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger == AVAILABLE_NOW:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.trigger).start()

    def require_continues(self, spark: SparkSession, table: StreamingSink) -> None:
        """Raise `CheckpointMismatchError` if the checkpoint and the table are out of sync.

        Sinks skip batch IDs they have already committed, so an empty or stale checkpoint would
        cause new batches to be silently dropped. If the checkpoint is ahead, the table would be
        missing the batches in between.
        """
        last_written, last_planned, last_committed = (
            -1 if batch_id is None else batch_id
            for batch_id in (
                table.last_batch(spark),
                filesystem.get_latest_batch_id(spark, f"{self.checkpoint}/offsets"),
                filesystem.get_latest_batch_id(spark, f"{self.checkpoint}/commits"),
            )
        )
        if not last_committed <= last_written <= last_planned:
            raise CheckpointMismatchError(
                f"{table.path} holds {last_written + 1} batches, but {self.checkpoint} has finished "
                f"{last_committed + 1}; restore the one that is behind, or start both afresh"
            )


def append_to(stream: DataFrame, table: FileTable, spec: StreamSpec) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics across restarts."""
    spec.require_continues(stream.sparkSession, table)
    return spec.start(table.stream_writer(stream))


def run_together(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries. If one fails at startup or while running, stop the others and raise."""
    started = []
    try:
        for query in queries:
            started.append(query)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            query.stop()
