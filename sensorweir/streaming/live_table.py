"""Base class for result tables that a streaming query updates incrementally.

A live table never drops late rows unless it is given a watermark. After each micro-batch it matches
the batch operator's output for all input so far, regardless of arrival order or batch boundaries.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.streaming.control import StreamSpec


class LiveTable(ABC):
    """A result table and the streaming transformations that maintain it."""

    result: BatchLog | KeyedTable
    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the result table with one prepared micro-batch. Must be idempotent."""

    def start(self, stream: DataFrame, spec: StreamSpec) -> StreamingQuery:
        spec.require_continues(stream.sparkSession, self.result)
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return spec.start(writer.foreachBatch(self.apply))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark)

    def live_folders(self, spark: SparkSession) -> list[str]:
        """Return the data directories still in use by the result table and any history tables."""
        tables = [
            attr
            for attr in vars(self).values()
            if isinstance(attr, BatchLog | KeyedTable)
        ]
        return [folder for table in tables for folder in table.live_folders(spark)]

    def catch_up_state(self, batch: DataFrame, batch_id: int) -> bool:
        """Return whether this batch of a stateful query is already committed to the result table.

        If so, write it to the noop sink, since the state store only advances when it is computed.
        """
        is_replay = self.result.has_batch(batch.sparkSession, batch_id)
        if is_replay:
            batch.write.format("noop").mode("append").save()
        return is_replay
