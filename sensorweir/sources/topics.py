"""Message topics backed by a Kafka cluster or by a Parquet directory that emulates one.

Both backends return rows with `schemas.MESSAGE_SCHEMA`, so every job runs unchanged on either.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from sensorweir import filesystem, schemas
from sensorweir.deployment import ProducerSettings
from sensorweir.operators import offsets
from sensorweir.session import task_slots
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sinks.file_table import empty_dataframe
from sensorweir.sources.tables import stream_parquet, table_path

# Maps the Kafka source's columns to their names in `schemas.MESSAGE_SCHEMA`.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "ingest_ts",
    "timestampType": "timestamp_type",
}

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
_ROW_IN_TASK_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Subscription:
    """Consumer settings: the `topics` to read (all, if empty), starting offsets and options.

    `start` applies only to the first run; afterwards a query resumes from its checkpoint.
    `options` are passed through to the source, e.g. `maxOffsetsPerTrigger` or `kafka.*` settings.
    """

    topics: Sequence[str] = ()
    start: Literal["earliest", "latest"] = "earliest"
    group_id: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


class Topics(Protocol):
    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Return a stream of messages from the subscribed topics."""

    def publish(
        self, messages: DataFrame, topic: str, settings: ProducerSettings
    ) -> None:
        """Append the `msg_key` and `msg_value` of a batch of rows to `topic`."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics backed by a Kafka cluster. Spark's Kafka connector must be on the classpath."""

    servers: str

    def source_options(self, subscription: Subscription) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": subscription.start,
        }
        if subscription.topics:
            options["subscribe"] = ",".join(subscription.topics)
        else:
            options["subscribePattern"] = "(?!__).*"
        if subscription.group_id:
            options["kafka.group.id"] = subscription.group_id
        return {**options, **subscription.options}

    def sink_options(self, topic: str, settings: ProducerSettings) -> dict[str, str]:
        producer_options = {
            f"kafka.{name}": value for name, value in settings.client_options().items()
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": topic,
            **producer_options,
        }

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream the subscribed topics. By default, large partitions are split across tasks."""
        default_options = {"minPartitions": str(task_slots(spark))}
        options = {**default_options, **self.source_options(subscription)}
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self, messages: DataFrame, topic: str, settings: ProducerSettings
    ) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        writer = records.write.format("kafka").options(
            **self.sink_options(topic, settings)
        )
        writer.mode("append").save()


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by Parquet files, for replays and for running without a broker.

    Consumer groups' starting offsets are stored in `groups_path`, by default `<path>/_groups`.
    """

    path: str
    groups_path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not filesystem.exists(spark, self.path):
            return empty_dataframe(spark, schemas.MESSAGE_SCHEMA)
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, schemas.MESSAGE_SCHEMA, subscription.options
        )
        if subscription.topics:
            messages = messages.filter(col("topic").isin(*subscription.topics))
        if subscription.start == "earliest":
            return messages
        return offsets.filter_unread_messages(
            messages, self._joining_point(spark, subscription.group_id)
        )

    def publish(
        self, messages: DataFrame, topic: str, settings: ProducerSettings
    ) -> None:
        """Append messages after the topic's highest offset, writing one topic partition per task."""
        existing_messages = self.read(messages.sparkSession).filter(
            col("topic") == topic
        )
        base_offset = existing_messages.agg(F.max("msg_offset") + 1).first()[0] or 0
        relative_offset = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        records = messages.select(
            "msg_key",
            "msg_value",
            lit(topic).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            (relative_offset + base_offset).alias("msg_offset"),
            current_timestamp().alias("ingest_ts"),
            lit(0).alias("timestamp_type"),
        )
        compression = settings.client_options()["compression.type"]
        records.write.parquet(self.path, mode="append", compression=compression)

    def _joining_point(self, spark: SparkSession, group_id: str | None) -> DataFrame:
        """Return partition end offsets as of the group's first subscription, saved for restarts."""
        if not group_id:
            raise ValueError(
                "starting at the latest offsets of a folder needs a group_id"
            )
        groups_path = self.groups_path or f"{self.path}/_groups"
        offset_log = BatchLog(f"{groups_path}/{group_id}", schemas.POSITIONS_SCHEMA)
        offset_log.append(0, offsets.end_positions(self.read(spark)))
        return offset_log.read(spark)


def stored_topics(data_dir: str, groups_path: str | None = None) -> FolderTopics:
    """Return topics backed by the `messages` table."""
    return FolderTopics(table_path(data_dir, "messages"), groups_path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns, so the record timestamp isn't mistaken for event time."""
    return records.select(*[col(old).alias(new) for old, new in _KAFKA_COLUMNS.items()])
