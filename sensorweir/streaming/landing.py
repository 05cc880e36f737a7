"""Stateless ingestion from topics to files. Late readings go to their event-time partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from sensorweir import schemas
from sensorweir.deployment import (
    CONSUMER_METRICS_OPTIONS,
    SERVICES,
    SITE_TIMEZONE,
    LandingService,
)
from sensorweir.functions.clock import to_local_date, to_local_hour
from sensorweir.functions.payload import READING_FIELDS, rejection_reason
from sensorweir.operators import offsets
from sensorweir.operators.readings import (
    decode_messages,
    flatten_readings,
    with_partition_columns,
)
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sinks.file_table import FileTable, column_names, landed_table
from sensorweir.sinks.object_store import ObjectStore
from sensorweir.sources.topics import Subscription, Topics
from sensorweir.streaming.control import (
    AVAILABLE_NOW,
    StreamSpec,
    append_to,
    run_together,
)

DECODED_MESSAGE_SCHEMA = "key string, value string, timestamp timestamp"


def land_readings(
    messages: DataFrame, table: FileTable, spec: StreamSpec, skip_mistyped: bool = False
) -> StreamingQuery:
    """Write one reading per message, with any message and partition columns the table defines."""
    readings = flatten_readings(
        messages, keep=messages.columns, skip_mistyped=skip_mistyped
    )
    return append_to(with_partition_columns(readings), table, spec)


def raw_archive(path: str) -> FileTable:
    """Return an unpartitioned JSON Lines table of raw payloads and record times in milliseconds."""
    return FileTable(path, schemas.RAW_ARCHIVE_SCHEMA, "json")


def archive_messages(
    messages: DataFrame, archive: FileTable, spec: StreamSpec
) -> StreamingQuery:
    return append_to(decode_messages(messages), archive, spec)


def print_messages(
    messages: DataFrame,
    spec: StreamSpec,
    rows: int = 20,
    transcript: BatchLog | None = None,
) -> StreamingQuery:
    """Print each batch's first `rows` messages untruncated, and append all to `transcript` if set.

    Spark's console sink would collect the entire batch just to print a few rows.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        if transcript:
            transcript.append(batch_id, batch)
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    if transcript:
        spec.require_continues(messages.sparkSession, transcript)
    return spec.start(decode_messages(messages).writeStream.foreachBatch(show_batch))


def service_table(service: LandingService, output_root: str) -> FileTable:
    return landed_table(f"{output_root}/{service.sink}", service.sink)


def run_services(
    spark: SparkSession,
    source: Topics,
    output_root: str,
    checkpoint_root: str,
    trigger: str = AVAILABLE_NOW,
    services: Sequence[LandingService] = SERVICES,
    start: str = "earliest",
    source_options: Mapping[str, str] | None = None,
    store: ObjectStore | None = None,
    skip_mistyped: bool = False,
) -> None:
    """Run the landing services concurrently, each with its own table and checkpoint.

    Blocks until all have caught up, or indefinitely if `trigger` is an interval. If one fails, the
    others are stopped and the error is raised, so that a supervisor can restart them together.
    """
    if store:
        store.attach(spark, output_root, checkpoint_root)

    def start_service(service: LandingService) -> StreamingQuery:
        options = {**CONSUMER_METRICS_OPTIONS, **(source_options or {})}
        subscription = Subscription([service.topic], start, service.group_id, options)
        checkpoint = f"{checkpoint_root}/{service.checkpoint_folder}"
        return land_readings(
            source.subscribe(spark, subscription),
            service_table(service, output_root),
            StreamSpec(service.query_name, checkpoint, trigger),
            skip_mistyped,
        )

    run_together(map(start_service, services))


def catch_up(
    messages: DataFrame,
    initial_offsets: DataFrame,
    table: FileTable,
    offset_log: BatchLog,
    spec: StreamSpec,
) -> None:
    """Ingest messages past both `initial_offsets` and `offset_log`, then commit the new offsets.

    The table must have the topic, partition and offset columns. Offsets are derived from its rows,
    so a crash before they are committed causes no data loss or duplicates.
    """
    spark = messages.sparkSession
    start_offsets = offsets.max_positions(
        initial_offsets.unionByName(offset_log.read(spark))
    )
    land_readings(
        offsets.filter_unread_messages(messages, start_offsets), table, spec
    ).awaitTermination()
    end_offsets = offsets.max_positions(
        start_offsets.unionByName(offsets.end_positions(table.read(spark)))
    )
    offset_log.append(offset_log.next_batch(spark), end_offsets)


@dataclass(frozen=True)
class ValidatedLanding:
    """A table of accepted readings and a quarantine table of rejected messages.

    They are the `table=accepted` and `table=quarantine` partitions of one sink, so each message
    is parsed once and each batch is committed to both tables atomically.
    """

    path: str

    _QUARANTINE = (
        "topic string, msg_partition int, msg_offset bigint, ingest_ts timestamp, "
        "msg_key binary, msg_value binary, reason string"
    )

    def start(self, messages: DataFrame, spec: StreamSpec) -> StreamingQuery:
        validated = with_partition_columns(
            flatten_readings(messages, keep=messages.columns)
        ).withColumn("reason", rejection_reason())
        is_valid = col("reason").isNull()
        # Rejected messages may lack a valid event time, so partition them by record timestamp.
        routed = validated.withColumns(
            {
                "table": when(is_valid, "accepted").otherwise("quarantine"),
                "date": when(is_valid, col("date")).otherwise(
                    to_local_date("ingest_ts", SITE_TIMEZONE)
                ),
                "hour": when(is_valid, col("hour")).otherwise(
                    to_local_hour("ingest_ts", SITE_TIMEZONE)
                ),
                "msg_key": when(~is_valid, col("msg_key")),
                "msg_value": when(~is_valid, col("msg_value")),
            }
        )
        return append_to(routed, self._sink, spec)

    def accepted(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "accepted").select(
            *READING_FIELDS, *schemas.PARTITION_COLUMNS
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the rejected messages with their original bytes and the first check they failed."""
        return self._read(spark, "quarantine").select(*column_names(self._QUARANTINE))

    @property
    def _sink(self) -> FileTable:
        schema = f"{self._QUARANTINE}, {schemas.READING_SCHEMA}, table string, {schemas.PARTITION_SCHEMA}"
        return FileTable(
            self.path, schema, partition_by=("table", *schemas.PARTITION_COLUMNS)
        )

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return self._sink.read(spark).filter(col("table") == table)
