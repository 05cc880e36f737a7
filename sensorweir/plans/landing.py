"""Jobs that ingest readings from topics into tables and publish readings to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from sensorweir import schemas
from sensorweir.deployment import (
    JSON_SERVICE,
    JSON_TOPIC,
    PARQUET_SERVICE,
    PARQUET_TOPIC,
    SERVICES,
    TEST_TOPIC,
    LandingService,
    ProducerSettings,
)
from sensorweir.functions.payload import is_blank, decode_utf8
from sensorweir.operators import checkpoints, devices, readings
from sensorweir.session import resolve_output_dir
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sinks.file_table import FileTable, landed_table
from sensorweir.sources.replay import ReplaySource
from sensorweir.sources.tables import read_archive, read_table
from sensorweir.sources.topics import (
    FolderTopics,
    KafkaTopics,
    Subscription,
    stored_topics,
)
from sensorweir.streaming import landing
from sensorweir.streaming.control import AVAILABLE_NOW, StreamSpec

_READING_WITH_OFFSET_SCHEMA = (
    f"msg_partition int, msg_offset bigint, {schemas.READING_SCHEMA}"
)


def land_readings_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the Parquet service's topic into date/hour partitions and return the table.

    If a payload has duplicate keys, this job keeps the last value with a valid type.
    """
    return _run_services(spark, data_dir, out_dir, PARQUET_SERVICE, skip_mistyped=True)[
        0
    ]


def land_readings_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the JSON service's topic into date/hour partitions and return the table."""
    return _run_services(spark, data_dir, out_dir, JSON_SERVICE)[0]


def run_landing_services(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both landing services concurrently and count landed and blank rows per partition."""
    json_df, parquet_df = (
        df.withColumn("sink", lit(service.sink))
        for service, df in zip(
            SERVICES, _run_services(spark, data_dir, out_dir, *SERVICES)
        )
    )
    by_partition = json_df.unionByName(parquet_df).groupBy("sink", "date", "hour")
    return by_partition.agg(
        count("*").alias("landed"), count_if(is_blank()).alias("blank")
    )


def land_readings_unpartitioned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = PARQUET_TOPIC,
) -> DataFrame:
    """Ingest a topic's readings into an unpartitioned Parquet table and return it."""
    base_dir = resolve_output_dir(spark, out_dir)
    table = FileTable(f"{base_dir}/flat", schemas.READING_SCHEMA)
    spec = StreamSpec(f"{topic}_flat_sink", f"{base_dir}/checkpoints/flat")
    landing.land_readings(
        _subscribe_to_topics(spark, data_dir, topic), table, spec
    ).awaitTermination()
    return table.read(spark)


def archive_raw_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = JSON_TOPIC,
) -> DataFrame:
    """Archive a topic's raw payloads with their record timestamps and return the archive."""
    base_dir = resolve_output_dir(spark, out_dir)
    archive = landing.raw_archive(f"{base_dir}/raw")
    spec = StreamSpec(f"{topic}_raw_sink", f"{base_dir}/checkpoints/raw")
    landing.archive_messages(
        _subscribe_to_topics(spark, data_dir, topic), archive, spec
    ).awaitTermination()
    return archive.read(spark)


def tail_topic_console(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TEST_TOPIC,
) -> DataFrame:
    """Stream a topic to the console and return each message's key, value and timestamp."""
    base_dir = resolve_output_dir(spark, out_dir)
    transcript = BatchLog(f"{base_dir}/transcript", landing.DECODED_MESSAGE_SCHEMA)
    spec = StreamSpec(f"{topic}_console", f"{base_dir}/checkpoints/transcript")
    messages = _subscribe_to_topics(spark, data_dir, topic)
    landing.print_messages(messages, spec, transcript=transcript).awaitTermination()
    return transcript.read(spark)


def hourly_fleet_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all topics and report readings, devices, motion and minimum battery level per hour."""
    base_dir = resolve_output_dir(spark, out_dir)
    table = landed_table(f"{base_dir}/fleet")
    spec = StreamSpec("fleet_sink", f"{base_dir}/checkpoints/fleet")
    landing.land_readings(
        _subscribe_to_topics(spark, data_dir), table, spec
    ).awaitTermination()
    return devices.compute_hourly_summary(table.read(spark))


def resume_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = PARQUET_TOPIC,
) -> DataFrame:
    """Exercise checkpoint recovery by restarting ingestion partway through a topic.

    Ingests half the topic, restarts with no new data, then restarts to ingest the rest. The table
    includes each message's partition and offset so that exactly-once delivery can be verified.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    source = ReplaySource(
        spark,
        data_dir,
        "messages",
        lambda df: df.filter(col("topic") == topic),
        instalments=2,
    )
    table = landed_table(f"{base_dir}/resumed", columns=_READING_WITH_OFFSET_SCHEMA)
    spec = StreamSpec(f"{topic}_resumed_sink", f"{base_dir}/checkpoints/resumed")
    for chunk_index in (0, 0, 1):
        messages = source.released_through(
            chunk_index, f"{base_dir}/instalments/resumed"
        )
        landing.land_readings(messages, table, spec).awaitTermination()
    return table.read(spark)


def subscribe_live_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = PARQUET_TOPIC,
    servers: str | None = None,
    group_id: str = "spark-consumers",
    trigger: str = AVAILABLE_NOW,
    **client_options: str,
) -> DataFrame:
    """Subscribe to a topic at its latest offsets and ingest messages published from then on.

    Reads from Kafka if `servers` is set, and otherwise streams the `messages` table in place. In
    both cases, the first run only sets the starting offsets, so existing messages are skipped.
    Each later run with the same `out_dir` ingests the messages published since the previous run.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    subscription = Subscription([topic], "latest", group_id, client_options)
    source = (
        KafkaTopics(servers)
        if servers
        else stored_topics(data_dir, f"{base_dir}/groups")
    )
    messages = source.subscribe(spark, subscription)
    table = landed_table(
        f"{base_dir}/live", columns=f"topic string, {_READING_WITH_OFFSET_SCHEMA}"
    )
    spec = StreamSpec(f"{topic}_live_sink", f"{base_dir}/checkpoints/live", trigger)
    landing.land_readings(messages, table, spec).awaitTermination()
    return table.read(spark)


def quarantine_bad_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid readings from all topics and return the quarantined messages."""
    base_dir = resolve_output_dir(spark, out_dir)
    tables = landing.ValidatedLanding(f"{base_dir}/validated")
    spec = StreamSpec("validated_sink", f"{base_dir}/checkpoints/validated")
    tables.start(_subscribe_to_topics(spark, data_dir), spec).awaitTermination()
    size = octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return tables.quarantine(spark).select(
        "topic", "msg_partition", "msg_offset", "reason", size
    )


def catch_up_from_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and return the readings past the stopped landing services' committed offsets."""
    base_dir = resolve_output_dir(spark, out_dir)
    table = landed_table(
        f"{base_dir}/backlog", columns=f"topic string, {_READING_WITH_OFFSET_SCHEMA}"
    )
    landing.catch_up(
        _subscribe_to_topics(spark, data_dir, *[service.topic for service in SERVICES]),
        checkpoints.get_committed_offsets(
            read_table(spark, data_dir, "checkpoint_files")
        ),
        table,
        BatchLog(f"{base_dir}/positions", schemas.POSITIONS_SCHEMA),
        StreamSpec("backlog_sink", f"{base_dir}/checkpoints/backlog"),
    )
    return table.read(spark)


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = JSON_TOPIC,
    settings: ProducerSettings = ProducerSettings(),
) -> DataFrame:
    """Publish the archived readings as keyless JSON messages, then read them back decoded."""
    topics = FolderTopics(f"{resolve_output_dir(spark, out_dir)}/topics")
    topics.publish(
        readings.encode_readings(read_archive(spark, data_dir)), topic, settings
    )
    published = topics.read(spark).select(
        "topic",
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("payload"),
    )
    return readings.flatten_readings(
        published, keep=published.columns, payload="payload"
    )


def synthetic_readings(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate random readings for load testing, matching the archive's row count."""
    return readings.synthetic_readings(
        spark, read_archive(spark, data_dir).count(), seed=seed
    )


def _subscribe_to_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return stored_topics(data_dir).subscribe(spark, Subscription(topics))


def _run_services(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *services: LandingService,
    **options,
) -> list[DataFrame]:
    base_dir = resolve_output_dir(spark, out_dir)
    source = stored_topics(data_dir)
    checkpoint_root = f"{base_dir}/checkpoints"
    landing.run_services(
        spark, source, base_dir, checkpoint_root, services=services, **options
    )
    return [
        landing.service_table(service, base_dir).read(spark) for service in services
    ]
