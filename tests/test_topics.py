"""Tests for Kafka topics, the file-based broker substitute, and object stores."""

import pytest
from pyspark.sql.types import StructType

from sensorweir import schemas
from sensorweir.deployment import ProducerSettings
from sensorweir.functions.payload import rejection_reason
from sensorweir.operators import readings
from sensorweir.sinks.file_table import FileTable
from sensorweir.sinks.object_store import ObjectStore, get_endpoint
from sensorweir.sources.topics import (
    FolderTopics,
    KafkaTopics,
    Subscription,
    from_kafka_records,
)
from sensorweir.streaming.control import StreamSpec, append_to
from sensorweir.streaming.publishing import publish_stream, synthetic_reading_stream
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_dataframe,
    message,
    collect_sorted_rows,
)

BROKER = KafkaTopics("broker.example:9092")


def test_subscription_maps_to_kafka_source_options():
    options = {"kafka.metrics.recording.level": "DEBUG", "maxOffsetsPerTrigger": "1000"}
    assert BROKER.source_options(
        Subscription(["a", "b"], "latest", "group", options)
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "kafka.group.id": "group",
        **options,
    }


def test_publishing_is_idempotent_and_compressed_by_default(caplog):
    options = BROKER.sink_options("a", ProducerSettings())
    assert options["topic"] == "a"
    assert options["kafka.acks"] == "all"
    assert options["kafka.compression.type"] == "zstd"
    assert options["kafka.enable.idempotence"] == "true"
    assert not caplog.records


def test_idempotence_overrides_acks_with_a_warning(caplog):
    assert ProducerSettings(acks="1", idempotence=False).client_options()["acks"] == "1"
    assert not caplog.records
    assert ProducerSettings(acks="1").client_options()["acks"] == "all"
    assert [record.levelname for record in caplog.records] == ["WARNING"]


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    messages_df = from_kafka_records(make_dataframe(spark, kafka_schema, []))
    assert messages_df.schema == StructType.fromDDL(schemas.MESSAGE_SCHEMA)


def test_published_readings_round_trip_with_unique_offsets(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    original_df = readings.synthetic_readings(spark, 100).drop("row_id")
    for _ in range(2):
        topics.publish(readings.encode_readings(original_df), "a", ProducerSettings())
    published_df = topics.read(spark)
    assert_same_rows(
        readings.flatten_readings(published_df), original_df.union(original_df)
    )
    assert published_df.select("msg_partition", "msg_offset").distinct().count() == 200


def test_synthetic_stream_publishes_valid_readings(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    spec = StreamSpec("load", str(tmp_path / "checkpoint"), "1 second")
    query = publish_stream(
        synthetic_reading_stream(spark, 20), topics, "a", ProducerSettings(), spec
    )
    try:
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.awaitTermination(1)
    finally:
        query.stop()
    published_df = readings.flatten_readings(topics.read(spark))
    assert collect_sorted_rows(published_df.select(rejection_reason()).distinct()) == [
        (None,)
    ]


def test_latest_subscription_skips_backlog_and_reads_all_new_messages(spark, tmp_path):
    topics_dir = tmp_path / "topics"
    table = FileTable(str(tmp_path / "table"), "msg_partition int, msg_offset bigint")

    def consume() -> list[tuple]:
        subscription = Subscription(["topic-parq"], "latest", "group")
        stream = FolderTopics(str(topics_dir)).subscribe(spark, subscription)
        append_to(
            stream, table, StreamSpec("live", f"{tmp_path}/checkpoint")
        ).awaitTermination()
        return collect_sorted_rows(table.read(spark))

    append_parquet_file(topics_dir, "messages", [message(0), message(1)])
    assert consume() == []
    append_parquet_file(
        topics_dir,
        "messages",
        [message(2), message(0, partition=1), message(5, "other")],
    )
    assert consume() == [(0, 2), (1, 0)]


def test_latest_subscription_to_folder_topics_requires_group_id(spark, tmp_path):
    with pytest.raises(ValueError, match="group_id"):
        FolderTopics(str(tmp_path)).subscribe(spark, Subscription(start="latest"))


def test_object_store_config_is_scoped_to_its_bucket(spark):
    session = spark.newSession()
    ObjectStore("http://store.example:9000").attach(
        session, "s3a://lake/out", "/checkpoints"
    )
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.bucket.lake.path.style.access") == "true"
    assert get_endpoint(session, "s3a://lake/other") == "http://store.example:9000"
    assert get_endpoint(session, "s3a://elsewhere/out") is None
