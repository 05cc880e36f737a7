"""Publish streams to topics, e.g. synthetic readings at a fixed rate for performance tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorweir.deployment import ProducerSettings
from sensorweir.operators.readings import encode_readings, random_readings
from sensorweir.sources.topics import Topics
from sensorweir.streaming.control import StreamSpec


def synthetic_reading_stream(
    spark: SparkSession, rows_per_second: int, seed: int = 0
) -> DataFrame:
    """Return an unbounded stream of random readings timestamped with the current time."""
    rate_stream = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    base_rows = rate_stream.withColumnsRenamed({"value": "row_id", "timestamp": "ts"})
    return random_readings(base_rows, seed=seed)


def publish_stream(
    readings: DataFrame,
    topics: Topics,
    topic: str,
    settings: ProducerSettings,
    spec: StreamSpec,
) -> StreamingQuery:
    """Publish readings with at-least-once delivery: a replayed batch is published again."""

    def publish_batch(batch: DataFrame, _: int) -> None:
        topics.publish(batch, topic, settings)

    return spec.start(encode_readings(readings).writeStream.foreachBatch(publish_batch))
