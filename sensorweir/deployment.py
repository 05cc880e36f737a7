"""Configuration shared by the deployed producers, landing services and dashboards."""

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)

# Time zone for hourly partitions, local dates and timestamp strings without a UTC offset.
SITE_TIMEZONE = "America/Chicago"

JSON_TOPIC = "topic-json"
PARQUET_TOPIC = "topic-parq"
TEST_TOPIC = "test-topic"

# Values of the `impl` column and label for the two producer types.
SINGLE_THREADED_IMPL = "kpython"
MULTI_THREADED_IMPL = "ckafka"

# Expected device ID prefix and battery range for valid readings.
DEVICE_PREFIX = "iot_device_"
MIN_BATTERY_LEVEL = 20
MAX_BATTERY_LEVEL = 100

# Gauges exported by the producers.
TARGET_RATE_METRIC = "kafka_producer_lambda"
MESSAGE_RATE_METRIC = "kafka_producer_message_rate"
DROPPED_MESSAGES_METRIC = "kafka_producer_dropped_messages"
ERROR_RATE_METRIC = "kafka_producer_error_rate"
AVERAGE_DELAY_METRIC = "kafka_producer_avg_delay"

# Client metrics that the landing services enable when reading from a broker.
CONSUMER_METRICS_OPTIONS = {
    "kafka.metrics.recording.level": "DEBUG",
    "kafka.consumer.metrics.enable": "true",
}


@dataclass(frozen=True)
class ProducerSettings:
    """Kafka producer configuration. The defaults match the deployed producers."""

    acks: str = "all"
    compression: str = "zstd"
    idempotence: bool = True
    linger_ms: int = 10
    batch_size: int = 131072
    delivery_timeout_ms: int = 60000

    def client_options(self) -> dict[str, str]:
        """Return the Kafka client options, forcing `acks=all` when idempotence is enabled."""
        acks = self.acks.lower()
        if self.idempotence and acks != "all":
            log.warning(
                "idempotence needs every replica's answer: using acks=all, not %s", acks
            )
        return {
            "acks": "all" if self.idempotence else acks,
            "compression.type": self.compression.lower(),
            "enable.idempotence": str(self.idempotence).lower(),
            "linger.ms": str(self.linger_ms),
            "batch.size": str(self.batch_size),
            "delivery.timeout.ms": str(self.delivery_timeout_ms),
        }


@dataclass(frozen=True)
class LandingService:
    """Settings for ingesting a topic into a table. `sink` is the file format and directory name."""

    topic: str
    sink: str
    group_id: str

    @property
    def query_name(self) -> str:
        return f"{self.topic}_sink"

    @property
    def checkpoint_folder(self) -> str:
        return f"{self.sink}-checkpoint"


JSON_SERVICE = LandingService(JSON_TOPIC, "json", "spark-consumer-json")
PARQUET_SERVICE = LandingService(PARQUET_TOPIC, "parquet", "spark-consumer-parq")
SERVICES = (JSON_SERVICE, PARQUET_SERVICE)
