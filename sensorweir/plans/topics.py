"""Jobs that analyze topic contents and traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from sensorweir.operators import drift, experiments, offsets, traffic
from sensorweir.sources.tables import read_table


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic's partitions, volume, time range and partition skew."""
    return offsets.topic_summary(read_table(spark, data_dir, "messages"))


def end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest retained offset and the next offset of each partition."""
    return offsets.end_offsets(read_table(spark, data_dir, "messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, which may indicate data loss."""
    return offsets.offset_gaps(read_table(spark, data_dir, "messages"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads within each topic, such as those from non-idempotent retries."""
    return offsets.duplicate_payloads(read_table(spark, data_dir, "messages"))


def compare_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, throughput and latency across each topic's message size buckets."""
    return experiments.compare_message_sizes(read_table(spark, data_dir, "messages"))


def compare_keying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how message keys affect partition skew and per-device ordering."""
    return experiments.compare_keying(read_table(spark, data_dir, "messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types, including any that the reading schema drops."""
    return drift.detect_schema_drift(read_table(spark, data_dir, "messages"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late readings per hour to show how long partitions keep changing."""
    return traffic.lateness_report(read_table(spark, data_dir, "messages"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-ingestion latency percentiles per topic and hour."""
    return traffic.latency_percentiles(read_table(spark, data_dir, "messages"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct device counts for each topic."""
    return traffic.active_devices(read_table(spark, data_dir, "messages"))


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each topic's heavy-hitter devices, which would cause hot partitions if used as keys."""
    return traffic.heavy_hitter_devices(
        read_table(spark, data_dir, "messages"), min_share
    )


def forecast_topic_load(
    spark: SparkSession, data_dir: str, hours_ahead: int = 24
) -> DataFrame:
    """Forecast each topic's hourly message count from its daily seasonality."""
    return traffic.load_forecast(read_table(spark, data_dir, "messages"), hours_ahead)
