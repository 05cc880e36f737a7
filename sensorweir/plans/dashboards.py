"""Jobs that populate the panels and variables of the producer dashboards."""

from pyspark.sql import DataFrame, SparkSession

from sensorweir.deployment import (
    ERROR_RATE_METRIC,
    JSON_TOPIC,
    MESSAGE_RATE_METRIC,
    MULTI_THREADED_IMPL,
    PARQUET_TOPIC,
    SINGLE_THREADED_IMPL,
)
from sensorweir.operators import catalog, dashboards, series, stack_panels
from sensorweir.sources.tables import read_table


def tuning_dashboard(
    spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC
) -> DataFrame:
    """Return per-client rates and errors and per-topic total rates for the last 15 minutes."""
    return dashboards.build_tuning_panels(
        read_table(spark, data_dir, "metric_samples"), topic
    )


def broker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bytes in, request time, throttling, log size and log growth per broker and minute."""
    return stack_panels.broker_panels(read_table(spark, data_dir, "bean_samples"))


def landing_job_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input rate, batch latency and worker heap usage per landing job and minute."""
    return stack_panels.landing_job_panels(
        read_table(spark, data_dir, "metric_samples"),
        read_table(spark, data_dir, "scrape_targets"),
    )


def select_series(
    spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC
) -> DataFrame:
    """Return each client's message-rate and error-rate series for a topic."""
    samples = _read_samples(
        spark, data_dir, MESSAGE_RATE_METRIC, ERROR_RATE_METRIC, topic=topic
    )
    points = series.series_points(samples, ["client_id"])
    return points.select(*series.SERIES_KEYS, "ts", "client_id", "value")


def match_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = ERROR_RATE_METRIC,
    topic: str = PARQUET_TOPIC,
    impl_pattern: str = "(kp.*|kafka)?",
) -> DataFrame:
    """Return a topic's series for one metric, filtered to producer types matching a pattern."""
    points = series.series_points(_read_samples(spark, data_dir, metric, topic=topic))
    matched = series.filter_by_labels(
        _with_impl(points, data_dir), {"impl": impl_pattern}
    )
    return matched.select("target_id", "series", "ts", "impl", "value")


def rate_by_producer(
    spark: SparkSession,
    data_dir: str,
    topic: str = JSON_TOPIC,
    impl_pattern: str = ".*",
) -> DataFrame:
    """Return a topic's message rate over time per client, with its producer type and instance."""
    samples = _read_samples(spark, data_dir, MESSAGE_RATE_METRIC, topic=topic)
    resampled = series.with_target_labels(
        series.sample_gauges(samples, ["client_id"]),
        read_table(spark, data_dir, "scrape_targets"),
        "impl",
        "instance",
    )
    return series.filter_by_labels(resampled, {"impl": impl_pattern}).select(
        "target_id", "series", "step_ts", "impl", "instance", "client_id", "value"
    )


def rate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total message rate of each topic over time."""
    resampled = series.sample_gauges(
        _read_samples(spark, data_dir, MESSAGE_RATE_METRIC), ["topic"]
    )
    return series.sum_by(resampled, "topic")


def rate_by_topic_impl(
    spark: SparkSession,
    data_dir: str,
    topic: str = JSON_TOPIC,
    impl_pattern: str = f"{MULTI_THREADED_IMPL}|{SINGLE_THREADED_IMPL}",
) -> DataFrame:
    """Return a topic's total message rate for each producer type that matches a pattern."""
    resampled = series.sample_gauges(
        _read_samples(spark, data_dir, MESSAGE_RATE_METRIC, topic=topic), ["topic"]
    )
    matched = series.filter_by_labels(
        _with_impl(resampled, data_dir), {"impl": impl_pattern}
    )
    return series.sum_by(matched, "topic", "impl")


def rate_by_impl(
    spark: SparkSession, data_dir: str, topic: str = PARQUET_TOPIC
) -> DataFrame:
    """Return a topic's message rate per producer type, grouping unlabelled producers under null."""
    resampled = series.sample_gauges(
        _read_samples(spark, data_dir, MESSAGE_RATE_METRIC, topic=topic)
    )
    return series.sum_by(_with_impl(resampled, data_dir), "impl")


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known topics, producer types and instances for the dashboard variables."""
    return catalog.label_values(
        _read_samples(spark, data_dir, MESSAGE_RATE_METRIC),
        read_table(spark, data_dir, "scrape_targets"),
        own=["topic"],
        of_target=["impl", "instance"],
    )


def series_share(
    spark: SparkSession,
    data_dir: str,
    metric: str = MESSAGE_RATE_METRIC,
    by: str = "client_id",
) -> DataFrame:
    """Return each client's percentage of the current message rate, combining small shares."""
    return series.current_shares(_read_samples(spark, data_dir, metric), by)


def _read_samples(
    spark: SparkSession, data_dir: str, *metrics: str, **labels: str
) -> DataFrame:
    return series.select_metrics(
        read_table(spark, data_dir, "metric_samples"), *metrics, **labels
    )


def _with_impl(df: DataFrame, data_dir: str) -> DataFrame:
    targets = read_table(df.sparkSession, data_dir, "scrape_targets")
    return series.with_target_labels(df, targets, "impl")
