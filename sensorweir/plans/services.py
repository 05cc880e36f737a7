"""Jobs that monitor service availability, offsets, containers and JVMs."""

from pyspark.sql import DataFrame, SparkSession

from sensorweir.operators import availability, infrastructure
from sensorweir.sources.tables import read_table


def target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape job's status per minute. A job is down if any of its targets is down."""
    return availability.target_status(*_read_samples_and_targets(spark, data_dir))


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scraped service's outages, with their start and recovery times."""
    return availability.find_outages(*_read_samples_and_targets(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the monitoring data where a target was not scraped on schedule."""
    return availability.scrape_gaps(*_read_samples_and_targets(spark, data_dir))


def broker_vs_producer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate reported by producers with the growth rate of the broker's offsets."""
    return infrastructure.broker_vs_producer_rate(
        *_read_samples_and_targets(spark, data_dir)
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag over time from the exported offsets."""
    return infrastructure.consumer_group_lag(
        read_table(spark, data_dir, "metric_samples")
    )


def container_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU, network and peak memory usage per container and minute."""
    return infrastructure.container_usage(read_table(spark, data_dir, "metric_samples"))


def gc_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time that brokers and coordinators spend in garbage collection per minute."""
    return infrastructure.gc_overhead(read_table(spark, data_dir, "bean_samples"))


def _read_samples_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    samples_df = read_table(spark, data_dir, "metric_samples")
    return samples_df, read_table(spark, data_dir, "scrape_targets")
