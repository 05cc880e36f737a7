"""Jobs that ingest, resample and explore metrics of any type."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorweir.deployment import MESSAGE_RATE_METRIC
from sensorweir.functions.clock import to_local_date
from sensorweir.operators import (
    catalog,
    counters,
    dashboards,
    ranking,
    renaming,
    series,
)
from sensorweir.operators.infrastructure import MEMORY_BYTES_METRIC
from sensorweir.operators.joins import lookup_join
from sensorweir.operators.similar_names import related_names
from sensorweir.session import resolve_output_dir
from sensorweir.sinks.file_table import FileTable
from sensorweir.sources.tables import read_table


def ingest_scraped_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest samples with their target labels and return the maximum per series and timestamp."""
    table = FileTable(
        f"{resolve_output_dir(spark, out_dir)}/metrics",
        "target_id bigint, metric string, series string, labels string, ts timestamp, "
        "value double, replaces double, date date",
        partition_by=["date"],
    )
    labelled_df = series.attach_target_labels(
        _read_samples(spark, data_dir), read_table(spark, data_dir, "scrape_targets")
    )
    sample_keys = [*series.SERIES_KEYS, "ts"]
    table.insert_missing(
        labelled_df.withColumn("date", to_local_date("ts", "UTC")), sample_keys, "value"
    )
    superseded_df = (
        table.read(spark).dropna(subset="replaces").select(*sample_keys, "replaces")
    )
    join_keys = [*sample_keys, "value"]
    current_df = lookup_join(
        table.read(spark), superseded_df.toDF(*join_keys), join_keys, "left_anti"
    )
    return current_df.drop("series", "replaces", "date")


def rename_broker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw broker and coordinator samples to typed, labelled metrics using the rename rules."""
    return renaming.rename_metrics(
        read_table(spark, data_dir, "bean_samples"),
        read_table(spark, data_dir, "rename_rules"),
    )


def rename_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rename rule as active, shadowed by an earlier rule, unused or invalid."""
    return renaming.rule_coverage(
        read_table(spark, data_dir, "bean_samples"),
        read_table(spark, data_dir, "rename_rules"),
    )


def metric_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one preview series per metric, inferring the preview type from the metric name."""
    return dashboards.build_metric_previews(_read_samples(spark, data_dir))


def sample_gauges(
    spark: SparkSession,
    data_dir: str,
    step_seconds: int = 10,
    lookback_seconds: int = 60,
) -> DataFrame:
    """Resample all series to a common time grid, forward-filling within the lookback window."""
    return series.sample_gauges(
        _read_samples(spark, data_dir),
        step=timedelta(seconds=step_seconds),
        lookback=timedelta(seconds=lookback_seconds),
    )


def gauge_breakdown(
    spark: SparkSession,
    data_dir: str,
    metric: str = MEMORY_BYTES_METRIC,
    by: str = "name",
) -> DataFrame:
    """Compute a gauge's average, minimum and maximum over time, grouped by a label."""
    gauge_df = series.select_metrics(_read_samples(spark, data_dir), metric)
    return series.summarize_by_label(series.sample_gauges(gauge_df, [by]), by)


def reduce_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, average, latest and total value of each series."""
    return series.reduce_series(series.series_points(_read_samples(spark, data_dir)))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate by job and minute, handling counter resets."""
    return counters.compute_counter_rates(
        _read_counter_increases(spark, data_dir),
        read_table(spark, data_dir, "scrape_targets"),
    )


def summary_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean observed value per minute from each `_sum` and `_count` counter pair."""
    return counters.compute_summary_means(_read_counter_increases(spark, data_dir))


def histogram_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observation rate per histogram bucket and minute."""
    return counters.build_histogram_heatmap(
        counters.compute_bucket_totals(_read_counter_increases(spark, data_dir))
    )


def histogram_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of each histogram per minute."""
    return counters.compute_histogram_percentiles(
        counters.compute_bucket_totals(_read_counter_increases(spark, data_dir))
    )


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each metric's series by variability and by name."""
    return ranking.rank_series(series.series_points(_read_samples(spark, data_dir)))


def outlier_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = MESSAGE_RATE_METRIC,
    peer_label: str = "topic",
    tolerance: float = 3.0,
) -> DataFrame:
    """Rank clients by how often their message rate is an outlier among peers on the same topic."""
    gauge_df = series.select_metrics(_read_samples(spark, data_dir), metric)
    return ranking.outlier_series(gauge_df, peer_label, tolerance)


def metric_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metric names by their first and last token for browsing."""
    return catalog.count_names_by_token(
        catalog.get_metric_names(_read_samples(spark, data_dir))
    )


def related_metrics(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the most similarly named metrics for each metric."""
    return related_names(
        catalog.get_metric_names(_read_samples(spark, data_dir)), count
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric's labels and the number of series they create."""
    return catalog.label_cardinality(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.compute_metric_increases(_read_samples(spark, data_dir))
