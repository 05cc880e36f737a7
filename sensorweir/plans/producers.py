"""Jobs that analyze producer statistics, settings, retries and tuning experiments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorweir.deployment import MULTI_THREADED_IMPL, SINGLE_THREADED_IMPL
from sensorweir.operators import (
    experiments,
    load_steps,
    reports,
    sends,
    settings,
    tuning,
)
from sensorweir.session import resolve_output_dir
from sensorweir.sinks.file_table import FileTable
from sensorweir.sources.tables import read_table


def producer_stats_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the single-threaded producer's periodic statistics as CSV per topic and run."""
    table = FileTable(
        f"{resolve_output_dir(spark, out_dir)}/statistics",
        "run_id bigint, topic string, elapsed_seconds decimal(18,2), rate decimal(18,2), "
        "msg_count bigint, error_count bigint, dropped_count bigint, avg_delay decimal(18,4)",
        "csv",
        partition_by=["topic", "run_id"],
        sort_by=["elapsed_seconds"],
    )
    table.replace_folders(
        sends.periodic_statistics(_read_sends(spark, data_dir, SINGLE_THREADED_IMPL))
    )
    # The topic is never null, but an empty string is written to the null partition.
    return table.read(spark).fillna({"topic": ""})


def export_client_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the multi-threaded producer's four gauges per client and reporting window."""
    return sends.client_gauges(_read_sends(spark, data_dir, MULTI_THREADED_IMPL))


def zero_stopped_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the gauges of stopped multi-threaded clients to avoid stale dashboard values."""
    return sends.stopped_gauges(_read_sends(spark, data_dir, MULTI_THREADED_IMPL))


def export_run_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the single-threaded producer's four gauges per reporting window as metric samples."""
    return sends.client_gauges(
        _read_sends(spark, data_dir, SINGLE_THREADED_IMPL), by=["run_id", "topic"]
    )


def export_target_rate_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's target rate gauge as metric samples."""
    return settings.target_rate_gauge(
        read_table(spark, data_dir, "producer_runs"),
        read_table(spark, data_dir, "setting_changes"),
    )


def send_window_stats(
    spark: SparkSession, data_dir: str, window_seconds: int = 10
) -> DataFrame:
    """Compute message rate, error rate, drops and mean delay per client in tumbling windows."""
    return sends.window_stats(
        read_table(spark, data_dir, "sends"),
        by=["run_id", "topic", "client_id"],
        length=timedelta(seconds=window_seconds),
    )


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inter-arrival time after each send and the elapsed time since its run began."""
    return sends.arrival_gaps(read_table(spark, data_dir, "sends"))


def arrival_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each client's sends fit a constant-rate Poisson process."""
    return sends.arrival_fit(read_table(spark, data_dir, "sends"))


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sends, keeping the earliest attempt for each message."""
    return sends.deduplicate_attempts(read_table(spark, data_dir, "sends"))


def detect_load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect steady-load segments in each run using only its sends."""
    return load_steps.detect_load_segments(read_table(spark, data_dir, "sends"))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of effective rates and thread counts from raw control file edits."""
    return settings.effective_settings(read_table(spark, data_dir, "setting_changes"))


def rate_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's measured rate with its target rate at 10-second intervals."""
    return settings.rate_vs_target(
        read_table(spark, data_dir, "sends"),
        read_table(spark, data_dir, "setting_changes"),
    )


def thread_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the active and configured thread counts of each multi-threaded run."""
    return settings.thread_scaling(
        _read_sends(spark, data_dir, MULTI_THREADED_IMPL),
        read_table(spark, data_dir, "setting_changes"),
    )


def ramp_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rates at which each run's threads became saturated."""
    return settings.ramp_saturation(
        read_table(spark, data_dir, "sends"),
        read_table(spark, data_dir, "setting_changes"),
    )


def compare_tuning_runs(
    spark: SparkSession, data_dir: str, warm_up_seconds: int = 30
) -> DataFrame:
    """Compare throughput and errors across producer configurations, excluding the warm-up."""
    return tuning.compare_runs(
        read_table(spark, data_dir, "sends"),
        read_table(spark, data_dir, "producer_runs"),
        timedelta(seconds=warm_up_seconds),
    )


def compare_producer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput, errors and speedup across thread counts at each target rate."""
    return experiments.compare_producer_counts(
        read_table(spark, data_dir, "sends"),
        read_table(spark, data_dir, "setting_changes"),
    )


def merge_producer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the periodic log reports of both producer types into a single DataFrame."""
    return reports.parse_report_lines(read_table(spark, data_dir, "producer_logs"))


def recover_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from statistics CSV files that were written without line breaks."""
    return reports.parse_csv_records(read_table(spark, data_dir, "producer_logs"))


def fit_throughput_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's measured rate with the rate predicted from pacing and configuration."""
    return tuning.throughput_model(
        merge_producer_reports(spark, data_dir),
        read_table(spark, data_dir, "producer_runs"),
    )


def _read_sends(spark: SparkSession, data_dir: str, impl: str) -> DataFrame:
    return read_table(spark, data_dir, "sends").filter(col("impl") == impl)
