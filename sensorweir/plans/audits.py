"""Jobs that audit the landing services' checkpoints and output files.

By default, file listings come from the `checkpoint_files` and `store_objects` tables. Pass
`checkpoint_root` or `output_root` to list those directories on the filesystem instead.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorweir.operators import checkpoints, store
from sensorweir.sources.listing import list_files, scheme_prefix
from sensorweir.sources.tables import read_table


def stack_health_report(
    spark: SparkSession,
    data_dir: str,
    checkpoint_root: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Report topic contents, checkpoint progress and output freshness per landing pipeline."""
    return store.stack_health(
        read_table(spark, data_dir, "messages"),
        _checkpoint_listing(spark, data_dir, checkpoint_root),
        _store_listing(spark, data_dir, output_root),
    )


def latest_batches(
    spark: SparkSession,
    data_dir: str,
    checkpoint_root: str | None = None,
    count: int = 2,
) -> DataFrame:
    """Return the latest batches of each checkpoint with their commit status."""
    return checkpoints.get_latest_batches(
        _checkpoint_listing(spark, data_dir, checkpoint_root), count
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, checkpoint_root: str | None = None
) -> DataFrame:
    """Compute the landing services' consumer lag for each partition."""
    return checkpoints.consumer_lag(
        read_table(spark, data_dir, "messages"),
        _checkpoint_listing(spark, data_dir, checkpoint_root),
    )


def consumer_lag_history(
    spark: SparkSession, data_dir: str, checkpoint_root: str | None = None
) -> DataFrame:
    """Compute each partition's consumer lag as of each batch."""
    return checkpoints.compute_lag_history(
        read_table(spark, data_dir, "messages"),
        _checkpoint_listing(spark, data_dir, checkpoint_root),
    )


def batch_input_stats(
    spark: SparkSession, data_dir: str, checkpoint_root: str | None = None
) -> DataFrame:
    """Report each batch's input message count and the wait time of its oldest message."""
    return checkpoints.batch_input_stats(
        read_table(spark, data_dir, "messages"),
        _checkpoint_listing(spark, data_dir, checkpoint_root),
    )


def batch_progress(
    spark: SparkSession, data_dir: str, checkpoint_root: str | None = None
) -> DataFrame:
    """Report the input rate, duration and processing rate of each landing service batch."""
    return checkpoints.batch_progress(
        _checkpoint_listing(spark, data_dir, checkpoint_root)
    )


def latest_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 2
) -> DataFrame:
    """Return the latest data files of each landed table as a freshness check."""
    return store.latest_files(_store_listing(spark, data_dir, output_root), count)


def sink_commit_audit(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Reconcile the store with its commit logs to find orphaned, missing and corrupt data files."""
    scheme = scheme_prefix(spark, output_root) if output_root else store.STORE_SCHEME
    return store.commit_audit(_store_listing(spark, data_dir, output_root), scheme)


def small_file_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Report which date/hour partitions of the landed tables need compaction."""
    return store.small_file_report(_store_listing(spark, data_dir, output_root))


def _checkpoint_listing(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return (
        list_files(spark, root)
        if root
        else read_table(spark, data_dir, "checkpoint_files")
    )


def _store_listing(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    return (
        list_files(spark, root)
        if root
        else read_table(spark, data_dir, "store_objects")
    )
