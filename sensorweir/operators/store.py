"""Audit landed tables using an object store listing.

A data file is `TABLE/date=D/hour=H/NAME`, where NAME starts with neither `.` nor `_`. A stream
records the files of each finished batch in a commit log, `TABLE/_spark_metadata/N[.compact]`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    least,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    when,
)

from sensorweir.deployment import SERVICES, LandingService
from sensorweir.functions.columns import ColumnOrName, evaluate_once, anchor_pattern
from sensorweir.functions.numbers import ceil_div
from sensorweir.operators.checkpoints import filter_log_files
from sensorweir.operators.offsets import topic_summary
from sensorweir.operators.ordered import top_n_per_key

STORE_SCHEME = "s3a://"
SMALL_FILE_BYTES = 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024

_DATA_FILE_PATTERN = anchor_pattern(r"(?s)(.+)/date=([^/]+)/hour=([^/]+)/[^/._][^/]*")
_COMMIT_LOG_PATTERN = anchor_pattern(r"(?s).+/_spark_metadata/[0-9]+(\.compact)?")


def data_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to data files, extracting the table and raw partition values from paths."""
    return listing.filter(col("file_path").rlike(_DATA_FILE_PATTERN)).select(
        regexp_extract("file_path", _DATA_FILE_PATTERN, 1).alias("landed_table"),
        regexp_extract("file_path", _DATA_FILE_PATTERN, 2).alias("date_text"),
        regexp_extract("file_path", _DATA_FILE_PATTERN, 3).alias("hour_text"),
        "file_path",
        "size_bytes",
        "modified_at",
    )


def parse_commit_logs(listing: DataFrame, scheme: str) -> DataFrame:
    """Parse the well-formed `add` entries in commit logs, stripping `scheme` from their paths."""
    logs = listing.filter(col("file_path").rlike(_COMMIT_LOG_PATTERN))
    # A compacted log is one row that may list most of a table, and entries repeat across logs.
    # Deduplicating the lines distributes the parsing across tasks and parses each entry once.
    lines = logs.select(explode(split("file_text", "\n")).alias("line")).distinct()
    entry = from_json("line", "path string, size bigint, action string")
    entries = lines.select(evaluate_once(entry).alias("entry")).select("entry.*")
    add_entries = entries.filter(
        (col("action") == "add")
        & col("size").isNotNull()
        & col("path").startswith(scheme)
    )
    return add_entries.select(
        substr("path", lit(len(scheme) + 1)).alias("file_path"),
        col("size").alias("logged_bytes"),
    )


def wanted_files(
    total_bytes: ColumnOrName, target_bytes: int = TARGET_FILE_BYTES
) -> Column:
    """Return the target file count for a partition of `total_bytes`."""
    return greatest(ceil_div(total_bytes, target_bytes), lit(1))


def latest_files(listing: DataFrame, top_n: int = 2) -> DataFrame:
    """Return the `top_n` newest data files of each landed table, including uncommitted files."""
    newest_first = [desc("modified_at"), "file_path"]
    latest = top_n_per_key(
        data_files(listing), ["landed_table"], newest_first, top_n, "recency"
    )
    return latest.select(
        "landed_table", "recency", "file_path", "size_bytes", "modified_at"
    )


def commit_audit(listing: DataFrame, scheme: str = STORE_SCHEME) -> DataFrame:
    """Reconcile data files with commit logs to find orphans, missing files and size mismatches."""
    stored_files = data_files(listing).select(
        "file_path", col("size_bytes").alias("stored_bytes")
    )
    sizes = (
        stored_files.unionByName(
            parse_commit_logs(listing, scheme), allowMissingColumns=True
        )
        .groupBy("file_path")
        .agg(
            *[
                F.max(column).alias(column)
                for column in ("stored_bytes", "logged_bytes")
            ]
        )
    )
    problem = (
        when(col("logged_bytes").isNull(), "orphan")
        .when(col("stored_bytes").isNull(), "missing")
        .when(col("stored_bytes") != col("logged_bytes"), "size_mismatch")
    )
    findings = sizes.select(
        "file_path", problem.alias("problem"), "stored_bytes", "logged_bytes"
    )
    return findings.filter(col("problem").isNotNull())


def small_file_report(
    listing: DataFrame,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Report file counts per date/hour partition, flagging those above target for compaction."""
    by_partition = data_files(listing).groupBy("landed_table", "date_text", "hour_text")
    partition_stats = by_partition.agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
        wanted_files(F.sum("size_bytes"), target_bytes).alias("wanted_files"),
    )
    return partition_stats.withColumn(
        "needs_compaction", col("files") > col("wanted_files")
    )


def stack_health(
    messages: DataFrame,
    checkpoint_listing: DataFrame,
    store_listing: DataFrame,
    services: Sequence[LandingService] = SERVICES,
) -> DataFrame:
    """Report the presence and freshness of messages, batches and files per landing service."""

    def aggregate_by_service(
        files: DataFrame,
        belongs_to: Callable[[LandingService], Column],
        count_alias: str,
        latest_alias: str,
    ) -> DataFrame:
        topic = coalesce(
            *[when(belongs_to(service), service.topic) for service in services]
        )
        return files.groupBy(topic.alias("topic")).agg(
            count("*").alias(count_alias), F.max("modified_at").alias(latest_alias)
        )

    service_structs = [
        struct(lit(s.topic).alias("topic"), lit(s.sink).alias("sink")) for s in services
    ]
    expected_services = messages.sparkSession.tvf.inline(array(*service_structs))
    topics = topic_summary(
        messages.filter(col("topic").isin([s.topic for s in services]))
    )
    message_stats = topics.select(
        "topic", "partitions", "messages", col("last_ts").alias("last_message_at")
    )
    batch_stats = aggregate_by_service(
        filter_log_files(checkpoint_listing, "offsets"),
        lambda service: col("checkpoint").endswith(f"/{service.checkpoint_folder}"),
        "batches",
        "last_batch_at",
    )
    file_stats = aggregate_by_service(
        data_files(store_listing),
        lambda service: col("landed_table").endswith(f"/{service.sink}"),
        "data_files",
        "last_file_at",
    )
    return (
        expected_services.join(message_stats, "topic", "left")
        .join(batch_stats, "topic", "left")
        .join(file_stats, "topic", "left")
        .fillna(0, ["partitions", "messages", "batches", "data_files"])
        .withColumn("complete", least("messages", "batches", "data_files") > 0)
    )
