"""Idempotent jobs that rebuild, repair, compact and merge tables of readings."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from sensorweir import schemas
from sensorweir.deployment import PARQUET_TOPIC, SITE_TIMEZONE
from sensorweir.functions.clock import DAY, to_local_date
from sensorweir.functions.timetext import parse_event_date
from sensorweir.operators import devices, readings
from sensorweir.operators.joins import null_safe_join
from sensorweir.plans import landing
from sensorweir.session import resolve_output_dir
from sensorweir.sinks.compaction import CompactedTable, RowsChangedError
from sensorweir.sinks.file_table import FileTable, landed_table
from sensorweir.sources.replay import ReplaySource
from sensorweir.sources.tables import read_archive, read_table
from sensorweir.streaming.control import StreamSpec
from sensorweir.streaming.landing import land_readings


def replay_raw_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive a topic, rebuild its landed table from the archive, and summarize each partition."""
    base_dir = resolve_output_dir(spark, out_dir)
    raw_messages = landing.archive_raw_messages(spark, data_dir, base_dir)
    parsed_readings = readings.flatten_readings(
        raw_messages.withColumnRenamed("timestamp", "ingest_ts"),
        keep=["ingest_ts"],
        payload="value",
    )
    table = landed_table(
        f"{base_dir}/rebuilt", columns=f"{schemas.READING_SCHEMA}, ingest_ts timestamp"
    )
    table.replace_folders(readings.with_partition_columns(parsed_readings))
    by_partition = table.read(spark).groupBy("date", "hour")
    return by_partition.agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def backfill_partitioned_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill date/hour partitions from the unpartitioned archive and return the table.

    The latest date may receive new rows during the run, so it is backfilled again at the end.
    """
    table = _backfill_table(spark, data_dir, resolve_output_dir(spark, out_dir))
    latest_date = table.read(spark).agg(F.max("date")).first()[0]
    archive = readings.with_partition_columns(read_archive(spark, data_dir))
    table.replace_folders(archive.filter(col("date") == latest_date))
    return table.read(spark)


def repair_partition_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite a landed table with local dates to match its local hours, and count moved rows."""
    base_dir = resolve_output_dir(spark, out_dir)
    original = _backfill_table(spark, data_dir, base_dir).read(spark)
    table = landed_table(f"{base_dir}/local")
    table.replace_folders(readings.with_partition_columns(original, local_dates=True))

    repaired = table.read(spark)
    rows_before = original.count()
    rows_after = repaired.count()
    if rows_before != rows_after:
        raise RowsChangedError(
            f"{table.path} holds {rows_after} rows instead of {rows_before}"
        )
    by_partition = repaired.groupBy(
        parse_event_date("timestamp").alias("old_date"), "date", "hour"
    )
    return by_partition.agg(count("*").alias("readings")).withColumn(
        "moved", ~col("old_date").eqNullSafe(col("date"))
    )


def read_landed_time_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = "2024-11-03",
) -> DataFrame:
    """Backfill from the archive, then read one local day using date partition pruning."""
    table = _backfill_table(spark, data_dir, resolve_output_dir(spark, out_dir))
    day_start = datetime.combine(
        date.fromisoformat(day), time(), ZoneInfo(SITE_TIMEZONE)
    )
    return readings.filter_time_range(
        table.read(spark), day_start, day_start + DAY
    ).select(
        "device_id", "battery_level", "motion_detected", "event_ts", "date", "hour"
    )


def compact_landed_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = PARQUET_TOPIC,
) -> DataFrame:
    """Ingest a topic in several batches, compact each partition, and report compaction stats."""
    base_dir = resolve_output_dir(spark, out_dir)
    landed = landed_table(f"{base_dir}/streamed")
    spec = StreamSpec(f"{topic}_batched_sink", f"{base_dir}/checkpoints/streamed")
    source = ReplaySource(
        spark, data_dir, "messages", lambda df: df.filter(col("topic") == topic)
    )
    staging_dir = f"{base_dir}/instalments/streamed"
    source.replay(lambda stream: land_readings(stream, landed, spec), staging_dir)

    table = CompactedTable(landed, f"{base_dir}/compacted")
    file_counts = table.compact(spark)
    partition_stats = (
        table.read(spark)
        .groupBy("date", "hour")
        .agg(count("*").alias("readings"), F.sum("battery_level").alias("battery_sum"))
    )
    return null_safe_join(partition_stats, file_counts, ["date", "hour"])


def merge_new_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge readings, deduplicating by device and event time and preferring archive over topics."""
    table = FileTable(
        f"{resolve_output_dir(spark, out_dir)}/merged",
        "device_id string, event_ts timestamp, battery_level int, motion_detected boolean, "
        "source string, date date",
        partition_by=["date"],
    )
    sources = {
        "archive": read_archive(spark, data_dir),
        "topic": readings.flatten_readings(read_table(spark, data_dir, "messages")),
    }
    for source, df in sources.items():
        deduped = devices.deduplicate_readings(readings.device_events(df))
        table.insert_missing(
            deduped.withColumns(
                {"source": lit(source), "date": to_local_date("event_ts", "UTC")}
            ),
            keys=["device_id", "event_ts"],
        )
    return table.read(spark).drop("date")


def _backfill_table(spark: SparkSession, data_dir: str, base_dir: str) -> FileTable:
    table = landed_table(f"{base_dir}/backfilled")
    table.replace_folders(
        readings.with_partition_columns(read_archive(spark, data_dir))
    )
    return table
