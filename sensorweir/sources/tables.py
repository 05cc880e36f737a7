"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a file or a directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorweir import schemas
from sensorweir.session import task_slots

# Cap the micro-batch size per core, so a failure reprocesses one batch, not the whole backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
UNTHROTTLED_OPTIONS = {"maxBytesPerTrigger": str(2**62)}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_readings(read_table(spark, data_dir, "readings"))


def as_readings(archive: DataFrame) -> DataFrame:
    """Rename the flat archive's timestamp column to match the payload field name."""
    return archive.withColumnRenamed("timestamp_text", "timestamp")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory tree."""
    # Passing the path as a glob allows it to be a single file, or not to exist yet.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    # By default, Spark skips new files that are over a week older than the latest one it has seen.
    options = {"maxFileAge": "36500d", **(options or {})}
    if not any(option.lower().endswith("pertrigger") for option in options):
        options["maxBytesPerTrigger"] = str(BATCH_BYTES_PER_CORE * task_slots(spark))
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(
        f"{parent_dir}{separator}{{{name}}}", recursiveFileLookup=True
    )
