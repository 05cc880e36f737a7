"""Plain Parquet, JSON and CSV tables with an explicit schema and partition layout."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorweir import filesystem, schemas
from sensorweir.functions.payload import UNLIMITED_STRING_OPTIONS
from sensorweir.operators.joins import build_pruning_predicate, null_safe_join
from sensorweir.session import checkpointed, task_slots

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
        "ignoreNullFields": "true",
        **UNLIMITED_STRING_OPTIONS,
    },
    "csv": {"header": "true"},
}


@dataclass(frozen=True)
class FileTable:
    """A file-based table, written either by a single stream or by batch jobs.

    Partitioned writes are first rebalanced by the partition columns. A small partition then gets
    one file per write instead of one per task, and a hot one, such as the current hour, is split
    across many tasks. With `sort_by`, intended for tables with many small partitions, each
    partition gets one sorted file.
    """

    path: str
    schema: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS[self.format]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. For a streaming table, only committed batches are included."""
        if not filesystem.exists(spark, self.path):
            return empty_dataframe(spark, self.schema)
        return self.reader(spark).load(self.path).select(*column_names(self.schema))

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format(self.format).schema(self.schema).options(**self.options)
        )

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the ID of the last batch that a stream committed to the table."""
        return filesystem.get_latest_batch_id(spark, f"{self.path}/_spark_metadata")

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            self._arranged(stream_df)
            .writeStream.outputMode("append")
            .format(self.format)
        )
        writer = writer.options(path=self.path, **self.options)
        return writer.partitionBy(*self.partition_by)

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no folders to replace")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], precedence_col: str | None = None
    ) -> None:
        """Append rows whose keys are not in the table, scanning only the affected partitions.

        `df` must be unique on `keys`, and the keys must determine the partition. The write is
        idempotent: a rerun, even after a failure, adds only the missing rows. A row is also
        appended if its `precedence_col` value exceeds the stored maximum for its key; that
        maximum is recorded in the `replaces` column.
        """
        spark = df.sparkSession
        if filesystem.exists(spark, self.path):
            df = checkpointed(df)
            existing_df = self.read(spark)
            for column in self.partition_by:
                existing_df = existing_df.filter(build_pruning_predicate(df, column))
            precedence = col(precedence_col) if precedence_col else lit(0)
            existing_max_df = existing_df.groupBy(*keys).agg(
                F.max(precedence).alias("replaces")
            )
            should_insert = isnull("replaces") | (precedence > col("replaces"))
            df = null_safe_join(df, existing_max_df, keys, "left").filter(should_insert)
        elif precedence_col:
            df = df.withColumn("replaces", when(lit(False), col(precedence_col)))
        self._writer(df).mode("append").save()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.last_batch(df.sparkSession) is not None:
            raise ValueError(
                f"{self.path} belongs to a stream; its readers would miss these rows"
            )
        writer = (
            self._arranged(df).write.format(self.format).partitionBy(*self.partition_by)
        )
        return writer.options(path=self.path, **self.options)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*column_names(self.schema))
        if self.sort_by:
            repartitioned_df = df.repartition(
                task_slots(df.sparkSession), *self.partition_by
            )
            return repartitioned_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


def landed_table(
    path: str, format: str = "parquet", columns: str = schemas.READING_SCHEMA
) -> FileTable:
    """Return a table with the given `columns`, partitioned by `date` and `hour`."""
    return FileTable(
        path,
        f"{columns}, {schemas.PARTITION_SCHEMA}",
        format,
        schemas.PARTITION_COLUMNS,
    )


@cache
def column_names(schema: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(schema).fieldNames())


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)
