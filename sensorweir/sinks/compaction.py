"""Compact the small files of a streaming table while the stream keeps appending to it.

A stream's commit log cannot record file replacements, so compacted files are stored in a separate
directory. A manifest table there maps each compacted source file to the directory that now holds
its rows. `CompactedTable.read` returns the latest compacted version of each partition plus any
data streamed since. File names stay in Spark; only directory paths are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    regexp_replace,
    substring_index,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorweir.operators.joins import null_safe_join, lookup_join
from sensorweir.operators.store import TARGET_FILE_BYTES, wanted_files
from sensorweir.session import checkpointed
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sinks.commit_log import new_folder_name
from sensorweir.sinks.file_table import FileTable, column_names, empty_dataframe

_FILE_METADATA_SCHEMA = "_file string, _file_bytes bigint, _modified_ms bigint"


class RowsChangedError(RuntimeError):
    """Raised when the compacted rows do not match the original rows."""


@dataclass(frozen=True)
class CompactedTable:
    """A view of the partitioned table `landed`, with its compacted files stored under `path`."""

    landed: FileTable
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        manifest_df = self._manifest.read(spark)
        df = self._unmerged_rows(manifest_df).union(
            self._merged_rows(self._folders(manifest_df))
        )
        return df.select(*column_names(self.landed.schema))

    def compact(
        self, spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES
    ) -> DataFrame:
        """Rewrite the partitions that have received files since the last compaction.

        The new files are committed atomically, and only after their rows are validated against the
        originals. Returns `files_before` and `files_after` for every partition, rewritten or not.
        """
        partition_cols = self.landed.partition_by
        sequence = self._manifest.next_batch(spark)
        through_batch = self.landed.last_batch(spark)
        manifest_df = self._manifest.read(spark)
        uncompacted_df = self._unmerged_rows(manifest_df)
        new_files_df = checkpointed(self._files(uncompacted_df))
        affected_partitions_df = null_safe_join(
            self._folders(manifest_df),
            new_files_df.select(*partition_cols),
            partition_cols,
            "left_semi",
        )
        existing_df = self._merged_rows(affected_partitions_df)
        stats_before_df = checkpointed(
            self._census(new_files_df.union(self._files(existing_df)))
        )

        if not stats_before_df.isEmpty():
            generation_path = self._rewrite(
                uncompacted_df.union(existing_df), stats_before_df, target_bytes
            )
            compacted_df = self._scan(spark, self.path, [generation_path])
            stats_after_df = checkpointed(self._census(self._files(compacted_df)))
            _require_same_rows(stats_before_df, stats_after_df, partition_cols)
            file_mapping_df = lookup_join(
                new_files_df,
                stats_after_df.select(*partition_cols, "location", "files"),
                partition_cols,
            )
            commit_metadata = {"sequence": sequence, "through_batch": through_batch}
            entries_df = file_mapping_df.withColumns(
                {k: lit(v).cast("bigint") for k, v in commit_metadata.items()}
            )
            self._manifest.append(sequence, entries_df)

        rewritten_df = stats_before_df.select(
            *partition_cols, col("files").alias("files_before")
        )
        return null_safe_join(
            self._folders(self._manifest.read(spark)),
            rewritten_df,
            partition_cols,
            "left",
        ).select(
            *partition_cols,
            coalesce("files_before", "files").alias("files_before"),
            col("files").alias("files_after"),
        )

    @cached_property
    def _manifest(self) -> BatchLog:
        fields = StructType.fromDDL(self.landed.schema)
        partition_schema = ", ".join(
            fields[name].simpleString() for name in self.landed.partition_by
        )
        compaction_schema = (
            "location string, files bigint, sequence bigint, through_batch bigint"
        )
        return BatchLog(
            f"{self.path}/manifest",
            f"{partition_schema.replace(':', ' ')}, {_FILE_METADATA_SCHEMA}, {compaction_schema}",
        )

    def _folders(self, manifest_df: DataFrame) -> DataFrame:
        """Return the latest compacted `location` and number of `files` for each partition."""
        latest_cols = [
            max_by(name, "sequence").alias(name) for name in ("location", "files")
        ]
        return manifest_df.groupBy(*self.landed.partition_by).agg(*latest_cols)

    def _merged_rows(self, partitions_df: DataFrame) -> DataFrame:
        locations = [
            unquote(location)
            for (location,) in partitions_df.select("location").collect()
        ]
        return self._scan(partitions_df.sparkSession, self.path, locations)

    def _unmerged_rows(self, manifest_df: DataFrame) -> DataFrame:
        """Read the streamed files that are not yet in the manifest, without opening older files."""
        spark = manifest_df.sparkSession
        base_path = self.landed.path
        (through_batch,) = manifest_df.agg(F.max("through_batch")).first()
        if through_batch == self.landed.last_batch(spark):
            return self._scan(spark, base_path, [])
        df = self._scan(spark, base_path, [base_path])
        if through_batch is None:
            return df

        # A stream's commit log can only be read through the RDD API. Its file names are unique.
        log_rdd = spark.sparkContext.textFile(f"{base_path}/_spark_metadata/[0-9]*")
        log_df = spark.read.json(log_rdd, "path string, modificationTime bigint")
        file_name = substring_index("_file", "/", -1).alias("_name")
        new_files_df = log_df.toDF("_file", "_modified_ms").select(
            file_name, "_modified_ms"
        )
        new_files_df = new_files_df.join(
            manifest_df.select(file_name), "_name", "left_anti"
        )
        is_recent = (
            col("_modified_ms") >= new_files_df.agg(F.min("_modified_ms")).first()[0]
        )
        candidates_df = df.filter(is_recent).select("*", file_name)
        compacted_files_df = manifest_df.filter(is_recent)
        return lookup_join(
            candidates_df, compacted_files_df.select(file_name), ["_name"], "left_anti"
        ).drop("_name")

    def _scan(
        self, spark: SparkSession, base_path: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read `paths`, adding the source file's path, size and modification time to each row."""
        if not paths:
            return empty_dataframe(
                spark, f"{self.landed.schema}, {_FILE_METADATA_SCHEMA}"
            )
        df = self.landed.reader(spark).option("basePath", base_path).load(list(paths))
        return df.select(
            *column_names(self.landed.schema),
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_size").alias("_file_bytes"),
            unix_millis("_metadata.file_modification_time").alias("_modified_ms"),
        )

    def _files(self, df: DataFrame) -> DataFrame:
        """Compute the row count and an order-independent checksum for each file."""
        row_hash = xxhash64(*column_names(self.landed.schema)).cast("decimal(19,0)")
        return df.groupBy(
            *self.landed.partition_by, *column_names(_FILE_METADATA_SCHEMA)
        ).agg(count("*").alias("rows"), F.sum(row_hash).alias("checksum"))

    def _census(self, file_stats_df: DataFrame) -> DataFrame:
        return file_stats_df.groupBy(*self.landed.partition_by).agg(
            count("*").alias("files"),
            F.sum("_file_bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.sum("checksum").alias("checksum"),
            regexp_replace(F.min("_file"), "/[^/]*$", "").alias("location"),
        )

    def _rewrite(
        self, df: DataFrame, partition_stats_df: DataFrame, target_bytes: int
    ) -> str:
        """Rewrite each partition using a number of writer tasks proportional to its size."""
        partition_cols = self.landed.partition_by
        file_counts_df = partition_stats_df.select(
            *partition_cols, wanted_files("bytes", target_bytes).alias("_wanted")
        )
        num_writers = file_counts_df.agg(F.sum("_wanted")).first()[0] or 1
        # A partition's writer IDs are consecutive, so no two of its output files share a task.
        first_writer_id = pmod(xxhash64(*partition_cols), lit(num_writers))
        writer_id = first_writer_id + pmod(xxhash64("_file"), "_wanted")
        repartitioned_df = lookup_join(
            df, file_counts_df, partition_cols
        ).repartitionById(num_writers, (writer_id % num_writers).cast("int"))
        generation_path = f"{self.path}/generation={new_folder_name('merged')}"
        writer = repartitioned_df.select(
            *column_names(self.landed.schema)
        ).write.partitionBy(*partition_cols)
        writer.save(generation_path, self.landed.format, **self.landed.options)
        return generation_path


def _require_same_rows(
    before_df: DataFrame, after_df: DataFrame, partition_cols: Sequence[str]
) -> None:
    match_counts_df = (
        before_df.unionByName(after_df)
        .groupBy(*partition_cols, "rows", "checksum")
        .count()
    )
    mismatch = match_counts_df.filter(col("count") != 2).select(*partition_cols).first()
    if mismatch is not None:
        raise RowsChangedError(f"compaction changed the rows of {mismatch.asDict()}")
