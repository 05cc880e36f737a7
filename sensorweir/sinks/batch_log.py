"""Parquet tables with exactly-once writes from `foreachBatch` functions.

Each batch is written to its own directory and committed under its batch ID, so replaying a batch
after a restart is a no-op. Write cost scales with batch size rather than table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from sensorweir.operators.joins import build_pruning_predicate, null_safe_join
from sensorweir.sinks.commit_log import CommitLog, new_folder_name
from sensorweir.sinks.file_table import column_names, empty_dataframe

# Parquet skips data by page, so the page size limits the rows scanned for a point lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with tiered compaction.

    Whenever `merge_every` directories hold the same number of batches, they are compacted into one,
    which keeps the directory count logarithmic in the number of batches. Rows are sorted by the
    integer column `cluster_by`, so `read_near` can skip most of them using Parquet statistics.
    """

    path: str
    schema: str
    cluster_by: str | None = None
    merge_every: int = 16

    def last_batch(self, spark: SparkSession) -> int | None:
        return self._commits.last_id(spark)

    def next_batch(self, spark: SparkSession) -> int:
        return self._commits.next_id(spark)

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        last_batch = self.last_batch(spark)
        return last_batch is not None and batch_id <= last_batch

    def live_folders(self, spark: SparkSession) -> list[str]:
        """List the directories in the latest commit. Others were compacted or never committed."""
        return self._paths(self._commits.latest(spark, default=[]))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, self.live_folders(spark))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._load(spark, self._paths(self._commits.read(spark, batch_id)[-1:]))

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose `cluster_by` value appears in `lookup_df`."""
        return self.read(lookup_df.sparkSession).filter(
            build_pruning_predicate(lookup_df, self.cluster_by)
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of `lookup_df`, which must include `cluster_by`."""
        return null_safe_join(
            self.read_near(lookup_df), lookup_df, lookup_df.columns, "left_semi"
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        spark = df.sparkSession
        if self.has_batch(spark, batch_id):
            return
        entries = self._with_merges(spark, self._commits.latest(spark, default=[]))
        entry = {"folder": self._write(df, f"batch-{batch_id}"), "batches": 1}
        self._commits.commit(spark, batch_id, [*entries, entry])

    @cached_property
    def _commits(self) -> CommitLog:
        return CommitLog(self.path)

    def _paths(self, entries: list[dict]) -> list[str]:
        return [f"{self.path}/{entry['folder']}" for entry in entries]

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, prefix: str) -> str:
        dir_name = new_folder_name(prefix)
        df = df.select(*column_names(self.schema))
        if self.cluster_by:
            df = df.sortWithinPartitions(self.cluster_by)
        df.write.options(**_SMALL_PAGE_OPTIONS).parquet(f"{self.path}/{dir_name}")
        return dir_name

    def _with_merges(self, spark: SparkSession, entries: list[dict]) -> list[dict]:
        older = entries[: -self.merge_every]
        newest = entries[-self.merge_every :]
        if (
            len(newest) < self.merge_every
            or newest[0]["batches"] != newest[-1]["batches"]
        ):
            return entries
        df = self._condensed(self._load(spark, self._paths(newest)))
        # The row hash spreads a skewed `cluster_by` value across multiple tasks.
        cluster_cols = [self.cluster_by] if self.cluster_by else []
        merged_entry = {
            "folder": self._write(
                df.repartitionByRange(*cluster_cols, F.hash(*df.columns)), "merged"
            ),
            "batches": sum(entry["batches"] for entry in newest),
        }
        return self._with_merges(spark, [*older, merged_entry])

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. By default, all rows are retained."""
        return df


@dataclass(frozen=True, kw_only=True)
class _ChangeLog(BatchLog):
    keys: Sequence[str]

    def _condensed(self, df: DataFrame) -> DataFrame:
        return _latest_changes(df, self.keys)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a log of per-batch changes."""

    def __init__(
        self,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        merge_every: int = BatchLog.merge_every,
    ):
        self.path = path
        self.keys = keys
        self._changes = _ChangeLog(
            path,
            f"{schema}, _batch bigint, _removed boolean",
            cluster_by,
            merge_every,
            keys=keys,
        )

    def last_batch(self, spark: SparkSession) -> int | None:
        return self._changes.last_batch(spark)

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return self._changes.has_batch(spark, batch_id)

    def live_folders(self, spark: SparkSession) -> list[str]:
        return self._changes.live_folders(spark)

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Return the current snapshot of the table.

        `where` is applied during the scan, before old versions are discarded. If it matches one
        version of a row, it must therefore match all later versions of that row.
        """
        changes_df = self._changes.read(spark)
        return self._current(changes_df if where is None else changes_df.filter(where))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `lookup_df`."""
        changes_df = self._changes.read(lookup_df.sparkSession)
        return self._current(
            null_safe_join(
                changes_df, lookup_df.select(*self.keys), self.keys, "left_semi"
            )
        )

    def upsert(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete any keys that appear in `replacing` but not in `df`."""
        changes_df = df.withColumn("_removed", lit(False))
        if replacing is not None:
            changes_df = changes_df.unionByName(
                replacing.withColumn("_removed", lit(True))
            )
        self._changes.append(
            batch_id, changes_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        latest_df = _latest_changes(changes_df, self.keys)
        return latest_df.filter(~col("_removed")).drop("_batch", "_removed")


def _latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. A key has at most two changes per directory."""
    window_spec = Window.partitionBy(*keys).orderBy(desc("_batch"), "_removed")
    ranked_df = changes_df.withColumn("_age", row_number().over(window_spec))
    return ranked_df.filter(col("_age") == 1).drop("_age")
