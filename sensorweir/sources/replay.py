"""Replay a stored table as a stream of micro-batches, then pick up new files as they arrive."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sensorweir import schemas
from sensorweir.sinks.commit_log import CommitLog
from sensorweir.sources.tables import (
    UNTHROTTLED_OPTIONS,
    read_table,
    stream_parquet,
    table_path,
)

REPLAY_BATCHES = 3

# Matches no input, because Spark ignores files whose names start with a dot.
_PLACEHOLDER_FILE = ".none"
# Characters that may be URL-encoded in a file name or special in a glob. Replacing them with
# wildcards may match extra files, but never drops rows.
_SPECIAL_CHARS_PATTERN = re.compile(r"(?:%..|\W)+")


@dataclass(frozen=True)
class ReplaySource:
    """A streaming source that replays an input table, filtered and projected by `needed`.

    The table is read in place, in `instalments` splits that are released in order. Each split is a
    separate source filtered to its own rows. All but the last are row ranges of one file, so even
    a single-file table yields several batches. The last split holds all remaining rows, including
    files added later. A commit log in `log_dir` tracks the split boundaries and released splits.

    If `in_order_of` is set, splits are ranges of that timestamp column across all files. Batches
    then arrive in timestamp order, and rows with the same timestamp stay in the same batch.
    """

    spark: SparkSession
    data_dir: str
    table: str
    needed: Callable[[DataFrame], DataFrame] = lambda df: df
    instalments: int = REPLAY_BATCHES
    in_order_of: str | None = None

    def replay(
        self, start_query: Callable[[DataFrame], StreamingQuery], log_dir: str
    ) -> None:
        """Run the query once per remaining split. The query must terminate when it catches up."""
        for split_index in range(
            CommitLog(log_dir).last_id(self.spark) or 0, self.instalments
        ):
            start_query(self.released_through(split_index, log_dir)).awaitTermination()

    def released_through(self, split_index: int, log_dir: str) -> DataFrame:
        """Release all splits through `split_index` and return the stream. Releases are permanent."""
        release_log = CommitLog(log_dir)
        split_plan = release_log.latest(self.spark) or self._divide()
        for commit_id in range(release_log.next_id(self.spark), split_index + 1):
            release_log.commit(self.spark, commit_id, split_plan)
        last_released = release_log.last_id(self.spark)
        sources = [
            self._source(n, n <= last_released, **split_plan)
            for n in range(self.instalments)
        ]
        return self.needed(reduce(DataFrame.union, sources))

    @property
    def _position(self) -> Column:
        return (
            unix_micros(self.in_order_of)
            if self.in_order_of
            else col("_metadata.row_index")
        )

    def _divide(self) -> dict:
        """Compute even split boundaries for the filtered rows, and the file to split, if any."""
        df = self.needed(read_table(self.spark, self.data_dir, self.table))
        file_name = None
        if not self.in_order_of:
            (file_name,) = df.select("_metadata.file_name").first() or [
                _PLACEHOLDER_FILE
            ]
            df = df.filter(col("_metadata.file_name") == file_name)
        quantiles = [n / self.instalments for n in range(1, self.instalments)]
        boundaries = df.agg(percentile_approx(self._position, quantiles, 100)).first()[
            0
        ]
        return {"file": file_name, "cuts": boundaries or []}

    def _source(
        self, number: int, is_released: bool, file: str | None, cuts: list[int]
    ) -> DataFrame:
        last_split = self.instalments - 1
        split_index = sum(
            ((self._position > boundary).cast("int") for boundary in cuts), lit(0)
        )
        options = {} if file else dict(UNTHROTTLED_OPTIONS)
        if file:
            split_index = when(
                col("_metadata.file_name") == file, split_index
            ).otherwise(last_split)
        if not is_released or (file and number < last_split):
            options["pathGlobFilter"] = (
                _SPECIAL_CHARS_PATTERN.sub("*", file)
                if is_released
                else _PLACEHOLDER_FILE
            )
        path = table_path(self.data_dir, self.table)
        stream = stream_parquet(
            self.spark, path, schemas.TABLE_SCHEMAS[self.table], options
        )
        return stream.filter(split_index == number)
