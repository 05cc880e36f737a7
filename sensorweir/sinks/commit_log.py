"""Numbered commit files that publish completed writes atomically.

Data is always written to a new directory and then referenced by a commit. An interrupted write
leaves only an orphaned directory, so data is never overwritten or partially visible.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from sensorweir import filesystem


class CommitLog:
    """A log of consecutively numbered commits. Supports only one writer per table at a time."""

    def __init__(self, table_path: str):
        self.folder = f"{table_path}/_commits"
        self._last_seen: int | None = None

    def last_id(self, spark: SparkSession) -> int | None:
        """Return the latest commit ID, listing the directory once and then probing for new IDs."""
        if self._last_seen is None:
            self._last_seen = filesystem.get_latest_batch_id(spark, self.folder)
            return self._last_seen
        latest_id = self._last_seen
        while filesystem.exists(spark, f"{self.folder}/{latest_id + 1}"):
            latest_id += 1
        self._last_seen = latest_id
        return latest_id

    def read(self, spark: SparkSession, commit_id: int) -> Any:
        return json.loads(filesystem.read_text(spark, f"{self.folder}/{commit_id}"))

    def latest(self, spark: SparkSession, default: Any = None) -> Any:
        last_id = self.last_id(spark)
        return default if last_id is None else self.read(spark, last_id)

    def next_id(self, spark: SparkSession) -> int:
        last_id = self.last_id(spark)
        return 0 if last_id is None else last_id + 1

    def commit(self, spark: SparkSession, commit_id: int, content: Any) -> None:
        filesystem.write_text_atomically(
            spark, f"{self.folder}/{commit_id}", json.dumps(content)
        )


def new_folder_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
