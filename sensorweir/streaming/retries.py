"""Track messages across retries in a streaming send trace.

A retry may arrive at any time, so state is retained for every message. It is stored in a table
clustered by run and `seq` rather than in the state store. Each batch reads only the `seq` blocks
it references, so completed runs and the history of long runs add no processing cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftleft, shiftright, struct

from sensorweir.operators.sends import MESSAGE_KEYS, failure_outcomes
from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.streaming.live_table import LiveTable

_MESSAGE_KEY_SCHEMA = "run_id bigint, client_id string, seq bigint"
_BLOCK_BITS = 10


class DeduplicatedMessages(LiveTable):
    """Deduplicate messages, keeping the earliest attempt from the first batch each appears in."""

    def __init__(self, path: str):
        schema = f"{_MESSAGE_KEY_SCHEMA}, topic string, ts timestamp, is_error boolean, block bigint"
        self.result = BatchLog(path, schema, cluster_by="block")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark).drop("block")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_block(stream.select(*MESSAGE_KEYS, "topic", "ts", "is_error"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.result.read_near(batch).select(
            *MESSAGE_KEYS, lit(True).alias("known")
        )
        messages = (
            batch.unionByName(existing, allowMissingColumns=True)
            .groupBy(*MESSAGE_KEYS)
            .agg(
                F.min(struct("ts", "topic", "is_error")).alias("earliest"),
                (count("known") == 0).alias("is_new"),
            )
        )
        new_messages = messages.filter("is_new").select(*MESSAGE_KEYS, "earliest.*")
        self.result.append(batch_id, _with_block(new_messages))


class WatermarkDeduplicatedMessages(DeduplicatedMessages):
    """Deduplicate messages in streams whose lateness is bounded by `watermark`.

    The state store retains messages only for that duration, and later rows are dropped.
    """

    def __init__(self, path: str, watermark: str):
        super().__init__(path)
        self.watermark = watermark

    def prepare(self, stream: DataFrame) -> DataFrame:
        attempts = super().prepare(stream).withWatermark("ts", self.watermark)
        return attempts.dropDuplicatesWithinWatermark(MESSAGE_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.catch_up_state(batch, batch_id):
            self.result.append(batch_id, batch)


class FailedSends(LiveTable):
    """Track each failed message and whether a retry succeeded within the delivery timeout."""

    def __init__(self, path: str):
        attempt_schema = (
            f"{_MESSAGE_KEY_SCHEMA}, ts timestamp, is_error boolean, block bigint"
        )
        self.attempts = BatchLog(f"{path}/attempts", attempt_schema, cluster_by="block")
        self.result = KeyedTable(
            f"{path}/outcomes",
            f"{_MESSAGE_KEY_SCHEMA}, failed_at timestamp, recovered_at timestamp, lost boolean",
            keys=MESSAGE_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_block(
            stream.dropna(subset="is_error").select(*MESSAGE_KEYS, "ts", "is_error")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.attempts.append(batch_id, batch.distinct())
        new_attempts = self.attempts.read_batch(batch.sparkSession, batch_id)
        affected = self.attempts.read_matching(
            new_attempts.select(*MESSAGE_KEYS, "block")
        )
        self.result.upsert(batch_id, failure_outcomes(affected))


def _with_block(attempts: DataFrame) -> DataFrame:
    """Add `block`, a clustering key for a run and `seq` range. Keys may collide across runs."""
    seq_bucket = shiftright("seq", _BLOCK_BITS).bitwiseAND((1 << 32) - 1)
    return attempts.withColumn("block", shiftleft("run_id", 32).bitwiseOR(seq_bucket))
