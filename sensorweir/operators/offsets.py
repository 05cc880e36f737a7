"""Topic statistics and consumer positions derived from message partitions and offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, xxhash64

from sensorweir.functions.payload import payload_bytes
from sensorweir.operators.joins import lookup_join
from sensorweir.operators.ordered import Ordering, with_lead
from sensorweir.session import checkpointed

PARTITION_KEYS = ["topic", "msg_partition"]

_OFFSETS_PER_CHUNK = 1 << 14


def topic_summary(messages: DataFrame) -> DataFrame:
    """Return each topic's size, time range and `skew` (max / mean messages per partition)."""
    partition_stats = messages.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("records"),
        count("msg_key").alias("keyed"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
    )
    return partition_stats.groupBy("topic").agg(
        count("*").alias("partitions"),
        F.sum("records").alias("messages"),
        F.sum("keyed").alias("keyed"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.max("records") / avg("records")).alias("skew"),
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's earliest retained offset, exclusive end offset and message count."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("messages"),
    )


def end_positions(messages: DataFrame) -> DataFrame:
    """Return the positions of a consumer that has read all of `messages`."""
    return end_offsets(messages).select(
        *PARTITION_KEYS, col("end_offset").alias("next_offset")
    )


def max_positions(positions: DataFrame) -> DataFrame:
    """Return the maximum `next_offset` for each partition."""
    return positions.groupBy(*PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )


def filter_unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return messages at or after `positions`. Partitions with no position are returned in full."""
    is_unread = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    joined = lookup_join(messages, checkpointed(positions), PARTITION_KEYS, "left")
    return joined.filter(is_unread).select(*messages.columns)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each missing offset range with the timestamps of the messages before and after it."""
    messages_with_next = with_lead(
        messages.select(*PARTITION_KEYS, "msg_offset", "ingest_ts"),
        Ordering.by_number(PARTITION_KEYS, "msg_offset", _OFFSETS_PER_CHUNK),
        next_offset="msg_offset",
        after_ts="ingest_ts",
    )
    missing_count = col("next_offset") - col("msg_offset") - 1
    return messages_with_next.filter(missing_count > 0).select(
        *PARTITION_KEYS,
        (col("msg_offset") + 1).alias("first_missing"),
        (col("next_offset") - 1).alias("last_missing"),
        missing_count.alias("missing"),
        col("ingest_ts").alias("before_ts"),
        "after_ts",
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Find non-empty payloads duplicated within a topic, identified by their first occurrence."""
    # Payloads share a common prefix. Leading with their hash avoids most payload comparisons in the sort.
    payload_groups = messages.filter(payload_bytes() > 0).groupBy(
        xxhash64("msg_value"), "topic", "msg_value"
    )
    payload_stats = payload_groups.agg(
        F.min(struct("ingest_ts", "msg_partition", "msg_offset")).alias("first"),
        count("*").alias("copies"),
        F.max("ingest_ts").alias("last_ts"),
    )
    return payload_stats.filter(col("copies") > 1).select(
        "topic",
        "first.msg_partition",
        "first.msg_offset",
        "copies",
        col("first.ingest_ts").alias("first_ts"),
        "last_ts",
    )
