"""Progress and lag metrics for ingestion jobs, computed from a listing of their checkpoint files.

An offset log file, `CHECKPOINT/offsets/N`, is written when batch N is planned, and the batch is
committed once `CHECKPOINT/commits/N` exists. The file is readable if its three lines are the
version `v1`, an object with the batch time, and the next offset to read per topic and partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    regexp_extract,
    split,
    struct,
    timestamp_micros,
    transform,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from sensorweir.functions.clock import (
    MILLISECOND,
    MINUTE,
    ceil_time,
    micros_between,
    seconds_between,
)
from sensorweir.functions.columns import evaluate_once, is_full_match, anchor_pattern
from sensorweir.functions.payload import payload_bytes
from sensorweir.operators.joins import join_range_totals
from sensorweir.operators.offsets import PARTITION_KEYS, end_offsets, max_positions
from sensorweir.operators.ordered import (
    Ordering,
    top_n_per_key,
    with_lag,
    with_running_aggregate,
)
from sensorweir.session import checkpointed

_BATCH_KEY = ["checkpoint", "batch_id"]
_BATCHES_PER_CHUNK = 1 << 12


def filter_log_files(listing: DataFrame, log_dir: str) -> DataFrame:
    """Return the numbered files in each checkpoint's `offsets` or `commits` directory."""
    path_pattern = rf"(?s)(.+)/{log_dir}/(0|[1-9][0-9]{{0,17}})"
    return listing.filter(is_full_match("file_path", path_pattern)).select(
        regexp_extract("file_path", anchor_pattern(path_pattern), 1).alias(
            "checkpoint"
        ),
        regexp_extract("file_path", anchor_pattern(path_pattern), 2)
        .try_cast("bigint")
        .alias("batch_id"),
        "modified_at",
        "file_text",
    )


def parse_batch_files(listing: DataFrame) -> DataFrame:
    """Parse each offset log file into a row, with null `batch_ts` and `positions` if unreadable."""
    lines = split("file_text", "\n", 4)
    header = from_json(get(lines, 1), "batchTimestampMs bigint")
    offsets = from_json(get(lines, 2), "map<string,map<string,bigint>>")
    content = struct(
        get(lines, 0).alias("version"),
        timestamp_micros(try_multiply(header.batchTimestampMs, lit(1000))).alias(
            "batch_ts"
        ),
        _flatten_offsets(offsets).alias("positions"),
    )
    parsed = filter_log_files(listing, "offsets").withColumn(
        "content", evaluate_once(content)
    )
    is_readable = (
        (col("content.version") == "v1")
        & col("content.batch_ts").isNotNull()
        & forall(
            "content.positions",
            lambda p: p.msg_partition.isNotNull() & p.next_offset.isNotNull(),
        )
    )
    return parsed.select(
        *_BATCH_KEY,
        "modified_at",
        when(is_readable, col("content.batch_ts")).alias("batch_ts"),
        when(is_readable, col("content.positions")).alias("positions"),
    )


def get_latest_batches(listing: DataFrame, count: int = 2) -> DataFrame:
    """Return the latest `count` batches per checkpoint, including those with unreadable files."""
    latest_first = [desc("modified_at"), desc("batch_id")]
    latest = top_n_per_key(
        parse_batch_files(listing), ["checkpoint"], latest_first, count, "recency"
    )
    commits = filter_log_files(listing, "commits").select(
        *_BATCH_KEY, lit(True).alias("committed")
    )
    offset_total = aggregate(
        "positions", lit(0).cast("bigint"), lambda acc, p: try_add(acc, p.next_offset)
    )
    return latest.join(commits, _BATCH_KEY, "left").select(
        "checkpoint",
        "recency",
        "batch_id",
        "modified_at",
        col("committed").isNotNull().alias("committed"),
        "batch_ts",
        offset_total.alias("offset_total"),
    )


def get_committed_offsets(listing: DataFrame) -> DataFrame:
    """Return the highest committed offset per partition across all consumers."""
    committed = parse_batch_files(listing).join(
        filter_log_files(listing, "commits"), _BATCH_KEY, "left_semi"
    )
    return max_positions(committed.select(inline("positions")))


def consumer_lag(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each partition's end offset minus its committed offset; null if none is committed."""
    partition_ends = end_offsets(messages).select(*PARTITION_KEYS, "end_offset")
    return partition_ends.join(
        get_committed_offsets(listing), PARTITION_KEYS, "left"
    ).withColumn("lag", _lag())


def compute_lag_history(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute the lag of each partition in each batch, as of the batch timestamp.

    Messages and batches are unioned into one timeline per partition, and the end offset is its
    running maximum. This avoids joining each batch to all earlier messages.
    """
    positions = _get_readable_batches(listing).select(
        *_BATCH_KEY, "batch_ts", inline("positions")
    )
    # Batch timestamps are whole milliseconds, so pre-aggregate to that grain to reduce the shuffle.
    arrivals = messages.groupBy(
        *PARTITION_KEYS, ceil_time("ingest_ts", MILLISECOND).alias("batch_ts")
    ).agg((F.max("msg_offset") + 1).alias("end_offset"))
    timeline = with_running_aggregate(
        positions.unionByName(arrivals, allowMissingColumns=True),
        # Arrivals have a null batch ID, so they sort before batches with the same timestamp.
        Ordering.by_time(PARTITION_KEYS, "batch_ts", 10 * MINUTE, ties=["batch_id"]),
        F.max,
        end_offset="end_offset",
    )
    return timeline.filter(col("batch_id").isNotNull()).select(
        *_BATCH_KEY,
        *PARTITION_KEYS,
        "batch_ts",
        "next_offset",
        "end_offset",
        _lag().alias("lag"),
    )


def batch_input_stats(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each batch's input volume and maximum wait since the previous readable batch."""
    intervals, offset_ranges = _get_batch_intervals_and_ranges(listing)
    message_metrics = messages.withColumns(
        {"messages": lit(1).cast("bigint"), "payload_bytes": payload_bytes()}
    )
    aggregations = {"messages": F.sum, "payload_bytes": F.sum, "ingest_ts": F.min}
    range_totals = join_range_totals(
        offset_ranges, message_metrics, PARTITION_KEYS, "msg_offset", aggregations
    )

    per_batch = intervals.select(*_BATCH_KEY, "batch_ts").unionByName(
        range_totals.select(*_BATCH_KEY, *aggregations), allowMissingColumns=True
    )
    return per_batch.groupBy(*_BATCH_KEY).agg(
        coalesce(F.sum("messages"), lit(0)).alias("messages"),
        coalesce(F.sum("payload_bytes"), lit(0)).alias("payload_bytes"),
        micros_between(F.min("ingest_ts"), F.max("batch_ts")).alias("max_wait_us"),
    )


def batch_progress(listing: DataFrame) -> DataFrame:
    """Compute each batch's input rate, duration and processing rate from checkpoint files only.

    Input is counted in offsets since the previous readable batch. Duration runs from the batch
    timestamp to the commit file's write time. Duration and processing rate are null if uncommitted.
    """
    intervals, offset_ranges = _get_batch_intervals_and_ranges(listing)
    offset_delta = greatest(col("range_end") - col("range_start"), lit(0))
    inputs = offset_ranges.groupBy(*_BATCH_KEY).agg(
        F.sum(offset_delta).alias("offsets")
    )
    commits = filter_log_files(listing, "commits").withColumnRenamed(
        "modified_at", "done_at"
    )
    duration = seconds_between("batch_ts", "done_at")
    return (
        intervals.join(inputs, _BATCH_KEY, "left")
        .join(commits, _BATCH_KEY, "left")
        .fillna(0, ["offsets"])
        .select(
            *_BATCH_KEY,
            "batch_ts",
            "offsets",
            _per_second("offsets", seconds_between("previous_ts", "batch_ts")).alias(
                "input_rate"
            ),
            duration.alias("duration_seconds"),
            _per_second("offsets", duration).alias("processing_rate"),
        )
    )


def _get_batch_intervals_and_ranges(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return readable batches that have a predecessor, and their offset ranges per partition."""
    batches = checkpointed(_get_readable_batches(listing))
    intervals = with_lag(
        batches,
        Ordering.by_number(["checkpoint"], "batch_id", _BATCHES_PER_CHUNK),
        previous_id="batch_id",
        previous_ts="batch_ts",
    ).filter(col("previous_id").isNotNull())
    range_ends = intervals.select(*_BATCH_KEY, "previous_id", inline("positions"))
    range_starts = batches.select(
        "checkpoint", col("batch_id").alias("previous_id"), inline("positions")
    )
    offset_ranges = range_ends.withColumnRenamed("next_offset", "range_end").join(
        range_starts.withColumnRenamed("next_offset", "range_start"),
        ["checkpoint", "previous_id", *PARTITION_KEYS],
    )
    return intervals, offset_ranges


def _per_second(amount_col: str, seconds: Column) -> Column:
    return when(seconds > 0, try_divide(amount_col, seconds))


def _get_readable_batches(listing: DataFrame) -> DataFrame:
    return parse_batch_files(listing).filter(col("batch_ts").isNotNull())


def _flatten_offsets(offsets: Column) -> Column:
    """Flatten a topic -> partition -> offset map into an array of position structs."""

    def get_topic_positions(topic: Column) -> Column:
        return transform(
            map_entries(topic.value),
            lambda partition: struct(
                topic.key.alias("topic"),
                partition.key.try_cast("int").alias("msg_partition"),
                partition.value.alias("next_offset"),
            ),
        )

    return flatten(transform(map_entries(offsets), get_topic_positions))


def _lag() -> Column:
    return col("end_offset") - col("next_offset")
