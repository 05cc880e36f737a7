"""Analysis of tuning experiments that vary producer count, message size and message keying."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    min_by,
    nullif,
    signum,
    struct,
    try_divide,
    when,
)

from sensorweir.deployment import SINGLE_THREADED_IMPL
from sensorweir.functions.clock import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    periods_since_epoch,
    shift_time,
)
from sensorweir.functions.payload import payload_bytes
from sensorweir.operators.joins import null_safe_join, lookup_join
from sensorweir.operators.ordered import (
    Ordering,
    with_lead,
    with_group_aggregate,
    with_lag,
    with_running_aggregate,
)
from sensorweir.operators.readings import device_events, flatten_readings, with_event_ts
from sensorweir.operators.sends import REPORT_INTERVAL
from sensorweir.operators.settings import with_settings
from sensorweir.operators.tuning import WARM_UP
from sensorweir.session import checkpointed

_RUN_KEY = ["run_id", "impl"]
_SIZE_CLASS_KEY = ["topic", "size_class"]
_KEY_USAGE_COLUMNS = ["topic", "keyed"]

_CHUNKS_PER_DOUBLING = 256


def compare_producer_counts(
    sends: DataFrame, changes: DataFrame, warm_up: timedelta = WARM_UP
) -> DataFrame:
    """Compute throughput and errors per producer type, configured rate and thread count.

    A run is measured from the end of its warm-up until its last send. `speedup` is relative to the
    row with the same type and rate and the lowest non-zero thread count.
    """
    run_bounds = sends.groupBy(_RUN_KEY).agg(
        shift_time(F.min("ts"), warm_up).alias("since"), F.max("ts").alias("until")
    )
    run_bounds = checkpointed(run_bounds.filter("since < until"))

    def filter_to_run_bounds(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        return lookup_join(df, run_bounds, join_keys).filter(
            "ts >= since AND ts < until"
        )

    change_times = filter_to_run_bounds(
        changes.select("run_id", col("valid_from").alias("ts")), ["run_id"]
    )
    period_starts = checkpointed(
        run_bounds.withColumn("ts", col("since")).unionByName(change_times).distinct()
    )
    periods = with_lead(
        period_starts, Ordering.by_time(_RUN_KEY, "ts", HOUR), next_ts="ts"
    ).select(
        *_RUN_KEY,
        "ts",
        micros_between("ts", coalesce("next_ts", "until")).alias("length_us"),
    )
    attempts = filter_to_run_bounds(sends, _RUN_KEY).select(*_RUN_KEY, "ts", "is_error")
    timeline = with_settings(
        periods.unionByName(attempts, allowMissingColumns=True), changes
    )

    threads = when(col("impl") == SINGLE_THREADED_IMPL, 1).otherwise(col("threads"))
    totals = timeline.groupBy("impl", "rate", threads.alias("threads")).agg(
        count_distinct(when(isnotnull("length_us"), col("run_id"))).alias("runs"),
        (F.sum("length_us") / to_micros(SECOND)).alias("seconds"),
        count_if(isnull("length_us")).alias("messages"),
        count_if("is_error").alias("errors"),
    )
    throughput = col("messages") / col("seconds")
    baseline = min_by(throughput, nullif("threads", lit(0)))
    return totals.withColumns(
        {
            "throughput": throughput,
            "error_rate": col("errors") / col("seconds"),
            "speedup": try_divide(
                throughput, baseline.over(Window.partitionBy("impl", "rate"))
            ),
        }
    )


def compare_message_sizes(
    messages: DataFrame, percentiles: Sequence[int] = (50, 99)
) -> DataFrame:
    """Compute volume, rates and exact latency percentiles per topic and power-of-two size class.

    Rates are per second, counting only the 10-second windows in which the class had messages.
    """
    classified = messages.withColumn("size_class", _ceil_power_of_two(payload_bytes()))
    active_windows = count_distinct(periods_since_epoch("ingest_ts", REPORT_INTERVAL))
    active_seconds = active_windows * REPORT_INTERVAL.total_seconds()
    total_bytes = F.sum(payload_bytes())
    volumes = classified.groupBy(_SIZE_CLASS_KEY).agg(
        count("*").alias("messages"),
        total_bytes.alias("payload_bytes"),
        (count("*") / active_seconds).alias("message_rate"),
        (total_bytes / active_seconds).alias("byte_rate"),
    )

    readings = with_event_ts(
        flatten_readings(classified, keep=[*_SIZE_CLASS_KEY, "ingest_ts"])
    )
    latencies = readings.dropna(subset="event_ts").groupBy(
        *_SIZE_CLASS_KEY, micros_between("event_ts", "ingest_ts").alias("latency")
    )
    latencies = checkpointed(latencies.count())
    log_bucket = floor(log2(F.abs("latency") + 1) * _CHUNKS_PER_DOUBLING)
    ordering = Ordering(
        _SIZE_CLASS_KEY, "latency", signum("latency").cast("bigint") * log_bucket
    )
    cumulative_counts = with_running_aggregate(
        latencies, ordering, F.sum, so_far="count"
    )
    distribution = with_group_aggregate(
        cumulative_counts, ordering, F.sum, source=latencies, timed="count"
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = 100 * col("so_far") >= percentile * col("timed")
        return F.min(when(reaches_rank, col("latency"))).alias(
            f"p{percentile}_latency_us"
        )

    latency_stats = distribution.groupBy(*_SIZE_CLASS_KEY, "timed").agg(
        *map(compute_percentile, percentiles)
    )
    return null_safe_join(volumes, latency_stats, _SIZE_CLASS_KEY, "left").fillna(
        0, "timed"
    )


def compare_keying(messages: DataFrame) -> DataFrame:
    """Compare partition skew and event ordering for each topic's keyed and unkeyed messages.

    Each reading is paired with the same device's previous reading. A pair is split if it spans two
    partitions; otherwise it is ordered or inverted, depending on its offsets.
    """
    flagged = messages.withColumn("keyed", isnotnull("msg_key"))
    partition_counts = flagged.groupBy(*_KEY_USAGE_COLUMNS, "msg_partition").count()
    skew_stats = partition_counts.groupBy(_KEY_USAGE_COLUMNS).agg(
        F.sum("count").alias("messages"),
        count("*").alias("partitions"),
        (F.max("count") / F.sum("count")).alias("hottest_share"),
    )

    events = device_events(
        flatten_readings(flagged, [*_KEY_USAGE_COLUMNS, "msg_partition", "msg_offset"])
    )
    sort_key = struct("event_ts", "msg_partition", "msg_offset").alias("place")
    ordering = Ordering(
        [*_KEY_USAGE_COLUMNS, "device_id"],
        "place",
        periods_since_epoch("place.event_ts", HOUR),
    )
    pairs = with_lag(
        checkpointed(events.select(*ordering.keys, sort_key)), ordering, before="place"
    )
    is_same_partition = col("place.msg_partition") == col("before.msg_partition")
    is_ordered = col("place.msg_offset") >= col("before.msg_offset")
    ordering_stats = pairs.groupBy(_KEY_USAGE_COLUMNS).agg(
        count_if(isnull("before")).alias("devices"),
        count_if(~is_same_partition).alias("split_pairs"),
        count_if(is_same_partition & is_ordered).alias("ordered_pairs"),
        count_if(is_same_partition & ~is_ordered).alias("inverted_pairs"),
    )
    return null_safe_join(
        skew_stats, ordering_stats, _KEY_USAGE_COLUMNS, "left"
    ).fillna(0)


def _ceil_power_of_two(size: Column) -> Column:
    """Round `size` up to a power of two, returning 0 for 0."""
    power = call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(size - 1)))
    return when(size <= 1, size).otherwise(power)
