"""Compute producer throughput, error and pacing metrics from send attempts.

Every attempt counts as a message, including failures and duplicates. Null flags are treated as
false and null delays as 0. The delay is the pause the producer chose after a send, not a latency.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    when,
)

from sensorweir.deployment import (
    AVERAGE_DELAY_METRIC,
    DROPPED_MESSAGES_METRIC,
    ERROR_RATE_METRIC,
    MESSAGE_RATE_METRIC,
)
from sensorweir.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    seconds_between,
)
from sensorweir.functions.numbers import decimal_ratio
from sensorweir.operators.chained_windows import aggregate_chained_windows
from sensorweir.operators.joins import null_safe_join, lookup_join
from sensorweir.operators.ordered import (
    Ordering,
    top_n_per_key,
    with_lead,
    with_group_aggregate,
    with_running_aggregate,
)
from sensorweir.session import checkpointed, task_slots

# Client IDs are reused across runs. A single-threaded run has one client, with a null ID.
CLIENT_KEYS = ["run_id", "client_id"]
MESSAGE_KEYS = [*CLIENT_KEYS, "seq"]

REPORT_INTERVAL = timedelta(seconds=10)
DELIVERY_TIMEOUT = timedelta(seconds=60)

_COPIES_PER_BLOCK = 10_000
_CHUNKS_PER_DOUBLING = 4


def window_stats(
    sends: DataFrame, by: Sequence[str], length: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Compute counts, per-second rates and mean delay per tumbling window (batch or streaming)."""
    return window_rates(window_totals(sends, by, length=length), length)


def window_totals(
    sends: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    length: timedelta = REPORT_INTERVAL,
) -> DataFrame:
    """Compute the totals used by `window_stats`, plus any `extra_aggs`.

    The totals are additive across any partitioning of the sends.
    """
    window = F.window("ts", f"{to_micros(length)} microseconds")
    sums = [F.sum(value).alias(name) for name, value in _attempt_counters().items()]
    totals = sends.groupBy(*by, window).agg(*sums, *extra_aggs)
    with_window_start = totals.withColumn("window", col("window.start"))
    return with_window_start.withColumnRenamed("window", "window_start")


def window_rates(totals: DataFrame, length: timedelta = REPORT_INTERVAL) -> DataFrame:
    rates = {
        "rate": col("msg_count") / length.total_seconds(),
        "error_rate": col("error_count") / length.total_seconds(),
        "avg_delay": _mean_delay(),
    }
    return totals.withColumns(rates).drop("total_delay_us")


def periodic_statistics(
    sends: DataFrame, interval: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Compute the statistics a run logs at its first send after each interval, as decimals."""
    run_keys = ["run_id", "topic"]
    run_start = F.min("opened_at").over(Window.partitionBy(*run_keys))
    us_per_sec = to_micros(SECOND)
    scaled_count = col("msg_count") * us_per_sec
    return aggregate_chained_windows(
        sends, run_keys, interval, _attempt_counters()
    ).select(
        *run_keys,
        decimal_ratio(micros_between(run_start, "closed_at"), us_per_sec, 2).alias(
            "elapsed_seconds"
        ),
        decimal_ratio(scaled_count, micros_between("opened_at", "closed_at"), 2).alias(
            "rate"
        ),
        "msg_count",
        "error_count",
        "dropped_count",
        decimal_ratio("total_delay_us", scaled_count, 4).alias("avg_delay"),
    )


def client_gauges(
    sends: DataFrame,
    by: Sequence[str] = ("run_id", "topic", "client_id"),
    interval: timedelta = REPORT_INTERVAL,
) -> DataFrame:
    """Compute the four gauges that each client sets at its first send after each interval."""
    windows = aggregate_chained_windows(sends, by, interval, _attempt_counters())
    gauges = windows.select(*by, col("closed_at").alias("ts"), *_gauge_columns())
    return gauges.unpivot([*by, "ts"], None, "metric", "value").select(
        *by, "metric", "ts", "value"
    )


def stopped_gauges(
    sends: DataFrame,
    by: Sequence[str] = ("run_id", "topic", "client_id"),
    interval: timedelta = REPORT_INTERVAL,
) -> DataFrame:
    """Return each client's gauge values as last reported and after its final send.

    After the final send, every gauge except dropped messages resets to 0.
    """
    windows = aggregate_chained_windows(sends, by, interval, _attempt_counters())
    last_windows = top_n_per_key(windows, by, [desc("closed_at")], 1, "recency")
    stop_times = sends.groupBy(*by).agg(F.max("ts").alias("stopped_at"))
    gauges = null_safe_join(stop_times, last_windows, by, "left").select(
        *by, "stopped_at", *_gauge_columns()
    )
    final_value = when(
        col("metric") == DROPPED_MESSAGES_METRIC, col("last_value")
    ).otherwise(0.0)
    return gauges.unpivot([*by, "stopped_at"], None, "metric", "last_value").select(
        *by, "metric", "stopped_at", "last_value", final_value.alias("value")
    )


def deduplicate_attempts(sends: DataFrame) -> DataFrame:
    """Keep the earliest attempt of each message, with the attempt count in `copies`.

    Timestamp ties are broken by the remaining columns, nulls last, so the result does not depend
    on row order.
    """
    tie_breakers = []
    for name in ("is_error", "is_dropped", "delay_us", "topic", "impl"):
        tie_breakers += [col(name).isNull().alias(f"no_{name}"), name]
    earliest = sends.groupBy(*MESSAGE_KEYS).agg(
        F.min(struct("ts", *tie_breakers)).alias("first"), count("*").alias("copies")
    )
    columns = ("topic", "impl", "ts", "is_error", "is_dropped", "delay_us")
    return earliest.select(
        *MESSAGE_KEYS, *[f"first.{name}" for name in columns], "copies"
    )


def failure_outcomes(
    sends: DataFrame, timeout: timedelta = DELIVERY_TIMEOUT
) -> DataFrame:
    """Find each failed message's first success, if any, within `timeout` of its first failure."""
    failures = checkpointed(
        sends.filter("is_error")
        .groupBy(*MESSAGE_KEYS)
        .agg(F.min("ts").alias("failed_at"))
    )
    successes = sends.filter(~col("is_error")).select(*MESSAGE_KEYS, "ts")
    within_timeout = micros_between("failed_at", "ts").between(1, to_micros(timeout))
    # Use an inner join rather than an outer join so that a small failures table can be broadcast.
    recoveries = lookup_join(successes, failures, MESSAGE_KEYS).filter(within_timeout)
    return (
        failures.unionByName(recoveries, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEYS, "failed_at")
        .agg(F.min("ts").alias("recovered_at"), F.min("ts").isNull().alias("lost"))
    )


def arrival_gaps(sends: DataFrame) -> DataFrame:
    """For each attempt, compute the time to the client's next attempt and since the run started.

    Duplicate attempts are counted rather than sorted: the last one gets the actual gap and the
    rest get a gap of 0.
    """
    attempt_counts = sends.groupBy(*MESSAGE_KEYS, "ts").agg(count("*").alias("copies"))
    send_order = Ordering.by_time(CLIENT_KEYS, "ts", MINUTE, ties=["seq"])
    with_timestamps = with_group_aggregate(
        with_lead(attempt_counts, send_order, next_ts="ts"),
        Ordering.by_time(["run_id"], "ts", MINUTE),
        F.min,
        source=sends,
        run_start="ts",
    )
    gaps = with_timestamps.select(
        *MESSAGE_KEYS,
        "ts",
        micros_between("ts", "next_ts").alias("gap_us"),
        micros_between("run_start", "ts").alias("elapsed_us"),
        "copies",
    )
    return _expand_duplicates(gaps)


def distinct_send_gaps(sends: DataFrame) -> DataFrame:
    """Compute `gap_us` from each of a client's distinct send timestamps (`ts`) to the next."""
    send_times = sends.select(*CLIENT_KEYS, "ts").distinct()
    with_next_ts = with_lead(
        send_times, Ordering.by_time(CLIENT_KEYS, "ts", MINUTE), next_ts="ts"
    )
    gaps = with_next_ts.select(
        *CLIENT_KEYS, "ts", micros_between("ts", "next_ts").alias("gap_us")
    )
    return gaps.filter(col("gap_us").isNotNull())


def arrival_fit(sends: DataFrame, min_gaps: int = 30) -> DataFrame:
    """Measure how well each client's inter-arrival times fit an exponential distribution.

    `variation` is the coefficient of variation (1 for a Poisson process), and `distance` is the
    Kolmogorov-Smirnov statistic. Equal gaps are counted first, and the distinct values are ranked
    in chunks of similar size.
    """
    gap = col("gap_us")
    frequency = col("times")
    total_gaps = col("gaps")
    mean = col("mean_us")
    histogram = checkpointed(
        distinct_send_gaps(sends)
        .groupBy(*CLIENT_KEYS, gap)
        .agg(count("*").alias("times"))
    )
    gap_order = Ordering(CLIENT_KEYS, "gap_us", floor(log2(gap) * _CHUNKS_PER_DOUBLING))
    cumulative = with_running_aggregate(
        histogram, gap_order, F.sum, up_to_here=frequency
    )
    with_totals = with_group_aggregate(
        cumulative,
        gap_order,
        F.sum,
        source=histogram,
        gaps=frequency,
        total_us=gap * frequency,
    ).withColumn("mean_us", col("total_us") / total_gaps)
    expected_cdf = -expm1(-gap / mean)
    deviation = greatest(
        col("up_to_here") / total_gaps - expected_cdf,
        expected_cdf - (col("up_to_here") - frequency) / total_gaps,
    )
    by_client = with_totals.filter(total_gaps >= min_gaps).groupBy(
        *CLIENT_KEYS, "gaps", "mean_us"
    )
    return by_client.agg(
        (to_micros(SECOND) / mean).alias("fitted_rate"),
        (sqrt(F.sum(frequency * (gap - mean) ** 2) / total_gaps) / mean).alias(
            "variation"
        ),
        F.max(deviation).alias("distance"),
    ).drop("mean_us")


def _attempt_counters() -> dict[str, Column]:
    """Return the per-attempt expressions that are summed into window totals."""
    return {
        "msg_count": lit(1),
        "error_count": when(col("is_error"), 1).otherwise(0),
        "dropped_count": when(col("is_dropped"), 1).otherwise(0),
        "total_delay_us": coalesce("delay_us", lit(0)),
    }


def _gauge_columns() -> list[Column]:
    """Return expressions for the gauges a client reports when it closes a window."""
    seconds = seconds_between("opened_at", "closed_at")
    return [
        (col("msg_count") / seconds).alias(MESSAGE_RATE_METRIC),
        (col("error_count") / seconds).alias(ERROR_RATE_METRIC),
        col("dropped_count").cast("double").alias(DROPPED_MESSAGES_METRIC),
        _mean_delay().alias(AVERAGE_DELAY_METRIC),
    ]


def _mean_delay() -> Column:
    return col("total_delay_us") / to_micros(SECOND) / col("msg_count")


def _expand_duplicates(gaps: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows, setting the gap to 0 on all but one.

    Copies beyond the first block are generated in extra blocks that are distributed across tasks.
    """
    block_size = lit(_COPIES_PER_BLOCK)
    last_index = col("copies") - 1
    # Set the partition count explicitly, or these few rows would be coalesced into one task.
    num_partitions = task_slots(gaps.sparkSession)
    extra_blocks = (
        gaps.filter(last_index >= block_size)
        .withColumns(
            {
                "gap_us": lit(0),
                "first": explode(sequence(block_size, last_index, block_size)),
            }
        )
        .repartition(num_partitions, *MESSAGE_KEYS, "first")
    )
    copy_indices = sequence("first", least(col("first") + block_size - 1, last_index))
    return (
        gaps.withColumn("first", lit(0))
        .unionByName(extra_blocks)
        .withColumn("copy", explode(copy_indices))
        .withColumn("gap_us", when(col("copy") == 0, col("gap_us")).otherwise(0))
        .drop("copies", "first", "copy")
    )
