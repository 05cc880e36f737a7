"""Topic traffic metrics: message volume, active devices, ingestion latency and load forecasts."""

import math
import sys
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    timestamp_micros,
    xxhash64,
)

from sensorweir.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    hour_start,
    to_micros,
    micros_between,
    periods_since_epoch,
)
from sensorweir.functions.columns import evaluate_once
from sensorweir.functions.payload import parse_payload
from sensorweir.operators.readings import with_event_ts

# Pickle this module by value because the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 2^14 HyperLogLog registers give a standard error under 1% at 8 KiB per sketch.
_HLL_BITS = 14
# The frequent-items error is at most about 3.5 / _TRACKED_DEVICES of a topic's message count.
_TRACKED_DEVICES = 10_000
_RANK_ACCURACY = 1_000

_SLIDING_LENGTH = 15 * MINUTE
_HOURS_PER_DAY = 24
_CYCLE_HOURS = (24, 12)


def sliding_totals(
    message_sizes: DataFrame,
    duration: timedelta = _SLIDING_LENGTH,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count messages and sum `size` per topic and sliding window, for batch or streaming input."""
    window = F.window(
        "ingest_ts",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    totals = message_sizes.groupBy("topic", window).agg(
        count("*").alias("messages"), F.sum("size").alias("payload_bytes")
    )
    window_start = col("window.start").alias("window_start")
    return totals.select("topic", window_start, "messages", "payload_bytes")


def sliding_rates(
    totals: DataFrame, duration: timedelta = _SLIDING_LENGTH
) -> DataFrame:
    """Add per-second message and byte rates to the output of `sliding_totals`."""
    seconds = duration.total_seconds()
    return totals.withColumns(
        {
            "message_rate": col("messages") / seconds,
            "byte_rate": col("payload_bytes") / seconds,
        }
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Return each message's topic, ingestion hour and delay from event time to ingestion.

    `delay_us` is null if the message has no event time.
    """
    readings = with_event_ts(_with_text_field(messages, "timestamp"))
    return readings.select(
        "topic",
        hour_start("ingest_ts"),
        micros_between("event_ts", "ingest_ts").alias("delay_us"),
    )


def lateness_report(
    messages: DataFrame,
    on_time_limit: timedelta = 10 * SECOND,
    late_limit: timedelta = HOUR,
) -> DataFrame:
    """Count messages in each lateness bucket and report the maximum delay per topic and hour."""
    delay = col("delay_us")
    hourly_groups = arrival_delays(messages).groupBy("topic", "hour_start")
    return hourly_groups.agg(
        count_if(delay.isNull()).alias("no_time"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, to_micros(on_time_limit))).alias("prompt"),
        count_if(
            delay.between(to_micros(on_time_limit) + 1, to_micros(late_limit))
        ).alias("late"),
        count_if(delay > to_micros(late_limit)).alias("very_late"),
        F.max(delay).alias("max_delay_us"),
    )


def latency_percentiles(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per topic and hour with a mergeable sketch (0.1% rank error)."""
    delays = arrival_delays(messages).filter(col("delay_us").isNotNull())
    estimates = percentile_approx(
        "delay_us", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return delays.groupBy("topic", "hour_start").agg(
        count("*").alias("messages"),
        *[estimates[index].alias(f"p{p}_us") for index, p in enumerate(percentiles)],
    )


def active_devices(messages: DataFrame) -> DataFrame:
    """Estimate distinct devices per topic and UTC hour, and per day by merging hourly sketches."""
    # Hash the IDs first: the HLL sketch ignores empty strings, which are valid device IDs.
    hourly_sketches = (
        _messages_with_device_id(messages)
        .groupBy("topic", hour_start("ingest_ts"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("device_id"), _HLL_BITS).alias("sketch"),
        )
    )
    periods = create_map(
        lit("hour"), col("hour_start"), lit("day"), floor_time("hour_start", DAY)
    )
    return (
        hourly_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("topic", "grain", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
    )


def heavy_hitter_devices(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the devices that send at least `min_share` of a topic's messages.

    Uses a frequent-items sketch whose size is independent of device cardinality. The threshold is
    10% below `min_share`. That margin exceeds the sketch's error, so no heavy hitter is missed.
    """
    threshold = 0.9 * min_share
    max_tracked = max(_TRACKED_DEVICES, math.ceil(50 / min_share))
    top_devices = call_function(
        "approx_top_k",
        col("device_id"),
        lit(math.ceil(1.2 / threshold)),
        lit(max_tracked),
    )
    topic_stats = (
        _messages_with_device_id(messages)
        .groupBy("topic")
        .agg(top_devices.alias("top"), count("*").alias("topic_messages"))
    )
    device_counts = topic_stats.select(
        "topic", inline("top").alias("device_id", "messages"), "topic_messages"
    )
    return device_counts.filter(col("messages") >= threshold * col("topic_messages"))


def load_forecast(
    messages: DataFrame, hours_ahead: int = 24, min_hours: int = 12
) -> DataFrame:
    """Forecast hourly message counts per topic with a least-squares fit of daily seasonality.

    The cycle repeats every day, so counts are first averaged by hour of day. This leaves at most
    24 rows per topic to fit. Topics with fewer than `min_hours` such rows get no forecast.
    """
    hourly = messages.groupBy(
        "topic", periods_since_epoch("ingest_ts", HOUR).alias("hour")
    ).count()
    daily_profiles = hourly.groupBy(
        "topic", pmod("hour", lit(_HOURS_PER_DAY)).alias("hour_of_day")
    ).agg(
        avg("count").alias("mean"),
        count("*").alias("days"),
        F.max("hour").alias("latest"),
    )
    forecasts = daily_profiles.groupBy("topic").applyInArrow(
        lambda profile: _forecast_daily_cycle(
            profile, hours_ahead if len(profile) >= min_hours else 0
        ),
        "topic string, hour bigint, expected_messages double",
    )
    start_ts = timestamp_micros(col("hour") * to_micros(HOUR))
    return forecasts.select("topic", start_ts.alias("hour_start"), "expected_messages")


def _with_text_field(messages: DataFrame, field: str) -> DataFrame:
    """Add `field` as a string column, parsing only that field of the payload."""
    return messages.withColumn(
        field, evaluate_once(parse_payload("msg_value", f"{field} string")[field])
    )


def _messages_with_device_id(messages: DataFrame) -> DataFrame:
    return _with_text_field(messages, "device_id").filter(col("device_id").isNotNull())


def _fourier_terms(hours: np.ndarray) -> np.ndarray:
    angles = [2 * np.pi * (hours % period) / period for period in _CYCLE_HOURS]
    return np.column_stack([np.ones(len(hours)), *np.sin(angles), *np.cos(angles)])


def _forecast_daily_cycle(profile: pa.Table, hours_ahead: int) -> pa.Table:
    weights = np.sqrt(profile["days"].to_numpy())
    terms = _fourier_terms(profile["hour_of_day"].to_numpy())
    coeffs = np.linalg.lstsq(
        terms * weights[:, None], profile["mean"].to_numpy() * weights
    )[0]
    forecast_hours = profile["latest"].to_numpy().max() + 1 + np.arange(hours_ahead)
    return pa.table(
        {
            "topic": pa.repeat(profile["topic"][0], hours_ahead),
            "hour": forecast_hours,
            "expected_messages": np.maximum(_fourier_terms(forecast_hours) @ coeffs, 0),
        }
    )
