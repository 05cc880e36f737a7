"""Per-minute dashboard panels for the brokers and landing jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    max_by,
    regexp_extract,
    when,
)

from sensorweir.functions.clock import MINUTE, minute_start
from sensorweir.functions.columns import anchor_pattern
from sensorweir.functions.numbers import is_finite
from sensorweir.operators.ordered import with_neighbour_within
from sensorweir.operators.series import (
    max_per_timestamp,
    select_metrics,
    series_points,
    with_target_labels,
)

# Broker MBean patterns for each panel. The capture group is the panel's legend.
_MEAN_PANEL_PATTERNS = {
    "bytes_in": r"mq\.server<type=TopicTraffic, name=BytesInPerSec, topic=([^,]+)><>Value",
    "request_ms": r"mq\.request<type=Timing, name=TotalMs, request=([^,]+)><>Value",
    "throttle_ms": r"mq\.server<type=Quota, name=ThrottleMs, client-id=([^,]+)><>Value",
}
_LOG_SIZE_PATTERN = (
    r"mq\.log<type=Segment, name=Size, topic=([^,]+), partition=[0-9]+><>Value"
)

# Spark's built-in metrics. The first capture group is the application.
_STREAMING_METRIC_PATTERN = anchor_pattern(
    r"(?s)metrics_(.+)_driver_streaming_(inputRate|latency)_Value"
)
WORKER_HEAP_METRIC = "worker_heap_used_bytes"


def broker_panels(beans: DataFrame) -> DataFrame:
    """Compute panel values per broker, legend and minute.

    Bytes in, request time and throttle time are averaged. `log_bytes` sums the latest sizes of a
    topic's partitions. `log_growth` is their change per second, computed from consecutive samples
    that are at most a minute apart.
    """
    group_keys = ["target_id", "legend", "minute_start"]
    bean = col("bean")

    def select_points(*patterns: str) -> DataFrame:
        is_match = (col("agent") == "broker") & bean.rlike(
            anchor_pattern("|".join(patterns))
        )
        samples = beans.filter(is_match & is_finite("value")).drop("agent")
        legend = concat(
            *[regexp_extract(bean, anchor_pattern(pattern), 1) for pattern in patterns]
        )
        return max_per_timestamp(samples).select(
            "*", legend.alias("legend"), minute_start()
        )

    panel = coalesce(
        *[
            when(bean.rlike(anchor_pattern(p)), name)
            for name, p in _MEAN_PANEL_PATTERNS.items()
        ]
    )
    by_panel = select_points(*_MEAN_PANEL_PATTERNS.values()).groupBy(
        panel.alias("panel"), *group_keys
    )

    log_sizes = with_neighbour_within(
        select_points(_LOG_SIZE_PATTERN),
        ["target_id", "bean"],
        "ts",
        -MINUTE,
        previous="value",
    )
    partition_stats = log_sizes.groupBy(*group_keys, "bean").agg(
        max_by("value", "ts").alias("latest"),
        F.sum(col("value") - col("previous")).alias("change"),
    )
    topic_stats = partition_stats.groupBy(group_keys).agg(
        F.sum("latest").alias("log_bytes"),
        (F.sum("change") / MINUTE.total_seconds()).alias("log_growth"),
    )
    return by_panel.agg(avg("value").alias("value")).unionByName(
        topic_stats.unpivot(group_keys, None, "panel", "value").filter(
            isnotnull("value")
        )
    )


def landing_job_panels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute input rate, batch latency and site-wide worker heap per application and minute."""

    def extract_group(group: int) -> Column:
        return regexp_extract("metric", _STREAMING_METRIC_PATTERN, group)

    streaming_samples = samples.filter(
        col("metric").startswith("metrics_") & (extract_group(1) != "")
    )
    rate, latency = (
        when(extract_group(2) == k, col("value")) for k in ("inputRate", "latency")
    )
    job_stats = (
        series_points(streaming_samples)
        .groupBy("target_id", extract_group(1).alias("application"), minute_start())
        .agg(
            avg(rate).alias("input_rate"),
            avg(latency).alias("mean_latency_ms"),
            F.max(latency).alias("max_latency_ms"),
        )
    )
    heap_samples = select_metrics(samples, WORKER_HEAP_METRIC).filter(
        is_finite("value")
    )
    heap_peaks = heap_samples.groupBy("target_id", minute_start()).agg(
        F.max("value").alias("peak")
    )
    site_stats = (
        with_target_labels(heap_peaks, targets, "site")
        .groupBy("site", "minute_start")
        .agg(count("*").alias("workers"), F.sum("peak").alias("heap_bytes"))
    )
    joined = with_target_labels(job_stats, targets, "site").join(
        site_stats, site_stats.columns[:2], "left"
    )
    columns = [
        *job_stats.columns[:3],
        "site",
        *job_stats.columns[3:],
        "workers",
        "heap_bytes",
    ]
    return joined.select(columns).fillna(0, "workers")
