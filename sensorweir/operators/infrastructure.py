"""Broker, consumer group and container metrics computed from exporter samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    regexp_extract,
    try_divide,
    when,
)

from sensorweir.deployment import MESSAGE_RATE_METRIC
from sensorweir.functions.clock import minute_start, seconds_between
from sensorweir.functions.columns import anchor_pattern
from sensorweir.functions.labels import label
from sensorweir.functions.numbers import is_finite
from sensorweir.operators.counters import SECONDS_PER_MINUTE, compute_increases
from sensorweir.operators.series import (
    SERIES_KEYS,
    finite_samples,
    max_per_timestamp,
    select_metrics,
    series_points,
    with_target_labels,
)

# Metric names from the offset and container exporters.
END_OFFSET_METRIC = "topic_end_offset"
GROUP_OFFSET_METRIC = "group_next_offset"
CPU_SECONDS_METRIC = "container_cpu_usage_seconds_total"
RECEIVED_BYTES_METRIC = "container_network_receive_bytes_total"
MEMORY_BYTES_METRIC = "container_memory_usage_bytes"

_GC_MBEAN_PATTERN = anchor_pattern(
    r"(?s)vm\.runtime<type=Collector, name=(.+)><>Collection(Count|Time)"
)


def broker_vs_producer_rate(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare producer-reported send rates with broker offset growth per site, topic and minute."""
    points = series_points(
        select_metrics(samples, MESSAGE_RATE_METRIC, END_OFFSET_METRIC), ["topic"]
    )
    offset_delta = greatest(max_by("value", "ts") - min_by("value", "ts"), lit(0.0))
    offset_rate = try_divide(offset_delta, seconds_between(F.min("ts"), F.max("ts")))
    per_series = points.groupBy(*SERIES_KEYS, "topic", minute_start()).agg(
        _when_metric(MESSAGE_RATE_METRIC, avg("value")).alias("producer_rate"),
        _when_metric(END_OFFSET_METRIC, offset_rate).alias("broker_rate"),
    )
    valid_rates = per_series.dropna(how="all", subset=["producer_rate", "broker_rate"])
    grouped = with_target_labels(valid_rates, targets, "site").groupBy(
        "site", "topic", "minute_start"
    )
    return grouped.agg(
        F.sum("producer_rate").alias("producer_rate"),
        F.sum("broker_rate").alias("broker_rate"),
        try_divide(F.sum("broker_rate"), F.sum("producer_rate")).alias("ratio"),
    )


def consumer_group_lag(samples: DataFrame) -> DataFrame:
    """Compute consumer group lag per topic, using end and group offsets from the same scrape."""

    def get_offsets(metric: str, labels: list[str], output_col: str) -> DataFrame:
        labelled = finite_samples(select_metrics(samples, metric), labels).dropna(
            subset=labels
        )
        return labelled.groupBy("target_id", "ts", *labels).agg(
            F.max("value").alias(output_col)
        )

    end_offsets = get_offsets(END_OFFSET_METRIC, ["topic", "partition"], "end")
    group_offsets = get_offsets(
        GROUP_OFFSET_METRIC, ["topic", "partition", "group"], "position"
    )
    lag = greatest(col("end") - col("position"), lit(0.0))
    return (
        group_offsets.join(end_offsets, ["target_id", "ts", "topic", "partition"])
        .groupBy("target_id", col("group").alias("consumer_group"), "topic", "ts")
        .agg(
            count("*").alias("partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def container_usage(samples: DataFrame) -> DataFrame:
    """Compute CPU cores used, received bytes/s and peak memory per named container and minute."""
    named_samples = samples.filter(label("name").isNotNull())
    increases = compute_increases(
        series_points(
            select_metrics(named_samples, CPU_SECONDS_METRIC, RECEIVED_BYTES_METRIC),
            ["name"],
        )
    )
    memory_samples = finite_samples(
        select_metrics(named_samples, MEMORY_BYTES_METRIC), ["name"]
    ).select("target_id", "name", minute_start(), col("value").alias("memory"))

    def compute_rate(metric: str) -> Column:
        return F.sum(_when_metric(metric, col("increase"))) / SECONDS_PER_MINUTE

    return (
        increases.unionByName(memory_samples, allowMissingColumns=True)
        .groupBy("target_id", col("name").alias("container"), "minute_start")
        .agg(
            compute_rate(CPU_SECONDS_METRIC).alias("cpu_cores"),
            compute_rate(RECEIVED_BYTES_METRIC).alias("receive_rate"),
            F.max("memory").alias("peak_memory"),
        )
    )


def gc_overhead(bean_samples: DataFrame) -> DataFrame:
    """Compute garbage collection counts and the fraction of time in GC per collector and minute."""
    gc_counters = bean_samples.filter(
        col("bean").rlike(_GC_MBEAN_PATTERN) & is_finite("value")
    )
    per_bean = (
        compute_increases(
            max_per_timestamp(gc_counters.select("target_id", "bean", "ts", "value"))
        )
        .groupBy("target_id", "bean", "minute_start")
        .agg(F.sum("increase").alias("increase"))
    )

    def sum_increases(suffix: str) -> Column:
        return F.sum(when(col("bean").endswith(suffix), col("increase")).otherwise(0.0))

    collector = regexp_extract("bean", _GC_MBEAN_PATTERN, 1).alias("collector")
    return per_bean.groupBy("target_id", collector, "minute_start").agg(
        sum_increases("Count").alias("collections"),
        sum_increases("Time").alias("gc_ms"),
        (sum_increases("Time") / (SECONDS_PER_MINUTE * 1000)).alias("overhead"),
        try_divide(sum_increases("Time"), sum_increases("Count")).alias(
            "mean_pause_ms"
        ),
    )


def _when_metric(metric: str, value: Column) -> Column:
    return when(col("metric") == metric, value)
