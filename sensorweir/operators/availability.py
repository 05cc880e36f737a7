"""Service availability, scrape gap detection and threshold alerts on gauges."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from sensorweir.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    minute_start,
    periods_since_epoch,
    shift_time,
)
from sensorweir.functions.numbers import floor_div, is_finite
from sensorweir.operators.counters import has_metric_suffix
from sensorweir.operators.ordered import Ordering, runs, with_lead
from sensorweir.operators.series import LOOKBACK, series_key_columns, with_target_labels

DEFAULT_SCRAPE_SECONDS = 5

_CHUNK_SPAN = 2 * MINUTE


@dataclass(frozen=True)
class AlertRule:
    """Fire when a series stays above `threshold` for `hold`, with no gap exceeding `max_pause`."""

    threshold: float
    hold: timedelta
    max_pause: timedelta = LOOKBACK


def target_status(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum status and number of down targets per status metric, job and minute."""
    per_target = (
        samples.filter(has_metric_suffix("up") & is_finite("value"))
        .groupBy("target_id", "metric", minute_start())
        .agg(
            F.min("value").alias("status"), bool_or(col("value") == 0).alias("was_down")
        )
    )
    by_job = with_target_labels(per_target, targets, "job").groupBy(
        "metric", "job", "minute_start"
    )
    return by_job.agg(
        F.min("status").alias("status"),
        count("*").alias("targets"),
        count_if("was_down").alias("targets_down"),
    )


def find_outages(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each run of consecutive failed scrapes per target, with its recovery time."""
    scrapes = (
        samples.filter((col("metric") == "up") & is_finite("value"))
        .groupBy("target_id", "ts")
        .agg(bool_or(col("value") == 0).alias("down"), lit(1).alias("scrapes"))
    )
    ordering = Ordering.by_time(["target_id"], "ts", _CHUNK_SPAN)
    outages = runs(scrapes, ordering, "down", {"scrapes": F.sum}).filter("down")
    return with_target_labels(outages, targets, "job").select(
        "target_id",
        col("first_ts").alias("down_from"),
        col("last_ts").alias("last_down"),
        col("next_ts").alias("recovered_at"),
        "scrapes",
        "job",
    )


def scrape_gaps(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 scrape intervals between consecutive scrapes of a known target."""
    interval_seconds = when(col("interval_s") > 0, col("interval_s")).otherwise(
        DEFAULT_SCRAPE_SECONDS
    )
    schedules = targets.select(
        "target_id",
        "job",
        (interval_seconds.cast("bigint") * to_micros(SECOND)).alias("interval_us"),
    )
    scrapes = samples.select("target_id", col("ts").alias("gap_start")).distinct()
    ordering = Ordering.by_time(["target_id"], "gap_start", _CHUNK_SPAN)
    gap_us = micros_between("gap_start", "gap_end")
    interval_us = col("interval_us")
    # Intervals are at least one second, so prefilter to bound the join input even for hot targets.
    candidates = with_lead(scrapes, ordering, gap_end="gap_start").filter(
        gap_us > to_micros(SECOND)
    )
    gaps = candidates.join(schedules, "target_id").filter(2 * gap_us > 3 * interval_us)
    elapsed_intervals = floor_div(2 * gap_us + interval_us, 2 * interval_us)
    return gaps.select(
        "target_id",
        "gap_start",
        "gap_end",
        "job",
        (elapsed_intervals - 1).alias("missed"),
    )


def find_threshold_alerts(points: DataFrame, rule: AlertRule) -> DataFrame:
    """Return each threshold breach that fired an alert, with the time of the triggering sample."""
    keys = series_key_columns(points)
    threshold_runs = runs(
        points.withColumn("high", col("value") > rule.threshold),
        Ordering.by_time(keys, "ts", _CHUNK_SPAN),
        "high",
        {"value": F.max},
        max_gap=rule.max_pause,
    )
    hold_end = shift_time("started_at", rule.hold)
    breaches = threshold_runs.filter("high").select(
        *keys,
        col("first_ts").alias("started_at"),
        "last_ts",
        col("value").alias("peak")
    )
    # The triggering sample is less than `max_pause` after `hold_end`, so join on just two periods.
    first_period = periods_since_epoch(hold_end, rule.max_pause)
    firing_alerts = breaches.filter(col("last_ts") >= hold_end).withColumn(
        "period", explode(array(first_period, first_period + 1))
    )
    sample_times = points.select(
        *keys, "ts", periods_since_epoch("ts", rule.max_pause).alias("period")
    )
    return (
        firing_alerts.join(sample_times, [*keys, "period"])
        .filter(col("ts") >= hold_end)
        .groupBy(*breaches.columns)
        .agg(F.min("ts").alias("fired_at"))
        .select(*keys, "started_at", "fired_at", "last_ts", "peak")
    )
