"""Track producers' configured rate and thread count, and compare them with measured values.

Operators edit a running producer's two control files by hand. A non-numeric value leaves the
setting unchanged, and a negative value is clamped to 0.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from sensorweir.deployment import SINGLE_THREADED_IMPL, TARGET_RATE_METRIC
from sensorweir.functions.clock import HOUR, MINUTE, SECOND, floor_time, to_micros
from sensorweir.functions.numbers import parse_decimal, parse_integer
from sensorweir.operators.joins import null_safe_join
from sensorweir.operators.ordered import Ordering, forward_fill, with_lead
from sensorweir.operators.sends import REPORT_INTERVAL, distinct_send_gaps
from sensorweir.session import checkpointed

# Settings used until the first valid change. The rate is in messages per second per thread.
DEFAULTS = {"rate": 5.0, "threads": 2}


def effective_settings(changes: DataFrame) -> DataFrame:
    """Return the `rate` and `threads` in effect from each change until the run's next change."""
    change_order = Ordering.by_time(["run_id"], "valid_from", HOUR, ties=["change_id"])
    periods = with_lead(_parse_changes(changes), change_order, valid_to="valid_from")
    return _with_defaults(forward_fill(periods, change_order, list(DEFAULTS))).select(
        "change_id", "run_id", "valid_from", "valid_to", *DEFAULTS
    )


def with_settings(df: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join: add the `rate` and `threads` in effect for each row's run at its `ts`."""
    parsed_changes = _parse_changes(changes).withColumnRenamed("valid_from", "ts")
    timeline = df.withColumn("_asks", lit(True)).unionByName(
        parsed_changes.withColumn("_asks", lit(False)), allowMissingColumns=True
    )
    changes_first = Ordering.by_time(
        ["run_id"], "ts", MINUTE, ties=["_asks", "change_id"]
    )
    filled = forward_fill(timeline, changes_first, list(DEFAULTS)).filter("_asks")
    return _with_defaults(filled).select(*df.columns, *DEFAULTS)


def rate_vs_target(
    sends: DataFrame, changes: DataFrame, length: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Compare each run's measured rate per window with the target at the window's first send."""
    windows = sends.groupBy(
        "run_id", "impl", floor_time("ts", length).alias("window_start")
    ).agg(
        F.min("ts").alias("ts"),
        (count("*") / length.total_seconds()).alias("measured_rate"),
    )
    threads = when(col("impl") == SINGLE_THREADED_IMPL, 1).otherwise(col("threads"))
    target_rate = col("rate") * threads
    return with_settings(checkpointed(windows), changes).select(
        "run_id",
        "impl",
        "window_start",
        "measured_rate",
        target_rate.alias("target_rate"),
        try_divide("measured_rate", target_rate).alias("ratio"),
    )


def ramp_saturation(
    sends: DataFrame,
    changes: DataFrame,
    min_gaps: int = 50,
    min_rate_ratio: float = 0.8,
) -> DataFrame:
    """Compute the achieved per-thread rate for each run and target rate, and flag saturation."""
    gaps = with_settings(distinct_send_gaps(sends).drop("client_id"), changes).filter(
        col("rate") > 0
    )
    achieved_rates = gaps.groupBy("run_id", "rate").agg(
        count("*").alias("gaps"),
        (count("*") / (F.sum("gap_us") / to_micros(SECOND))).alias("achieved_rate"),
    )
    is_saturated = col("achieved_rate") < min_rate_ratio * col("rate")
    return achieved_rates.filter(col("gaps") >= min_gaps).withColumn(
        "saturated", is_saturated
    )


def target_rate_gauge(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Sample each run's target-rate gauge at its start and at each later valid rate change."""
    run_starts = runs.select("run_id", "topic", col("started_at").alias("ts"))
    rate_changes = changes.filter(parse_decimal("rate_text").isNotNull()).select(
        "run_id", "valid_from"
    )
    later_changes = null_safe_join(
        rate_changes.distinct(), run_starts, ["run_id"]
    ).filter("valid_from > ts")
    sample_times = run_starts.union(
        later_changes.select("run_id", "topic", "valid_from")
    )
    return with_settings(sample_times, changes).select(
        "run_id",
        "topic",
        lit(TARGET_RATE_METRIC).alias("metric"),
        "ts",
        col("rate").alias("value"),
    )


def thread_scaling(
    sends: DataFrame, changes: DataFrame, length: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Compare each run's active threads per window with the target at the window's first send."""
    windows = sends.groupBy(
        "run_id", floor_time("ts", length).alias("window_start")
    ).agg(
        F.min("ts").alias("ts"),
        count_distinct(struct("client_id")).alias("active_threads"),
    )
    return with_settings(checkpointed(windows), changes).select(
        "run_id",
        "window_start",
        "active_threads",
        col("threads").alias("target_threads"),
    )


def _parse_changes(changes: DataFrame) -> DataFrame:
    return changes.select(
        "change_id",
        "run_id",
        "valid_from",
        parse_decimal("rate_text").alias("rate"),
        parse_integer("producers_text").alias("threads"),
    )


def _with_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: greatest(lit(0), coalesce(name, lit(default)))
            for name, default in DEFAULTS.items()
        }
    )
