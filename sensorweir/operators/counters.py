"""Aggregations for counter metrics and the summaries and histograms built on them.

A counter is monotonic until its process restarts. A sample's increase is its difference from the
previous sample, or its full value after a reset, and is attributed to the sample's own minute.
No increase is computed across a gap of more than a minute, and nothing is extrapolated.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    min_by,
    regexp_replace,
    try_divide,
    when,
)

from sensorweir.functions.clock import minute_start
from sensorweir.functions.columns import is_full_match
from sensorweir.operators.ordered import so_far, with_neighbour_within
from sensorweir.operators.series import (
    LOOKBACK,
    series_key_columns,
    series_points,
    with_target_labels,
)

SECONDS_PER_MINUTE = 60

_INFINITE_BOUND = "+Inf"
_BOUND_PATTERN = r"[0-9]+(\.[0-9]+)?|\+Inf"


def compute_increases(points: DataFrame, max_gap: timedelta = LOOKBACK) -> DataFrame:
    """Compute each sample's `increase`, counter `reset` flag and `minute_start`."""
    keys = series_key_columns(points)
    value = col("value")
    previous = col("previous")
    lagged = with_neighbour_within(points, keys, "ts", -max_gap, previous="value")
    return lagged.filter(previous.isNotNull()).select(
        *keys,
        minute_start(),
        when(value < previous, value).otherwise(value - previous).alias("increase"),
        (value < previous).alias("reset"),
    )


def has_metric_suffix(*suffixes: str) -> Column:
    """Check whether the last underscore-separated token of the metric name is in `suffixes`."""
    metric = col("metric")
    matches = metric.isin(*suffixes)
    for suffix in suffixes:
        matches |= metric.endswith(f"_{suffix}")
    return matches


def compute_metric_increases(samples: DataFrame) -> DataFrame:
    """Compute increases for all series, with the bucket label `le` as a column.

    The functions below filter this result by metric, and Spark pushes the filter down to the scan.
    """
    return compute_increases(series_points(samples, ["le"]))


def compute_counter_rates(
    increases: DataFrame, targets: DataFrame, by: str = "job"
) -> DataFrame:
    """Compute each counter's increase and rate for each minute, summed by the target label `by`."""
    per_target = (
        increases.filter(has_metric_suffix("count", "total"))
        .groupBy("target_id", "metric", "minute_start")
        .agg(F.sum("increase").alias("increase"), count_if("reset").alias("resets"))
    )
    grouped = with_target_labels(per_target, targets, by).groupBy(
        "metric", by, "minute_start"
    )
    return grouped.agg(
        F.sum("increase").alias("increase"),
        (F.sum("increase") / SECONDS_PER_MINUTE).alias("rate"),
        F.sum("resets").alias("resets"),
    )


def compute_summary_means(
    increases: DataFrame, by: Sequence[str] = ("target_id",)
) -> DataFrame:
    """Compute the mean observation per minute: `<base>_sum` increase / `<base>_count` increase."""
    is_sum = col("metric").endswith("_sum")
    is_count = col("metric").endswith("_count")
    base_name = regexp_replace("metric", r"_(sum|count)\z", "").alias("base")
    totals = (
        increases.filter(is_sum | is_count)
        .groupBy(base_name, *by, "minute_start")
        .agg(
            F.sum(when(is_sum, col("increase"))).alias("sum_increase"),
            F.sum(when(is_count, col("increase"))).alias("count_increase"),
        )
    )
    totals_with_sum = totals.filter(col("sum_increase").isNotNull())
    return totals_with_sum.withColumn(
        "mean", try_divide("sum_increase", "count_increase")
    )


def compute_bucket_totals(increases: DataFrame) -> DataFrame:
    """Count observations per histogram, minute and upper bound `le`, across targets and labels."""
    totals = (
        increases.filter(
            col("metric").endswith("_bucket") & is_full_match("le", _BOUND_PATTERN)
        )
        .groupBy("metric", "minute_start", "le")
        .agg(F.sum("increase").alias("total"))
    )
    bound = when(col("le") == _INFINITE_BOUND, math.inf).otherwise(
        col("le").cast("double")
    )
    return totals.withColumn("bound", bound)


def build_histogram_heatmap(bucket_totals: DataFrame) -> DataFrame:
    """Compute cumulative and per-bucket observations per second for each histogram bucket."""
    bound_window = Window.partitionBy("metric", "minute_start").orderBy("bound", "le")
    bucket_count = col("total") - lag("total", default=0.0).over(bound_window)
    return bucket_totals.select(
        "metric",
        "minute_start",
        "le",
        (col("total") / SECONDS_PER_MINUTE).alias("cumulative_rate"),
        (bucket_count / SECONDS_PER_MINUTE).alias("bucket_rate"),
    )


def compute_histogram_percentiles(
    bucket_totals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles per histogram and minute by linear interpolation within a bucket.

    Missed samples can leave a bucket's total below a lower bucket's, so a running maximum first
    enforces monotonicity. A percentile in the `+Inf` bucket is capped at the highest finite bound.
    """
    group_keys = ["metric", "minute_start"]
    minute_window = Window.partitionBy(*group_keys)
    bound_window = minute_window.orderBy("bound")
    bound, total = col("bound"), col("total")
    buckets = (
        bucket_totals.groupBy(*group_keys, "bound")
        .agg(F.sum(total).alias("total"))
        .withColumn("total", F.max(total).over(so_far(bound_window)))
        .withColumns(
            {
                "lower_bound": lag(bound, default=0.0).over(bound_window),
                "lower_total": lag(total, default=0.0).over(bound_window),
                "observations": F.max(when(bound == math.inf, total)).over(
                    minute_window
                ),
                "has_finite_bound": F.min(bound).over(minute_window) < math.inf,
            }
        )
    )

    def interpolate_percentile(percentile: int) -> Column:
        lower_bound = col("lower_bound")
        lower_total = col("lower_total")
        rank_x100 = percentile * col("observations")
        fraction = try_divide(rank_x100 / 100 - lower_total, total - lower_total)
        value = when(bound == math.inf, lower_bound).otherwise(
            lower_bound + (bound - lower_bound) * fraction
        )
        return min_by(value, when(100 * total >= rank_x100, bound)).alias(
            f"p{percentile}"
        )

    valid_buckets = buckets.filter((col("observations") > 0) & col("has_finite_bound"))
    return valid_buckets.groupBy(*group_keys).agg(
        *map(interpolate_percentile, percentiles)
    )
