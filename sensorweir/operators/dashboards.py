"""Dashboard datasets built from the series and counter operators."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, when

from sensorweir.deployment import ERROR_RATE_METRIC, MESSAGE_RATE_METRIC
from sensorweir.functions.clock import MINUTE, minute_start, shift_time
from sensorweir.functions.labels import label
from sensorweir.operators import counters
from sensorweir.operators.ordered import get_max_timestamp
from sensorweir.operators.series import (
    LOOKBACK,
    SERIES_KEYS,
    finite_samples,
    sample_gauges,
    select_metrics,
    series_points,
    sum_by,
)
from sensorweir.session import checkpointed


def build_tuning_panels(
    samples: DataFrame, topic: str, period: timedelta = 15 * MINUTE
) -> DataFrame:
    """Build three panels over the last `period`: `client_rate` and `client_errors` for the clients
    of one topic, and `topic_rate` for all topics.

    The period ends at the latest sample. That timestamp is resolved first, so it can be pushed
    down to the scan as a literal and older files are skipped.
    """
    latest_ts = get_max_timestamp(samples, "ts")
    is_rate = col("metric") == MESSAGE_RATE_METRIC
    panel_samples = select_metrics(
        samples, MESSAGE_RATE_METRIC, ERROR_RATE_METRIC
    ).filter(
        (col("ts") > shift_time(latest_ts, -period - LOOKBACK))
        & (is_rate | (label("topic") == topic))
    )
    resampled = sample_gauges(panel_samples, ["topic", "client_id"]).filter(
        (col("step_ts") > shift_time(latest_ts, -period))
        & (col("step_ts") <= latest_ts)
    )
    client_panels = resampled.filter(col("topic") == topic).select(
        when(is_rate, "client_rate").otherwise("client_errors").alias("panel"),
        "target_id",
        "series",
        col("client_id").alias("legend"),
        "step_ts",
        "value",
    )
    topic_panel = sum_by(resampled.filter(is_rate), "topic").select(
        lit("topic_rate").alias("panel"),
        col("topic").alias("legend"),
        "step_ts",
        col("rate").alias("value"),
    )
    return client_panels.unionByName(topic_panel, allowMissingColumns=True)


def build_metric_previews(samples: DataFrame) -> DataFrame:
    """Build one time series per metric, with a point for each minute in which it was scraped.

    The metric name's suffix determines the `kind` of aggregation:

    - `up`: `status`, the minimum value, including conflicting samples at the same timestamp;
    - `count` or `total`: `rate`, the summed increase per second;
    - `sum`: `mean`, its increase divided by that of the matching `_count`;
    - `bucket`: `median`, from the histogram;
    - any other: `average`, the mean of the per-series means.

    The value is null for a minute with insufficient data, such as only a counter's first sample.
    """
    kind = (
        when(counters.has_metric_suffix("up"), "status")
        .when(counters.has_metric_suffix("count", "total"), "rate")
        .when(col("metric").endswith("_sum"), "mean")
        .when(col("metric").endswith("_bucket"), "median")
        .otherwise("average")
    )

    def aggregate_by_minute(df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy("metric", "minute_start").agg(agg_expr.alias("value"))

    statuses = finite_samples(samples.filter(kind == "status")).select(
        "*", minute_start()
    )
    increases = checkpointed(
        counters.compute_metric_increases(
            samples.filter(kind.isin("rate", "mean", "median"))
        )
        .groupBy("metric", "minute_start", "le")
        .agg(F.sum("increase").alias("increase"))
    )
    means = counters.compute_summary_means(increases, by=())
    medians = counters.compute_histogram_percentiles(
        counters.compute_bucket_totals(increases), [50]
    )
    series_means = (
        series_points(samples.filter(kind == "average"))
        .groupBy(*SERIES_KEYS, minute_start())
        .agg(avg("value").alias("value"))
    )
    previews = [
        samples.select(
            "metric", minute_start(), lit(None).cast("double").alias("value")
        ),
        aggregate_by_minute(statuses, F.min("value")),
        aggregate_by_minute(
            increases.filter(kind == "rate"),
            F.sum("increase") / counters.SECONDS_PER_MINUTE,
        ),
        means.select(concat("base", lit("_sum")), "minute_start", "mean"),
        medians.select("metric", "minute_start", "p50"),
        aggregate_by_minute(series_means, avg("value")),
    ]
    points = aggregate_by_minute(reduce(DataFrame.union, previews), F.max("value"))
    return points.select("metric", kind.alias("kind"), "minute_start", "value")
