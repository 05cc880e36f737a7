"""Select, align and aggregate labelled metric series.

A series is identified by `target_id`, `metric` and its formatted labels. Null, NaN and infinite
values are ignored, and if a series has several values for one `ts`, the maximum is used. Labels a
query needs are specified up front and extracted into columns, so maps are never shuffled.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    least,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from sensorweir.functions.clock import ceil_time, to_micros, minute_start, shift_time
from sensorweir.functions.labels import (
    format_label_entries,
    label,
    label_matches,
    format_labels,
    merge_labels,
)
from sensorweir.functions.numbers import is_finite
from sensorweir.operators.joins import lookup_join
from sensorweir.operators.ordered import with_neighbour_within
from sensorweir.session import checkpointed

SERIES_KEYS = ["target_id", "metric", "series"]

STEP = timedelta(seconds=10)
LOOKBACK = timedelta(seconds=60)

# Target labels stored as top-level columns rather than in the static label map.
_TARGET_COLUMNS = ("job", "instance")


def select_metrics(
    samples: DataFrame, *metrics: str, **label_filters: str
) -> DataFrame:
    """Filter samples by metric name and by exact matches on their own labels."""
    selected = samples.filter(col("metric").isin(*metrics))
    for name, value in label_filters.items():
        selected = selected.filter(label(name) == value)
    return selected


def finite_samples(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return the series keys, requested label columns, `ts` and `value` of finite samples."""
    return samples.filter(is_finite("value")).select(
        "target_id",
        "metric",
        format_labels().alias("series"),
        *[label(name).alias(name) for name in labels],
        "ts",
        "value",
    )


def series_key_columns(points: DataFrame) -> list[str]:
    """Return the columns that identify a series: all except `ts` and `value`."""
    return [column for column in points.columns if column not in ("ts", "value")]


def max_per_timestamp(points: DataFrame) -> DataFrame:
    return points.groupBy(*series_key_columns(points), "ts").agg(
        F.max("value").alias("value")
    )


def series_points(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Deduplicate samples, keeping the maximum finite value per series and `ts`."""
    return max_per_timestamp(finite_samples(samples, labels))


def with_target_labels(
    df: DataFrame, targets: DataFrame, *label_names: str
) -> DataFrame:
    """Add labels of each row's target as columns; null if absent or the target is unknown."""
    label_columns = [
        col(n) if n in _TARGET_COLUMNS else label(n).alias(n) for n in label_names
    ]
    return lookup_join(
        df, targets.select("target_id", *label_columns), ["target_id"], "left"
    )


def filter_by_labels(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Keep rows whose label columns fully match the given patterns."""
    for name, pattern in patterns.items():
        df = df.filter(label_matches(name, pattern))
    return df


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge sample and target labels into a `labels` string, with one row per series and `ts`.

    On conflict, job and instance override static labels, which override sample labels. Label
    strings are formatted once per target and label map rather than once per sample.
    """
    with_entries = samples.filter(is_finite("value")).withColumn(
        "own", map_entries("labels")
    )
    join_keys = ["target_id", "own"]
    identity_labels = create_map(
        *[part for n in _TARGET_COLUMNS for part in (lit(n), col(n))]
    )
    target_labels = targets.select(
        "target_id", merge_labels(identity_labels, "labels").alias("assigned")
    )
    merged_labels = format_labels(merge_labels("assigned", map_from_entries("own")))
    label_lookup = (
        lookup_join(
            with_entries.select(join_keys).distinct(),
            target_labels,
            ["target_id"],
            "left",
        )
        .select(
            *join_keys,
            format_label_entries("own").alias("series"),
            merged_labels.alias("labels"),
        )
        .withColumn(
            "labels", F.min("labels").over(Window.partitionBy("target_id", "series"))
        )
    )
    labelled = lookup_join(
        with_entries.drop("labels"), checkpointed(label_lookup), join_keys
    )
    return max_per_timestamp(labelled.select(*SERIES_KEYS, "labels", "ts", "value"))


def sample_gauges(
    samples: DataFrame,
    labels: Sequence[str] = (),
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Resample each series at multiples of `step`, using its latest value newer than `lookback`.

    Only the last sample up to each step affects the result, so the others are dropped before the
    shuffle. Each remaining sample is forward-filled until it is replaced or expires.
    """
    keys = [*SERIES_KEYS, *labels]
    latest_per_step = (
        finite_samples(samples, labels)
        .groupBy(*keys, ceil_time("ts", step).alias("first_step"))
        .agg(F.max(struct("ts", "value")).alias("latest"))
        .select(
            *keys, "first_step", col("latest.ts").alias("sample_ts"), "latest.value"
        )
    )
    intervals = with_neighbour_within(
        latest_per_step, keys, "first_step", lookback, replaced_at="first_step"
    )
    start_us = unix_micros("first_step")
    end_us = unix_micros(least("replaced_at", shift_time("sample_ts", lookback)))
    steps = intervals.filter(start_us < end_us).withColumn(
        "step", explode(sequence(start_us, end_us - 1, lit(to_micros(step))))
    )
    return steps.select(
        *keys, timestamp_micros("step").alias("step_ts"), "sample_ts", "value"
    )


def sum_by(resampled: DataFrame, *labels: str) -> DataFrame:
    """Sum aligned series by step and label values into `rate`."""
    return resampled.groupBy("step_ts", *labels).agg(
        F.sum("value").alias("rate"), count("*").alias("series_count")
    )


def summarize_by_label(resampled: DataFrame, by: str) -> DataFrame:
    """Compute the mean, min and max of aligned series per step and value of the label `by`."""
    return resampled.groupBy("step_ts", col(by).alias("label_value")).agg(
        avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count("*").alias("series_count"),
    )


def reduce_series(points: DataFrame) -> DataFrame:
    """Compute summary statistics for each series."""
    return points.groupBy(*series_key_columns(points)).agg(
        count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("avg_value"),
        max_by("value", "ts").alias("current_value"),
        F.sum("value").alias("total_value"),
    )


def minute_rollups(points: DataFrame) -> DataFrame:
    """Compute per-minute rollups of each series that can be re-aggregated over longer ranges."""
    return points.groupBy(*series_key_columns(points), minute_start()).agg(
        count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        max_by("value", "ts").alias("last_value"),
    )


def current_shares(
    samples: DataFrame,
    by: str,
    merge_threshold: float = 0.03,
    merged_name: str = "Others",
) -> DataFrame:
    """Aggregate the series' latest values into pie chart slices, one per value of the label `by`.

    Slices with a share of at most `merge_threshold` are merged if there are two or more of them.
    """
    latest = (
        finite_samples(samples, [by])
        .groupBy(*SERIES_KEYS, by)
        .agg(F.max(struct("ts", "value")).value.alias("value"))
    )
    slices = checkpointed(
        latest.groupBy(col(by).alias("slice")).agg(F.sum("value").alias("value"))
    )
    total = lit(slices.agg(F.sum("value")).first()[0] or 0.0)
    is_small = (try_divide("value", total) <= merge_threshold).eqNullSafe(True)
    is_merged = count("*") > 1
    grouped = slices.groupBy(
        is_small.alias("small"), when(~is_small, col("slice")).alias("kept")
    )
    return grouped.agg(
        when(is_merged, merged_name).otherwise(F.max("slice")).alias("slice"),
        is_merged.alias("merged"),
        count("*").alias("members"),
        F.sum("value").alias("value"),
        try_divide(100 * F.sum("value"), total).alias("percent"),
    ).drop("small", "kept")
