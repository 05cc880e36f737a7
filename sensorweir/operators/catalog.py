"""Catalog queries for discovering metric names and labels, regardless of sample values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    element_at,
    explode,
    inline,
    lit,
    map_entries,
    sort_array,
    split,
    struct,
    when,
)

from sensorweir.functions.labels import format_label_entries, label
from sensorweir.operators.series import with_target_labels

_EMPTY_TOKEN = "<none>"


def get_metric_names(samples: DataFrame) -> DataFrame:
    return samples.select("metric").distinct()


def label_values(
    samples: DataFrame, targets: DataFrame, own: Sequence[str], of_target: Sequence[str]
) -> DataFrame:
    """Return distinct non-empty values of sample labels (`own`) and target labels (`of_target`)."""
    sample_labels = samples.select(
        "target_id", *[label(name).alias(name) for name in own]
    ).distinct()
    label_pairs = with_target_labels(sample_labels, targets, *of_target).unpivot(
        [], [*own, *of_target], "label", "label_value"
    )
    return label_pairs.filter(col("label_value") != "").distinct()


def count_names_by_token(names: DataFrame) -> DataFrame:
    """Count metric names by prefix and by suffix (their first and last alphanumeric tokens)."""
    tokens = split("metric", "[^A-Za-z0-9]")
    affixes = create_map(
        lit("prefix"), element_at(tokens, 1), lit("suffix"), element_at(tokens, -1)
    )
    token = when(col("token") == "", _EMPTY_TOKEN).otherwise(col("token"))
    return (
        names.select(explode(affixes).alias("side", "token"))
        .groupBy("side", token.alias("token"))
        .agg(count("*").alias("metrics"))
    )


def label_cardinality(samples: DataFrame) -> DataFrame:
    """Return the series count, distinct value count and most common value per metric and label."""
    entries = sort_array(map_entries("labels")).alias("entries")
    raw_label_sets = samples.select("target_id", "metric", entries).distinct()
    series = raw_label_sets.groupBy(
        "target_id", "metric", format_label_entries("entries")
    ).agg(F.min("entries").alias("entries"))
    value_counts = (
        series.select("metric", inline("entries").alias("label", "value"))
        .filter(col("value") != "")
        .groupBy("metric", "label", "value")
        .count()
    )
    return value_counts.groupBy("metric", "label").agg(
        F.sum("count").alias("series_count"),
        count("*").alias("value_count"),
        F.min(struct(-col("count"), "value")).value.alias("top_value"),
        F.max("count").alias("top_series"),
    )
