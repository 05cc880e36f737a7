"""Rank series by variability and by how often they are outliers among their peers."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    lower,
    rint,
    stddev_pop,
    struct,
    when,
)

from sensorweir.operators.joins import null_safe_join
from sensorweir.operators.ordered import (
    before,
    so_far,
    with_neighbour_within,
    with_row_number,
)
from sensorweir.operators.series import SERIES_KEYS, STEP, finite_samples, sample_gauges
from sensorweir.session import checkpointed


def rank_series(points: DataFrame) -> DataFrame:
    """Rank each metric's series by descending standard deviation and, separately, by name.

    A single metric can account for most series, so neither ranking uses a per-metric window.
    """
    is_constant = F.min("value") == F.max("value")
    series_stats = points.groupBy(*SERIES_KEYS).agg(
        when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("stddev")
    )
    name_order = [lower("series"), "series", "target_id"]
    # Round to six decimals so floating-point summation order does not break ties.
    stddev_order = [F.round("stddev", 6).desc(), "name_rank"]
    ranked_by_name = with_row_number(series_stats, ["metric"], name_order, "name_rank")
    return with_row_number(
        ranked_by_name, ["metric"], stddev_order, "spread_rank"
    ).select(
        "metric",
        "target_id",
        "series",
        "stddev",
        col("spread_rank").cast("int"),
        col("name_rank").cast("int"),
    )


def outlier_series(
    samples: DataFrame, peer_label: str, tolerance: float, min_peers: int = 3
) -> DataFrame:
    """Rank one metric's series by how often they leave the largest cluster of their peers.

    At each step, the sorted values of series with the same `peer_label` are split into clusters at
    gaps larger than `tolerance`. Values outside the largest cluster are outliers.
    """
    keys = [*SERIES_KEYS, peer_label]
    resampled = sample_gauges(samples, [peer_label])
    largest_clusters = _main_groups(resampled, peer_label, tolerance).filter(
        col("peers") >= min_peers
    )
    outliers = (
        null_safe_join(resampled, largest_clusters, [peer_label, "step_ts"])
        .filter(~col("value").between(col("lowest"), col("highest")))
        .select(*keys, "step_ts")
    )
    outliers_with_lag = with_neighbour_within(
        outliers, keys, "step_ts", -STEP, continues="step_ts"
    )
    all_series = finite_samples(samples, [peer_label]).select(*keys)
    scores = checkpointed(
        outliers_with_lag.unionByName(all_series, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("step_ts").alias("outlying_steps"),
            (count("step_ts") - count("continues")).alias("intervals"),
        )
    )

    rank_window = Window.partitionBy(peer_label).orderBy(desc("intervals"))
    rank = coalesce(F.sum("count").over(before(rank_window)), lit(0)) + 1
    ranks = (
        scores.groupBy(peer_label, "intervals")
        .count()
        .select(peer_label, "intervals", rank.cast("int").alias("outlier_rank"))
    )
    return null_safe_join(scores, ranks, [peer_label, "intervals"]).select(
        "target_id", "series", peer_label, "outlying_steps", "intervals", "outlier_rank"
    )


def _main_groups(resampled: DataFrame, peer_label: str, tolerance: float) -> DataFrame:
    """Return the `lowest` and `highest` value of each step's largest cluster.

    Ties go to the cluster with the lowest values. Values are pre-aggregated into buckets no wider
    than `tolerance`. A bucket never spans two clusters, so the number of rows sorted per step
    depends on the value range rather than the number of peers.
    """
    step_keys = [peer_label, "step_ts"]
    # Use a power-of-two bucket width so the floating-point division is exact.
    bucket_id = rint(col("value") / 2.0 ** math.floor(math.log2(tolerance)))
    buckets = resampled.groupBy(*step_keys, bucket_id).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        count("*").alias("size"),
    )
    step_window = Window.partitionBy(*step_keys).orderBy("lowest")
    is_new_cluster = col("lowest") - lag("highest").over(step_window) > tolerance
    clusters = (
        buckets.withColumn("is_cut", is_new_cluster)
        .withColumn("group", count_if("is_cut").over(so_far(step_window)))
        .groupBy(*step_keys, "group")
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("size").alias("size"),
        )
    )
    largest_cluster = F.min(struct(-col("size"), "lowest", "highest"))
    return clusters.groupBy(*step_keys).agg(
        largest_cluster.lowest.alias("lowest"),
        largest_cluster.highest.alias("highest"),
        F.sum("size").alias("peers"),
    )
