"""Producer tuning analysis: measured and modelled throughput for each configuration."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    lower,
    sequence,
    when,
)

from sensorweir.deployment import SINGLE_THREADED_IMPL, ProducerSettings
from sensorweir.functions.clock import (
    SECOND,
    to_micros,
    micros_between,
    periods_since_epoch,
    shift_time,
)
from sensorweir.operators.joins import lookup_join
from sensorweir.operators.reports import LINE_KEYS
from sensorweir.session import checkpointed

CONFIG_COLUMNS = ["impl", "acks", "codec", "idempotence", "linger_ms", "batch_size"]
WARM_UP = timedelta(seconds=30)


def effective_configs(runs: DataFrame) -> DataFrame:
    """Resolve each run's settings by applying defaults and forcing `acks=all` if idempotent."""
    defaults = ProducerSettings()
    idempotence = coalesce("idempotence", lit(defaults.idempotence))
    acks = lower(coalesce("acks", lit(defaults.acks)))
    return runs.select(
        "run_id",
        "impl",
        when(idempotence, "all").otherwise(acks).alias("acks"),
        lower(coalesce("codec", lit(defaults.compression))).alias("codec"),
        idempotence.alias("idempotence"),
        coalesce("linger_ms", lit(defaults.linger_ms)).alias("linger_ms"),
        coalesce("batch_size", lit(defaults.batch_size)).alias("batch_size"),
    )


def compare_runs(
    sends: DataFrame, runs: DataFrame, warm_up: timedelta = WARM_UP
) -> DataFrame:
    """Compute throughput and errors per second for each configuration, excluding warm-up."""
    periods = _measured_periods(sends, warm_up).join(effective_configs(runs), "run_id")
    seconds = F.sum("length_us") / to_micros(SECOND)
    return periods.groupBy(*CONFIG_COLUMNS).agg(
        count("*").alias("runs"),
        F.sum("messages").alias("messages"),
        F.sum("errors").alias("errors"),
        seconds.alias("seconds"),
        (F.sum("messages") / seconds).alias("throughput"),
        (F.sum("errors") / seconds).alias("error_rate"),
    )


def throughput_model(
    reports: DataFrame, runs: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Return each run's observed rate and the rate predicted from its pacing and configuration.

    Fits a ridge regression on the log of the per-thread rate. A single pass over the reports sums
    the pairwise term products per run. These sufficient statistics cover fitting and prediction.
    """
    features = {
        "pace": log("avg_delay"),
        "pace_squared": log("avg_delay") ** 2,
        "linger": col("linger_ms"),
        "single_threaded": col("impl") == SINGLE_THREADED_IMPL,
        "gzip": col("codec") == "gzip",
        "all_replicas": col("acks") == "all",
    }
    terms = {"one": lit(1), **features, "label": log(col("msg_count") / col("seconds"))}
    metrics = ["msg_count", "seconds", "avg_delay"]
    valid_reports = (
        reports.filter(least(*metrics) > 0).select(*LINE_KEYS, *metrics).distinct()
    )
    training_data = lookup_join(
        valid_reports, effective_configs(runs), ["run_id"]
    ).select(
        "run_id", *[term.cast("double").alias(name) for name, term in terms.items()]
    )
    product_sums = [
        F.sum(col(a) * col(b)).alias(f"{a}_x_{b}")
        for a, b in combinations_with_replacement(terms, 2)
    ]
    moments = checkpointed(training_data.groupBy("run_id").agg(*product_sums))

    def mean(term: str) -> Column:
        return col(f"one_x_{term}") / col("one_x_one")

    weights = _ridge_weights(moments, list(terms), l2_penalty)
    return moments.select(
        "run_id",
        col("one_x_one").cast("bigint").alias("reports"),
        exp(mean("label")).alias("observed_rate"),
        exp(sum(mean(term) * weight for term, weight in weights.items())).alias(
            "predicted_rate"
        ),
    )


def _measured_periods(sends: DataFrame, warm_up: timedelta) -> DataFrame:
    """Count each run's messages and errors after warm-up.

    Subtracts warm-up counts from the run totals, so only sends in the warm-up buckets are joined.
    """
    run_totals = sends.groupBy("run_id").agg(
        shift_time(F.min("ts"), warm_up).alias("start"),
        (micros_between(F.min("ts"), F.max("ts")) - to_micros(warm_up)).alias(
            "length_us"
        ),
        count("*").alias("all_messages"),
        count_if("is_error").alias("all_errors"),
    )
    bucket_size = max(warm_up, SECOND)
    warm_up_buckets = sequence(
        periods_since_epoch("start", bucket_size) - 1,
        periods_since_epoch("start", bucket_size),
    )
    run_buckets = checkpointed(
        run_totals.filter(col("length_us") > 0).withColumn(
            "span", explode(warm_up_buckets)
        )
    )
    bucketed_sends = sends.select(
        "run_id", periods_since_epoch("ts", bucket_size).alias("span"), "ts", "is_error"
    )
    is_warm_up = col("ts") < col("start")
    return (
        lookup_join(bucketed_sends, run_buckets, ["run_id", "span"])
        .groupBy("run_id", "length_us", "all_messages", "all_errors")
        .agg(
            (col("all_messages") - count_if(is_warm_up)).alias("messages"),
            (col("all_errors") - count_if(is_warm_up & col("is_error"))).alias(
                "errors"
            ),
        )
    )


def _ridge_weights(
    moments: DataFrame, terms: Sequence[str], l2_penalty: float
) -> dict[str, float]:
    """Solve the ridge regression normal equations.

    The first term is the unpenalized intercept and the last is the label.
    """
    pairs = combinations_with_replacement(terms, 2)
    totals = moments.agg(*[F.sum(f"{a}_x_{b}") for a, b in pairs]).fillna(0.0).first()
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = list(totals)
    gram = upper + np.triu(upper, 1).T
    if not gram.any():
        return dict.fromkeys(terms[:-1], 0.0)
    penalty_matrix = np.diag([0.0] + [l2_penalty] * (len(terms) - 2))
    weights = np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])
    return dict(zip(terms[:-1], weights.tolist(), strict=True))
