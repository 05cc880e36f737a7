"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel. The normal equations are accumulated per
partition and summed by Spark, so every labelled row is used while the data collected to the driver
depends only on the number of features. Texts are read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, floor, stddev_pop

from sensorweir.llm.dataflow import materialize
from sensorweir.llm.text_statistics import STATISTICS, text_statistics

# For calibration, ridge scores are clipped to this range and grouped into bins of this width.
_SCORE_STEP = 1 / 1024
_SCORE_RANGE = (-1.0, 2.0)
# Prevents standardization from amplifying near-constant statistics.
_MIN_STDDEV = 0.05


def score_quality(docs: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and return each document's `doc_id` and `score`.

    The score estimates the probability of label 1 using only `text`, which is never truncated; null
    text is treated as empty. Duplicate documents and those with a null id each get a row, empty
    input gives empty output, and other columns are ignored regardless of name. Labels that are null
    or match no document are ignored, and multiple labels for one id are averaged. With no usable
    labels, every score is 0.5. `fit_options` are passed to `fit_quality_model`.
    """
    stats_df = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    targets_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    train_df = materialize(
        stats_df.distinct().join(targets_df, "doc_id").select("statistics", "label")
    )
    model = fit_quality_model(train_df, **fit_options)
    return stats_df.select("doc_id", model.score(col("statistics")).alias("score"))


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, length_scales: np.ndarray, features: int, seed: int
    ) -> "FourierFeatures":
        directions = np.random.default_rng(seed).standard_normal(
            (len(means), features // 2)
        )
        return cls(means, directions / length_scales[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (inputs - self.centre) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([sinusoids, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the calibrated score in [0, 1] for a `text_statistics` column."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            raw_scores = self.features.of(batch) @ self.weights
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.chances).round(9)
            )

        return arrow_udf(predict_proba, "double")(statistics)


def fit_quality_model(
    train_df: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows of a materialized `train_df` (`statistics`, `label`) in three scans.

    `bandwidth` is the kernel width in standard deviations of each statistic. Calibration uses
    leave-one-out scores, so no holdout set is needed.
    """
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = train_df.agg(*map(avg, stat_cols), *map(stddev_pop, stat_cols)).first()
    means, stddevs = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    length_scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    feature_map = FourierFeatures.draw(means, length_scales, features, seed)

    gram, moment = _compute_normal_equations(train_df, feature_map)
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    inverse = np.linalg.pinv(gram + ridge * np.eye(feature_map.size), hermitian=True)
    weights = inverse @ moment

    def predict_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = feature_map.of(statistics)
        leverage = np.sum(design_matrix @ inverse * design_matrix, axis=1)
        scores = (design_matrix @ weights - leverage * label.to_numpy()) / (
            1 - leverage
        )
        return pa.array(scores.clip(*_SCORE_RANGE))

    raw_score = arrow_udf(predict_leave_one_out, "double")("statistics", "label")
    bins_df = (
        train_df.select(raw_score.alias("raw"), "label")
        .groupBy(floor(col("raw") / _SCORE_STEP))
        .agg(count("*"), F.sum("raw"), F.sum("label"))
    )
    calibration_curve = fit_isotonic_curve(
        [totals for _, *totals in sorted(bins_df.collect())]
    )
    return QualityModel(feature_map, weights, *calibration_curve)


def fit_isotonic_curve(bins: list) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return (scores, probabilities).

    `bins` holds one (count, score sum, label sum) entry per bin, sorted by score.
    """
    blocks: list[np.ndarray] = []
    for block in np.array(bins or [(1, 0, 0.5)], float):
        while blocks and blocks[-1][2] / blocks[-1][0] >= block[2] / block[0]:
            block = block + blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.transpose(blocks)
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y, computed as blocks of the Gram matrix of the augmented matrix [Z y]."""
    dim = feature_map.size + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_sums_df = train_df.mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    flat_indices, values = (
        partial_sums_df.groupBy("cell").sum("value").toArrow().columns
    )
    upper = np.zeros((dim, dim))
    upper.ravel()[flat_indices.to_numpy()] = values.to_numpy()
    gram = upper + np.triu(upper, 1).T
    return gram[:-1, :-1], gram[:-1, -1]
