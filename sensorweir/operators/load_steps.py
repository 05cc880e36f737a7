"""Detect the steps of a load ramp by binary segmentation of each run's sends per second.

The search needs only the cumulative message count at each second. Segments that are too long for
one task are split in parallel across the cluster, one level per iteration. Once a segment is short
enough, a single task completes its segmentation.
"""

import sys
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from sensorweir.functions.clock import SECOND, periods_since_epoch
from sensorweir.functions.numbers import floor_div
from sensorweir.operators.ordered import before, so_far
from sensorweir.session import checkpointed

# Pickle by value so executors can run these functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECONDS_PER_TASK = 1 << 20

# A segment is a half-open interval [`start`, `end`) of one run, in epoch seconds.
_SEGMENT_KEYS = ["run_id", "start", "end"]
_SEGMENT_SCHEMA = "run_id bigint, start bigint, seconds bigint, messages bigint"
_SPLIT_SCHEMA = "run_id bigint, start bigint, end bigint, total bigint, cut bigint, before_cut bigint"


@dataclass(frozen=True)
class ChangePointConfig:
    """Thresholds for detecting change points in a run's load.

    A run is divided into sessions at idle gaps longer than `max_idle` seconds. A split must leave
    at least `min_seconds` on each side and reduce the sum of squared deviations of the counts by
    more than `min_gain` times their mean.
    """

    max_idle: int = 60
    min_seconds: int = 10
    min_gain: int = 20

    def best_cut(
        self,
        seconds: int,
        total: int,
        left_lengths: np.ndarray,
        left_totals: np.ndarray,
    ) -> int | None:
        """Return the index of the best split, or None if no split meets the thresholds.

        `left_lengths` and `left_totals` hold the seconds and messages before each candidate split.
        Candidates are shortlisted in floating point and then compared as exact fractions, so ties
        resolve to the earliest split on every machine.
        """
        valid_indices = np.flatnonzero(
            np.minimum(left_lengths, seconds - left_lengths) >= self.min_seconds
        )
        if not valid_indices.size:
            return None
        valid_lengths = left_lengths[valid_indices].astype(float)
        imbalance = left_totals[valid_indices] * float(seconds) - valid_lengths * total
        gains = imbalance**2 / (valid_lengths * (seconds - valid_lengths))
        threshold = self.min_gain * total
        candidates = valid_indices[gains > max(gains.max(), threshold) * (1 - 1e-6)]

        def compute_exact_gain(index: int) -> Fraction:
            length = int(left_lengths[index])
            messages = int(left_totals[index])
            return Fraction(
                (messages * seconds - length * total) ** 2, length * (seconds - length)
            )

        best_index = max(candidates, key=compute_exact_gain, default=None)
        return (
            best_index
            if best_index is not None and compute_exact_gain(best_index) > threshold
            else None
        )


def detect_load_segments(
    sends: DataFrame,
    rule: ChangePointConfig = ChangePointConfig(),
    seconds_per_task: int = SECONDS_PER_TASK,
) -> DataFrame:
    """Return the start, duration, message count and rate of each steady-load segment."""
    counts = sends.groupBy(
        "run_id", periods_since_epoch("ts", SECOND).alias("second")
    ).count()
    is_oversized = col("end") - col("start") > seconds_per_task

    pending = checkpointed(_sessionize(counts, rule.max_idle))
    results = [_segment_in_tasks(pending.filter(~is_oversized), rule)]
    while not pending.filter(is_oversized).isEmpty():
        counts_with_split = checkpointed(
            _with_best_split(pending.filter(is_oversized), rule, seconds_per_task)
        )
        results.append(_finalized_segments(counts_with_split))
        pending = _split_segments(counts_with_split)
        results.append(_segment_in_tasks(pending.filter(~is_oversized), rule))

    return reduce(DataFrame.unionByName, results).select(
        "run_id",
        timestamp_seconds("start").alias("segment_start"),
        "seconds",
        "messages",
        (col("messages") / col("seconds")).alias("rate"),
    )


def _sessionize(counts: DataFrame, max_idle: int) -> DataFrame:
    """Add the session `start` and `end` to each per-second count.

    A bucket of `max_idle + 2` seconds cannot contain an idle gap longer than `max_idle`, so only
    the buckets need sorting.
    """
    bucketed = counts.withColumn("cell", floor_div("second", max_idle + 2))
    buckets = bucketed.groupBy("run_id", "cell").agg(
        F.min("second").alias("first"), (F.max("second") + 1).alias("after")
    )
    asc_window = Window.partitionBy("run_id").orderBy("cell")
    desc_window = Window.partitionBy("run_id").orderBy(desc("cell"))
    merges_with_previous = col("first") - lag("after").over(asc_window) <= max_idle
    merges_with_next = lead("first").over(asc_window) - col("after") <= max_idle
    boundaries = buckets.withColumns(
        {
            "start": when(merges_with_previous, None).otherwise(col("first")),
            "end": when(merges_with_next, None).otherwise(col("after")),
        }
    )
    sessions = boundaries.select(
        "run_id",
        "cell",
        F.max("start").over(so_far(asc_window)).alias("start"),
        F.min("end").over(so_far(desc_window)).alias("end"),
    )
    return bucketed.join(sessions, ["run_id", "cell"]).drop("cell")


def _segment_in_tasks(counts: DataFrame, rule: ChangePointConfig) -> DataFrame:
    return counts.groupBy(*_SEGMENT_KEYS).applyInArrow(
        lambda table: _binary_segmentation(table, rule), _SEGMENT_SCHEMA
    )


def _binary_segmentation(counts: pa.Table, rule: ChangePointConfig) -> pa.Table:
    """Split one segment repeatedly until no split meets the thresholds."""
    run_id, start, end = (counts[name][0].as_py() for name in _SEGMENT_KEYS)
    prefix_sums = _prefix_sums(counts, start, end)
    segments, pending = [], [(0, end - start)]
    while pending:
        low, high = pending.pop()
        seconds = high - low
        messages = int(prefix_sums[high] - prefix_sums[low])
        split_offset = rule.best_cut(
            seconds,
            messages,
            np.arange(seconds),
            prefix_sums[low:high] - prefix_sums[low],
        )
        if split_offset is None:
            segments.append(
                {
                    "run_id": run_id,
                    "start": start + low,
                    "seconds": seconds,
                    "messages": messages,
                }
            )
        else:
            pending += [(low, low + int(split_offset)), (low + int(split_offset), high)]
    return pa.Table.from_pylist(segments)


def _prefix_sums(counts: pa.Table, start: int, end: int) -> np.ndarray:
    """Return the cumulative message count before each second from `start` to `end`, inclusive."""
    per_second = np.zeros(end - start + 1, dtype=np.int64)
    per_second[counts["second"].to_numpy() - start + 1] = counts["count"].to_numpy()
    return per_second.cumsum()


def _with_best_split(
    counts: DataFrame, rule: ChangePointConfig, seconds_per_task: int
) -> DataFrame:
    """Add each segment's best split point as `cut`, or null if it has none.

    The best split is selected in two stages: within each block, then across the segment's blocks.
    """
    block_keys = [*_SEGMENT_KEYS, "block"]
    counts_with_block = counts.withColumn(
        "block", floor_div("second", seconds_per_task)
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    ordered_window = segment_window.orderBy("block")
    is_first_block = lag("block").over(ordered_window).isNull()
    block_stats = (
        counts_with_block.groupBy(*block_keys)
        .agg(F.sum("count").alias("messages"), F.min("second").alias("first"))
        .select(
            *block_keys,
            when(is_first_block, col("start"))
            .otherwise(col("first"))
            .alias("block_start"),
            coalesce(lead("first").over(ordered_window), "end").alias("block_end"),
            coalesce(F.sum("messages").over(before(ordered_window)), lit(0)).alias(
                "earlier"
            ),
            F.sum("messages").over(segment_window).alias("total"),
        )
    )
    best_splits = (
        counts_with_block.join(block_stats, block_keys)
        .groupBy(*block_keys)
        .applyInArrow(
            lambda table: _select_best_split(_candidate_splits(table), rule),
            _SPLIT_SCHEMA,
        )
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(
            lambda table: _select_best_split(table.sort_by("cut"), rule), _SPLIT_SCHEMA
        )
    )
    return counts.join(best_splits, _SEGMENT_KEYS, "left")


def _candidate_splits(counts: pa.Table) -> pa.Table:
    block = counts.slice(0, 1).to_pylist()[0]
    split_points = np.arange(block["block_start"], block["block_end"])
    prefix_sums = _prefix_sums(counts, block["block_start"], block["block_end"])
    segment_cols = {
        name: np.full(len(split_points), block[name])
        for name in [*_SEGMENT_KEYS, "total"]
    }
    return pa.table(
        {
            **segment_cols,
            "cut": split_points,
            "before_cut": block["earlier"] + prefix_sums[:-1],
        }
    )


def _select_best_split(candidates: pa.Table, rule: ChangePointConfig) -> pa.Table:
    start, end, total = (
        candidates[name][0].as_py() for name in ("start", "end", "total")
    )
    left_lengths = candidates["cut"].to_numpy() - start
    best_index = rule.best_cut(
        end - start, total, left_lengths, candidates["before_cut"].to_numpy()
    )
    return (
        candidates.slice(0, 0)
        if best_index is None
        else candidates.slice(best_index, 1)
    )


def _split_segments(counts_with_split: DataFrame) -> DataFrame:
    is_before_split = col("second") < col("cut")
    return counts_with_split.filter(col("cut").isNotNull()).select(
        "run_id",
        "second",
        "count",
        when(is_before_split, col("start")).otherwise(col("cut")).alias("start"),
        when(is_before_split, col("cut")).otherwise(col("end")).alias("end"),
    )


def _finalized_segments(counts_with_split: DataFrame) -> DataFrame:
    """Return an iteration's final segments: unsplit segments and split sides with no messages."""
    segments = counts_with_split.groupBy(*_SEGMENT_KEYS, "cut", "before_cut").agg(
        F.sum("count").alias("total")
    )
    is_unsplit = col("cut").isNull()
    is_left_empty = col("before_cut") == 0
    is_right_empty = col("before_cut") == col("total")
    start = when(is_right_empty, col("cut")).otherwise(col("start"))
    end = when(is_left_empty, col("cut")).otherwise(col("end"))
    return segments.filter(is_unsplit | is_left_empty | is_right_empty).select(
        "run_id",
        start.alias("start"),
        (end - start).alias("seconds"),
        when(is_unsplit, col("total")).otherwise(0).alias("messages"),
    )
