"""Aggregation over chained windows, each closing at the first row after a minimum duration.

This matches how producers report. Each window opens where the previous one closed, so its
boundaries depend on all earlier windows. They are found by a sequential scan that treats each of a
key's timestamps as a hop (`at`, `next_deadline`). The first hop with `at >= deadline` is a window
boundary and advances the deadline to its `next_deadline`.

Skewed keys with too many rows for one task are split into time chunks. The deadline on entering a
chunk is at most one window length past its start, so each chunk reduces to a few entry-to-exit
transitions, which are themselves hops. Scanning these transitions, reduced recursively if needed,
gives each chunk's initial deadline. All chunks are then scanned in parallel.
"""

import sys
from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from sensorweir.functions.clock import to_micros
from sensorweir.functions.numbers import floor_div
from sensorweir.operators.joins import null_safe_join, lookup_join
from sensorweir.session import checkpointed

# Pickle by value so executors can run these functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS_PER_SCAN = 500_000

_BOUNDARY_COLUMNS = ("opened_at", "closed_at")
_SPAN_GROWTH = 32
_MAX_SPAN = 1 << 60
_NO_DEADLINE = -(1 << 62)


def aggregate_chained_windows(
    df: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    sums: Mapping[str, Column],
    max_rows_per_scan: int = MAX_ROWS_PER_SCAN,
) -> DataFrame:
    """Return one row per closed window over `ts`, with `opened_at`, `closed_at` and the named sums.

    The first window opens at the key's earliest row and includes it. A trailing window that is
    still open is dropped.
    """
    measures = [value.cast("bigint").alias(name) for name, value in sums.items()]
    points = df.select(*keys, unix_micros("ts").alias("at"), *measures)
    scan_args = (list(keys), list(sums), to_micros(length))
    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_rows_per_scan).select(*keys)
    )
    if skewed_keys.isEmpty():
        windows = _scan_whole_keys(points, *scan_args)
    else:
        skewed_keys = checkpointed(skewed_keys)
        windows = _scan_whole_keys(
            lookup_join(points, skewed_keys, keys, "left_anti"), *scan_args
        ).union(
            _scan_in_chunks(
                lookup_join(points, skewed_keys, keys, "left_semi"),
                *scan_args,
                max_rows_per_scan,
            )
        )
    return windows.withColumns(
        {name: timestamp_micros(name) for name in _BOUNDARY_COLUMNS}
    )


def _scan_whole_keys(
    points: DataFrame, keys: list[str], sum_columns: list[str], length_us: int
) -> DataFrame:
    """Find and aggregate windows in one step for keys whose rows fit in a single task."""

    def aggregate_windows(group: pa.Table) -> pa.Table:
        order = np.argsort(group["at"].to_numpy())
        timestamps = group["at"].to_numpy()[order]
        boundary_indices = [0]
        while (
            close_index := timestamps.searchsorted(
                timestamps[boundary_indices[-1]] + length_us
            )
        ) < len(timestamps):
            boundary_indices.append(close_index)
        opened_at = timestamps[boundary_indices][:-1]
        closed_at = timestamps[boundary_indices][1:]
        last_indices = timestamps.searchsorted(closed_at, "right") - 1
        totals = [
            np.diff(group[name].to_numpy()[order].cumsum()[last_indices], prepend=0)
            for name in sum_columns
        ]
        key_arrays = group.select(keys).slice(0, len(closed_at)).columns
        return pa.table(
            [*key_arrays, opened_at, closed_at, *totals],
            [*keys, *_BOUNDARY_COLUMNS, *sum_columns],
        )

    boundary_columns = [col("at").alias(name) for name in _BOUNDARY_COLUMNS]
    schema = points.select(*keys, *boundary_columns, *sum_columns).schema.toNullable()
    return points.groupBy(*keys).applyInArrow(aggregate_windows, schema)


def _scan_in_chunks(
    points: DataFrame,
    keys: list[str],
    sum_columns: list[str],
    length_us: int,
    row_limit: int,
) -> DataFrame:
    per_timestamp = points.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    hops = per_timestamp.withColumn("next_deadline", col("at") + length_us)
    scanned_hops = _with_deadlines(
        hops, row_limit + 1, keys, length_us, length_us, row_limit
    )

    timestamp = col("at")
    deadline = col("deadline")
    is_first = deadline == _NO_DEADLINE
    opened_at = when(is_first, timestamp).otherwise(deadline - length_us)
    windows = scanned_hops.groupBy(*keys, opened_at.alias("opened_at")).agg(
        F.max(when(~is_first & (timestamp >= deadline), timestamp)).alias("closed_at"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    return windows.filter(col("closed_at").isNotNull())


def _get_max_rows_per_key(df: DataFrame, keys: Sequence[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _with_deadlines(
    hops: DataFrame,
    max_group_size: int,
    keys: Sequence[str],
    length_us: int,
    span_us: int,
    row_limit: int,
) -> DataFrame:
    """Add a `deadline` column with the deadline in effect when the scan reaches each hop."""
    span_us *= _SPAN_GROWTH
    if max_group_size <= row_limit or span_us > _MAX_SPAN:
        seeded_hops = hops.withColumn("deadline", lit(_NO_DEADLINE))
        return seeded_hops.groupBy(*keys).applyInArrow(
            _propagate_deadlines, seeded_hops.schema
        )

    chunk_keys = [*keys, "chunk"]
    chunk = floor_div("at", span_us)
    chunked_hops = hops.select(*keys, chunk.alias("chunk"), "at", "next_deadline")
    transitions = checkpointed(
        chunked_hops.groupBy(*chunk_keys)
        .applyInArrow(
            lambda group: _compute_chunk_transitions(group, length_us, span_us),
            chunked_hops.schema,
        )
        .drop("chunk")
    )
    initial_deadlines = (
        _with_deadlines(
            transitions,
            _get_max_rows_per_key(transitions, keys),
            keys,
            length_us,
            span_us,
            row_limit,
        )
        .groupBy(*keys, chunk.alias("chunk"))
        .agg(F.min("deadline").alias("deadline"))
    )
    seeded_hops = null_safe_join(
        hops.withColumn("chunk", chunk), initial_deadlines, chunk_keys
    )
    return seeded_hops.groupBy(*chunk_keys).applyInArrow(
        _propagate_deadlines, seeded_hops.schema
    )


def _propagate_deadlines(hops: pa.Table) -> pa.Table:
    """Replace the group's initial `deadline` with the deadline in effect at each hop."""
    hops = hops.sort_by("at")
    timestamps = hops["at"].to_numpy()
    next_deadlines = hops["next_deadline"].to_numpy()
    deadlines = np.empty_like(timestamps)
    deadline = hops["deadline"][0].as_py()
    position = 0
    while position < len(timestamps):
        boundary_index = timestamps.searchsorted(deadline)
        deadlines[position : boundary_index + 1] = deadline
        position = boundary_index + 1
        if boundary_index < len(timestamps):
            deadline = next_deadlines[boundary_index]
    return hops.drop_columns("deadline").append_column("deadline", pa.array(deadlines))


def _compute_chunk_transitions(
    hops: pa.Table, length_us: int, span_us: int
) -> pa.Table:
    """Return a chunk's possible entry hops, with `next_deadline` set to the deadline on exit."""
    hops = hops.sort_by("at")
    timestamps = hops["at"].to_numpy()
    next_deadlines = hops["next_deadline"].to_numpy()
    n_entries = min(
        timestamps.searchsorted(timestamps[0] // span_us * span_us + length_us) + 1,
        len(timestamps),
    )

    successors = timestamps.searchsorted(next_deadlines)
    successors = np.where(
        successors < len(timestamps), successors, np.arange(len(timestamps))
    )
    exit_indices = np.arange(n_entries)
    while not np.array_equal(successors[exit_indices], exit_indices):
        exit_indices = successors[exit_indices]
    exit_deadlines = next_deadlines[exit_indices]

    # Keep only the last of consecutive entries with the same exit deadline. Any scan that would
    # have entered at an earlier one falls through to it.
    run_ends = np.flatnonzero(
        np.append(exit_deadlines[1:] != exit_deadlines[:-1], True)
    )
    entry_hops = hops.take(run_ends).drop_columns("next_deadline")
    return entry_hops.append_column("next_deadline", pa.array(exit_deadlines[run_ends]))
