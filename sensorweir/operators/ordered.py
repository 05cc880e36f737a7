"""Window operations that stay parallel under heavy key skew.

`Window.partitionBy(key)` sends all rows of a key to one task. These operators split a key's rows
into chunks of consecutive positions and evaluate windows per chunk. Cross-chunk state is computed
from one or two summary rows per chunk. The results match those of a regular window.

Callers must first merge rows with the same position wherever duplicates can accumulate. Chunk size
is then bounded by the chunk width, and a key's summary by the number of chunks it spans, regardless
of data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from sensorweir.functions.clock import (
    to_micros,
    micros_between,
    periods_since_epoch,
    shift_time,
)
from sensorweir.functions.columns import ColumnOrName, as_column
from sensorweir.functions.numbers import floor_div
from sensorweir.operators.joins import Combiner, null_safe_join
from sensorweir.session import checkpointed

_CHUNK_COLUMN = "_chunk"
_BOUNDARY_COLUMN = "_borrowed"

# For a time-bounded lead/lag, chunks are N times the maximum offset, so about 1 in N rows is replicated.
_CHUNK_WIDTH_FACTOR = 5


@dataclass(frozen=True)
class Ordering:
    """A window definition partitioned by `keys` and ordered by non-null `position`, then `ties`.

    `chunk` computes the chunk ID and must be non-decreasing in `position`.
    """

    keys: Sequence[str]
    position: str
    chunk: Column
    ties: Sequence[str] = ()

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        ts_col: str,
        chunk_width: timedelta,
        ties: Sequence[str] = (),
    ) -> "Ordering":
        return cls(keys, ts_col, periods_since_epoch(ts_col, chunk_width), ties)

    @classmethod
    def by_number(
        cls, keys: Sequence[str], position_col: str, chunk_width: int
    ) -> "Ordering":
        return cls(keys, position_col, floor_div(position_col, chunk_width))

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, _CHUNK_COLUMN]

    @property
    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(self.position, *self.ties)

    @property
    def across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)

    def chunked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_CHUNK_COLUMN, self.chunk)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def get_max_timestamp(df: DataFrame, ts_col: str) -> Column:
    """Eagerly compute the maximum of `ts_col` and return it as a literal column."""
    max_micros = df.agg(unix_micros(F.max(ts_col))).first()[0]
    return timestamp_micros(lit(max_micros).cast("bigint"))


def with_lead(df: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """Add each named column with the value of its source column in the key's next row."""
    return _with_neighbour(df, ordering, columns, step=1)


def with_lag(df: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """Add each named column with the value of its source column in the key's previous row."""
    return _with_neighbour(df, ordering, columns, step=-1)


def with_neighbour_within(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_offset: timedelta,
    **columns: str,
) -> DataFrame:
    """Add `lead` columns for a positive `max_offset`, or `lag` columns for a negative one.

    Values are null if the adjacent row is more than `abs(max_offset)` away. Rows near a chunk
    boundary are replicated to the adjacent chunk, so only one shuffle is needed.
    """
    chunk_width = abs(max_offset) * _CHUNK_WIDTH_FACTOR
    ordering = Ordering.by_time(keys, ts_col, chunk_width)
    step = 1 if max_offset > timedelta(0) else -1

    def get_adjacent(source: str) -> Column:
        return lead(source, step).over(ordering.within_chunk)

    is_in_range = F.abs(micros_between(ts_col, get_adjacent(ts_col))) <= to_micros(
        abs(max_offset)
    )
    target_chunks = sequence(
        ordering.chunk,
        periods_since_epoch(shift_time(ts_col, -max_offset), chunk_width),
    )
    return (
        df.withColumn(_CHUNK_COLUMN, explode(target_chunks))
        .withColumns(
            {
                name: when(is_in_range, get_adjacent(src))
                for name, src in columns.items()
            }
        )
        .filter(col(_CHUNK_COLUMN) == ordering.chunk)
        .drop(_CHUNK_COLUMN)
    )


def with_running_aggregate(
    df: DataFrame, ordering: Ordering, agg_func: Combiner, **columns: ColumnOrName
) -> DataFrame:
    """Add each named column as the running sum, minimum or maximum of its source column."""
    chunked = ordering.chunked(df).withColumns(
        {name: as_column(source) for name, source in columns.items()}
    )

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_func(name).over(window) for name in columns}

    chunk_aggregates = chunked.groupBy(*ordering.chunk_keys).agg(
        *[agg_func(c).alias(c) for c in columns]
    )
    boundary_rows = chunk_aggregates.withColumns(
        build_window_exprs(before(ordering.across_chunks))
    )
    return _evaluate_chunk_windows(
        chunked, boundary_rows, build_window_exprs(so_far(ordering.within_chunk))
    )


def with_group_aggregate(
    df: DataFrame,
    ordering: Ordering,
    agg_func: Combiner,
    source: DataFrame,
    **columns: ColumnOrName,
) -> DataFrame:
    """Add each named column as an aggregate over all of the key's rows in `source`.

    `source` must have a row in every chunk present in `df`. The aggregate is replicated per chunk,
    which avoids a hot key when it is joined back.
    """
    key_window = Window.partitionBy(*ordering.keys)
    group_aggregates = (
        ordering.chunked(source)
        .groupBy(*ordering.chunk_keys)
        .agg(*[agg_func(column).alias(name) for name, column in columns.items()])
        .withColumns({name: agg_func(name).over(key_window) for name in columns})
    )
    return null_safe_join(
        ordering.chunked(df), group_aggregates, ordering.chunk_keys
    ).drop(_CHUNK_COLUMN)


def forward_fill(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Replace each null in `columns` with the last preceding non-null value for the same key."""
    chunked = ordering.chunked(df)
    sort_key = struct(ordering.position, *ordering.ties)

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: last(name, ignorenulls=True).over(so_far(window)) for name in columns
        }

    has_value = greatest(lit(False), *[col(name).isNotNull() for name in columns])
    chunk_ends = (
        chunked.filter(has_value)
        .groupBy(*ordering.chunk_keys)
        .agg(*[max_by(c, when(col(c).isNotNull(), sort_key)).alias(c) for c in columns])
        .withColumn("_at_end", lit(True))
    )
    chunk_starts = chunked.select(
        *ordering.chunk_keys, lit(False).alias("_at_end")
    ).distinct()
    boundary_rows = (
        chunk_ends.unionByName(chunk_starts, allowMissingColumns=True)
        .withColumns(
            build_window_exprs(ordering.across_chunks.orderBy(_CHUNK_COLUMN, "_at_end"))
        )
        .filter(~col("_at_end"))
        .drop("_at_end")
    )
    return _evaluate_chunk_windows(
        chunked, boundary_rows, build_window_exprs(ordering.within_chunk)
    )


def runs(
    df: DataFrame,
    ordering: Ordering,
    state_col: str,
    aggregations: Mapping[str, Combiner],
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal `state_col`, at most `max_gap` apart, into one run.

    Positions must be timestamps that are unique within a key. Each output row has the keys,
    `state_col`, the `aggregations`, `first_ts`, `last_ts` and `next_ts` (the timestamp of the
    first row after the run, if any).
    """
    keys, ts_col = ordering.keys, ordering.position

    def merge_intervals(
        intervals: DataFrame, group_keys: Sequence[str], can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("first_ts")
        is_same_run = can_merge & (lag(state_col).over(window) == col(state_col))
        if max_gap is not None:
            gap = micros_between(lag("last_ts").over(window), "first_ts")
            is_same_run &= gap <= to_micros(max_gap)
        flagged = intervals.withColumns(
            {
                "_starts": when(is_same_run, 0).otherwise(1),
                "next_ts": coalesce("next_ts", lead("first_ts").over(window)),
            }
        )
        numbered = flagged.withColumn("_run", F.sum("_starts").over(so_far(window)))
        return numbered.groupBy(*group_keys, "_run", state_col).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            max_by("next_ts", "last_ts").alias("next_ts"),
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
        )

    points = ordering.chunked(df).withColumns(
        {
            "first_ts": col(ts_col),
            "last_ts": col(ts_col),
            "next_ts": lit(None).cast("timestamp"),
        }
    )
    partial_runs = merge_intervals(points, ordering.chunk_keys, can_merge=lit(True))

    # Only a chunk's first and last runs can cross a chunk boundary. A null `_lane` puts these in
    # one window partition per key, while interior runs stay partitioned by chunk.
    is_interior = (col("_run") > 1) & col("next_ts").isNotNull()
    tagged_runs = partial_runs.withColumn(
        "_lane", when(is_interior, col(_CHUNK_COLUMN))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_ts")
    crosses_chunks = lag(_CHUNK_COLUMN).over(merge_window) != col(_CHUNK_COLUMN)
    return merge_intervals(
        tagged_runs, [*keys, "_lane"], can_merge=crosses_chunks
    ).drop("_lane", "_run")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a per-key `row_number` for any total order, using a range-partitioned sort.

    Each partition numbers its own rows, offset by the key's row count in earlier partitions. The
    sort is checkpointed because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = checkpointed(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_rows").over(
        before(Window.partitionBy(*keys).orderBy("_slice"))
    )
    offset = coalesce(preceding_count, lit(0)) + 1 - col("_first_row")
    partition_offsets = (
        indexed_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .select(*keys, "_slice", offset.alias("_shift"))
    )
    return (
        null_safe_join(indexed_df, partition_offsets, [*keys, "_slice"])
        .withColumn(output_col, col("_row") + col("_shift"))
        .drop("_slice", "_row", "_shift")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _with_neighbour(
    df: DataFrame, ordering: Ordering, columns: Mapping[str, str], step: int
) -> DataFrame:
    """Compute lead or lag by copying each chunk's boundary row to the adjacent non-empty chunk."""
    position_col = ordering.position
    boundary_agg, boundary_agg_by = (F.min, min_by) if step > 0 else (F.max, max_by)
    value_cols = sorted(set(columns.values()) - {position_col})
    if value_cols and ordering.ties:
        raise ValueError(
            "with tied positions, only the position can be taken from a neighbour"
        )
    chunked = ordering.chunked(df)
    boundary_rows = (
        chunked.groupBy(*ordering.chunk_keys)
        .agg(
            boundary_agg(position_col).alias(position_col),
            *[boundary_agg_by(c, position_col).alias(c) for c in value_cols],
        )
        .withColumn(
            _CHUNK_COLUMN, lag(_CHUNK_COLUMN, step).over(ordering.across_chunks)
        )
        .filter(col(_CHUNK_COLUMN).isNotNull())
    )
    chunk_window = ordering.within_chunk
    return _evaluate_chunk_windows(
        chunked,
        boundary_rows,
        {name: lead(src, step).over(chunk_window) for name, src in columns.items()},
    )


def _evaluate_chunk_windows(
    chunked: DataFrame, boundary_rows: DataFrame, window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate windows per chunk with temporary boundary rows; those with a null position sort first."""
    combined = chunked.withColumn(_BOUNDARY_COLUMN, lit(False)).unionByName(
        boundary_rows.withColumn(_BOUNDARY_COLUMN, lit(True)), allowMissingColumns=True
    )
    return (
        combined.withColumns(dict(window_exprs))
        .filter(~col(_BOUNDARY_COLUMN))
        .drop(_CHUNK_COLUMN, _BOUNDARY_COLUMN)
    )
