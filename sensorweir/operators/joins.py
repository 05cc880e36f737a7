"""Join helpers: null-safe keys, size-based broadcasts, scan pruning and range aggregation."""

from collections.abc import Callable, Mapping, Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    when,
)

from sensorweir.functions.columns import ColumnOrName
from sensorweir.functions.numbers import ceil_div, floor_div

# An aggregate that gives the same result when applied to its own partial results.
Combiner = Callable[[ColumnOrName], Column]

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
_NUM_SALTS = 16
_MAX_LISTED_VALUES = 10_000
_MAX_LISTED_RANGES = 256

_BLOCK_BITS = 4
_BLOCK_LEVELS = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Apply `null_safe_join` to a large, possibly skewed DataFrame and a much smaller `lookup`.

    The lookup's size is estimated eagerly, so it should be materialized or checkpointed. A small
    lookup is broadcast to avoid shuffling `rows`. Otherwise it is replicated once per salt, and
    `rows` is salted by partition ID, which spreads even identical rows across tasks.
    """
    return make_lookup_joiner(lookup, keys, how)(rows)


def make_lookup_joiner(
    lookup: DataFrame, keys: Sequence[str], how="inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup_join` function, estimating the lookup's size only once."""
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

    def join(rows: DataFrame) -> DataFrame:
        if size_bytes <= BROADCAST_LIMIT_BYTES:
            return null_safe_join(rows, broadcast(lookup), keys, how)
        salted_rows = rows.withColumn(
            "_salt", pmod(spark_partition_id(), lit(_NUM_SALTS))
        )
        salted_lookup = lookup.withColumn(
            "_salt", explode(lit(list(range(_NUM_SALTS))))
        )
        return null_safe_join(
            salted_rows, salted_lookup.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")

    return join


def build_pruning_predicate(rows: DataFrame, column: str) -> Column:
    """Build a literal scan-pruning predicate that matches every value of `column` in `rows`."""
    return (
        build_overlap_predicate(rows.select(column), column, column)
        | col(column).isNull()
    )


def build_overlap_predicate(values: DataFrame, first: str, last: str) -> Column:
    """Build a literal predicate for rows whose range [`first`, `last`] contains any of `values`.

    Values must be integers or dates. They are covered by a bounded number of ranges that exclude
    the widest gaps, so one old outlier does not force a scan of everything in between.
    """
    ((column, dtype),) = values.dtypes
    number = unix_date(column) if dtype == "date" else col(column)
    format_literal = ("date_from_unix_date({})" if dtype == "date" else "{}").format
    conditions = [
        f"`{first}` <= {format_literal(high)} AND `{last}` >= {format_literal(low)}"
        for low, high in _covering_ranges(values.dropna(), number.cast("bigint"))
    ]
    return expr(" OR ".join(conditions) or "false")


def _covering_ranges(values: DataFrame, number: Column) -> list[tuple[int, int]]:
    """Return inclusive ranges covering all values, using blocks if there are too many to collect."""
    for shift in range(0, 64, _BLOCK_BITS):
        block_rows = (
            values.select(shiftright(number, shift))
            .distinct()
            .take(_MAX_LISTED_VALUES + 1)
        )
        if len(block_rows) <= _MAX_LISTED_VALUES:
            break
    blocks = sorted(block for (block,) in block_rows)
    gaps = [
        (next_block - block, block, next_block)
        for block, next_block in pairwise(blocks)
    ]
    widest_gaps = sorted(
        gap[1:] for gap in nlargest(_MAX_LISTED_RANGES - 1, gaps) if gap[0] > 1
    )
    bounds = [*blocks[:1], *chain.from_iterable(widest_gaps), *blocks[-1:]]
    return [
        (low << shift, (high + 1 << shift) - 1)
        for low, high in zip(bounds[::2], bounds[1::2])
    ]


def join_range_totals(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregations: Mapping[str, Combiner],
) -> DataFrame:
    """Join each range to partial aggregates that together cover each of its points exactly once.

    A range covers points with matching keys and `range_start <= position_col < range_end`. Points
    are pre-aggregated into aligned blocks of 1, 16, 256, ... positions, and each range is
    decomposed into a few such blocks. The result is an equi-join on blocks, so its cost stays
    linear regardless of range length, range overlap or the number of points per key.
    """
    block_aggregates = _block_totals(points, keys, position_col, aggregations)
    range_blocks = _decompose_ranges(
        ranges.filter(col("range_start") < col("range_end"))
    )
    return range_blocks.join(block_aggregates, [*keys, "_level", "_block"]).drop(
        "_level", "_block"
    )


def _block_width(level: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), level * _BLOCK_BITS)


def _block_totals(
    points: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregations: Mapping[str, Combiner],
) -> DataFrame:
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]

    def roll_up(blocks: DataFrame, level_offsets: Sequence[int]) -> DataFrame:
        exploded = blocks.withColumn("_steps", explode(lit(list(level_offsets))))
        return exploded.groupBy(
            *keys,
            (col("_level") + col("_steps")).alias("_level"),
            floor_div("_block", _block_width(col("_steps"))).alias("_block"),
        ).agg(*agg_exprs)

    leaf_blocks = points.select(
        *keys, lit(0).alias("_level"), col(position_col).alias("_block"), *aggregations
    )
    level_one_blocks = roll_up(leaf_blocks, [1])
    return leaf_blocks.unionByName(roll_up(level_one_blocks, range(_BLOCK_LEVELS - 1)))


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Return, per range and level, the fully contained blocks whose parent is not contained."""
    fan_out = 1 << _BLOCK_BITS
    first, end = col("_first"), col("_end")

    def enumerate_blocks(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    width = _block_width(col("_level"))
    ranges_by_level = (
        ranges.withColumn("_level", explode(lit(list(range(_BLOCK_LEVELS)))))
        .withColumn("_first", ceil_div("range_start", width))
        .withColumn("_end", floor_div("range_end", width))
        .filter(first < end)
    )
    aligned_start = least(ceil_div(first, fan_out) * fan_out, end)
    aligned_end = greatest(floor_div(end, fan_out) * fan_out, aligned_start)
    block_ids = concat(
        enumerate_blocks(first, aligned_start), enumerate_blocks(aligned_end, end)
    )
    return ranges_by_level.withColumn("_block", explode(block_ids)).drop(
        "_first", "_end"
    )
