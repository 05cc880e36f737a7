"""Interleave sources so that every prefix of the mixture tracks their target weights.

Uses proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996): block k of a source
with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w), and each slot
takes the released block with the earliest deadline. No source deviates from its target by a full
block.

With integer weights the schedule is periodic, so only one period is computed and each document's
position is derived from its rank within its source.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sensorweir.functions.numbers import ceil_div, floor_div
from sensorweir.llm.columns import constant_array
from sensorweir.llm.dataflow import GROUPS_PER_PARTITION, get_shuffle_partitions
from sensorweir.operators.joins import null_safe_join

Weights = Mapping[str | None, float]

# Together these bound the schedule period and every table collected or broadcast in this module.
MAX_SOURCES = 100_000
WEIGHT_RESOLUTION = 100_000

SCHEDULE_COLUMNS = ("position", "slot", "release", "deadline", "epoch")


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size_exponent: float = 0.5,
    total_docs: int | None = None,
    block_docs: int = 4,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Schedule documents into a weighted mixture of `total_docs` (default: the input row count).

    `weights` is keyed by `source`, and omitted sources get zero weight. By default, a source's
    weight is its document count raised to `size_exponent`. Each source is shuffled by a seeded hash
    of the `shuffle_by` columns and sampled in blocks of `block_docs`, restarting when exhausted.

    Returns one row each time a document is sampled, with its `position` in the mixture, its block's
    `slot`, `release` and `deadline`, and its source's `epoch`, all zero-based. An unsampled
    document gets one row with nulls in these columns. Existing output columns are replaced.

    A null source is treated as its own source, and duplicate rows are separate documents. A row
    with a null in `shuffle_by` is shuffled by its full content. Other rows with equal `shuffle_by`
    values are ranked in one task, so add columns if that causes skew. Texts pass through unchanged,
    whether null, empty or very long, and empty input returns no rows.
    """
    docs = docs.drop(*SCHEDULE_COLUMNS)
    has_null_key = greatest(lit(False), *map(isnull, shuffle_by))
    source_stats_df = docs.groupBy(_source()).agg(
        count("*").alias("size"), bool_or(has_null_key).alias("has_unnamed")
    )
    source_stats = source_stats_df.orderBy("source").take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")
    source_names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    if weights is None:
        weights = {row.source: row.size**size_exponent for row in source_stats}
    int_weights = to_integer_weights([weights.get(name, 0) for name in source_names])
    slots = assign_pfair_slots(int_weights)
    mixture_size = sum(sizes) if total_docs is None else total_docs
    sampling_plan = {
        "size": sizes,
        "share": int_weights,
        "shares_before": [*accumulate(int_weights, initial=0)][:-1],
        "draws": [
            _count_draws(source_slots, sum(int_weights), mixture_size, block_docs)
            for source_slots in slots
        ],
    }
    hash_inputs = [lit(seed), *shuffle_by]
    if any(row.has_unnamed for row in source_stats):
        # Null inputs don't affect the hash, so this check only avoids scanning the text of tables
        # without null keys.
        hash_inputs.append(when(has_null_key, struct("*").cast("string")))
    ranked = _rank_within_source(
        docs, source_names, sampling_plan, xxhash64(*hash_inputs)
    )

    rank = col("rank")
    size = col("size")
    weight = nullif("share", lit(0))
    last_epoch = floor_div(col("draws") - 1 - rank, size)
    epochs = when(last_epoch >= 0, sequence(lit(0), last_epoch))
    draw_idx = col("epoch") * size + rank
    block = floor_div(draw_idx, block_docs)
    period = sum(int_weights)
    slot_lookup = constant_array(
        [slot for source_slots in slots for slot in source_slots], "bigint"
    )
    lookup_idx = (col("shares_before") + block % weight).cast("int")
    slot = floor_div(block, weight) * period + get(slot_lookup, lookup_idx)
    return ranked.withColumn("epoch", explode_outer(epochs)).select(
        "document.*",
        (slot * block_docs + draw_idx % block_docs).alias("position"),
        slot.alias("slot"),
        floor_div(block * period, weight).alias("release"),
        ceil_div((block + 1) * period, weight).alias("deadline"),
        "epoch",
    )


def sort_in_training_order(mixture: DataFrame) -> DataFrame:
    """Return the sampled rows from `mix_sources`, sorted by position."""
    return mixture.filter(isnotnull("position")).orderBy("position")


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert `weights` to small integers in the same ratio.

    Exact for integer weights summing to at most `WEIGHT_RESOLUTION`, otherwise approximate.
    """
    total = sum(weights)
    if weights and not (min(weights) >= 0 and 0 < total < math.inf):
        raise ValueError(
            "weights must be finite, none negative, and one present source's positive"
        )
    is_exact = total <= WEIGHT_RESOLUTION and all(
        weight == int(weight) for weight in weights
    )
    scale = 1 if is_exact else WEIGHT_RESOLUTION / total
    int_weights = [max(round(weight * scale), 1) if weight else 0 for weight in weights]
    divisor = math.gcd(*int_weights)
    return [weight // divisor for weight in int_weights]


def assign_pfair_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period. Deadline ties go to the lower source index."""
    period = sum(weights)
    slots = [[] for _ in weights]
    release_queue = [(0, source) for source, weight in enumerate(weights) if weight]
    ready_queue = []
    for slot in range(period):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        slots[source].append(slot)
        heapq.heappush(
            release_queue, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _count_draws(
    source_slots: list[int], period: int, total_docs: int, block_docs: int
) -> int:
    """Count how many of the first `total_docs` positions are assigned to a source."""
    full_slots, remaining_docs = divmod(total_docs, block_docs)
    full_periods, last_slot = divmod(full_slots, period)
    full_blocks = full_periods * len(source_slots) + bisect_left(
        source_slots, last_slot
    )
    return full_blocks * block_docs + remaining_docs * (last_slot in source_slots)


def _rank_within_source(
    docs: DataFrame,
    source_names: list[str | None],
    sampling_plan: Mapping[str, list[int]],
    shuffle_hash: Column,
) -> DataFrame:
    """Return each `document` with its source's sampling plan and its `rank` within that source.

    Documents are ordered by `shuffle_hash`. Each source's hash range is split into buckets in
    proportion to its size, so a large source is ranked across many tasks. A rank is the document
    count of the source's earlier buckets plus the position within the document's own bucket.
    """
    spark = docs.sparkSession
    sizes = sampling_plan["size"]
    docs_per_bucket = (
        sum(sizes) // (GROUPS_PER_PARTITION * get_shuffle_partitions(spark)) + 1
    )
    buckets_per_source = [-(-size // docs_per_bucket) for size in sizes]
    source_metadata = {
        **sampling_plan,
        "cells": buckets_per_source,
        "cells_before": [*accumulate(buckets_per_source, initial=0)][:-1],
        "docs_before": [*accumulate(sizes, initial=0)][:-1],
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in source_metadata.items()
    }
    sources = spark.createDataFrame(
        pa.table({"source": pa.array(source_names, pa.string()), **columns})
    )

    packed = docs.select(
        _source(),
        shiftrightunsigned(shuffle_hash, 1).alias("lot"),
        struct("*").alias("document"),
    )
    bucket = col("cells_before") + shiftright(shiftright("lot", 32) * col("cells"), 31)
    bucketed = null_safe_join(packed, broadcast(sources), ["source"]).withColumn(
        "cell", bucket.cast("int")
    )

    bucket_sizes = dict(bucketed.groupBy("cell").count().collect())
    bucket_offsets = [
        *accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(sum(buckets_per_source))),
            initial=0,
        )
    ]
    content_hash = xxhash64(col("document").cast("string"))
    rank_in_bucket = (
        row_number().over(Window.partitionBy("cell").orderBy("lot", content_hash)) - 1
    )
    global_rank = (
        get(constant_array(bucket_offsets, "bigint"), col("cell")) + rank_in_bucket
    )
    return bucketed.withColumn("rank", global_rank - col("docs_before"))
