"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring principle.

The bits are partitioned into a ring of m segments. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, VLDB 2018). The longest chain with a threshold of 0 is the
bucket key. Longer chains prune the candidate pairs in each bucket before the full distance check.

Oversized buckets are split recursively instead of being searched. The bits that vary within such a
bucket form a new ring, to which the same principle applies, so no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from sensorweir.llm.batches import records
from sensorweir.llm.components import EDGE_SCHEMA, contract_to_stars
from sensorweir.llm.dataflow import salted_join_groups, materialize

_ENTRY_SCHEMA = (
    "fingerprint bigint, bucket struct<bits bigint, start bigint, key bigint>"
)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) between distinct `fingerprint` values.

    Two fingerprints are connected if and only if there is a path between them in which each step
    has a Hamming distance of at most `max_distance`.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    ring = _Ring(max_distance, 2 * max_distance + 1)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    is_oversized = (col("size") > max_bucket_size) & (
        bit_count("varying") >= ring.segments
    )

    edge_dfs = []
    pending_df = fingerprints.select(
        "fingerprint", lit(-1).cast("bigint").alias("varying")
    )
    while True:
        entries_df = materialize(pending_df.mapInArrow(ring.entries, _ENTRY_SCHEMA))
        bucket_stats_df = entries_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        buckets_df = materialize(bucket_stats_df.filter(col("size") > 1))
        joined_df = salted_join_groups(entries_df, buckets_df, "bucket")
        # Sort so that a retried task produces the same edges.
        grouped_df = (
            joined_df.filter(~is_oversized)
            .groupBy("bucket")
            .agg(sort_array(collect_list("fingerprint")))
            .sortWithinPartitions("bucket")
        )
        edge_dfs.append(
            grouped_df.mapInArrow(
                lambda batches: contract_to_stars(ring.links(batches)), EDGE_SCHEMA
            )
        )
        if buckets_df.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pending_df = (
            joined_df.filter(is_oversized).select("fingerprint", "varying").distinct()
        )


@dataclass(frozen=True)
class _Ring:
    max_distance: int
    segments: int

    @property
    def budgets(self) -> list[int]:
        """The Hamming distance threshold for each chain length, from 1 segment to the full ring."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one bucket per start segment."""
        for batch in batches:
            fingerprints, varying_bits = (column.to_numpy() for column in batch.columns)
            chain_masks, ring_ids = self._chains(varying_bits)
            for start in range(self.segments):
                key = fingerprints & (
                    ~varying_bits
                    | chain_masks[ring_ids, start, self.budgets.count(0) - 1]
                )
                bucket = records(
                    bits=varying_bits, start=np.full_like(varying_bits, start), key=key
                )
                yield pa.record_batch({"fingerprint": fingerprints, "bucket": bucket})

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare all pairs within each bucket and yield those that meet every chain threshold."""
        for bucket, members in (batch.columns for batch in batches):
            fingerprints = members.flatten().to_numpy()
            sizes = members.value_lengths().to_numpy()
            chain_masks, ring_ids = self._chains(bucket.field("bits").to_numpy())
            chain_masks = chain_masks[ring_ids, bucket.field("start").to_numpy()]
            bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(sizes)
            left = np.arange(len(fingerprints))
            for offset in range(1, sizes.max(initial=0)):
                candidates = left = left[left + offset < ends[bucket_ids[left]]]
                for chain_idx in range(self.budgets.count(0), self.segments):
                    diff_bits = (
                        fingerprints[candidates] ^ fingerprints[candidates + offset]
                    )
                    chain_diff = (
                        diff_bits & chain_masks[bucket_ids[candidates], chain_idx]
                    ).view(np.uint64)
                    candidates = candidates[
                        np.bitwise_count(chain_diff) <= self.budgets[chain_idx]
                    ]
                edges = {
                    "node": fingerprints[candidates],
                    "other": fingerprints[candidates + offset],
                }
                yield pa.record_batch(edges)

    def _chains(self, varying_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bit masks by ring, start segment and chain length, and each input's ring index."""
        unique_bits, ring_ids = np.unique(varying_bits, return_inverse=True)
        masks = np.zeros((len(unique_bits), self.segments, self.segments), np.uint64)
        for ring_id, ring_bits in enumerate(unique_bits.tolist()):
            bit_masks = [1 << bit for bit in range(64) if ring_bits >> bit & 1]
            segment_masks = [
                sum(bit_masks[i :: self.segments]) for i in range(self.segments)
            ]
            for start in range(self.segments):
                masks[ring_id, start] = list(
                    accumulate(segment_masks[start:] + segment_masks[:start])
                )
        return masks.view(np.int64), ring_ids
