"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    sort_array,
    struct,
)

from sensorweir.operators.joins import lookup_join
from sensorweir.session import checkpointed

EDGE_SCHEMA = "node bigint, other bigint"
EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each `node` with the minimum node ID in its component as `root`.

    `edges` must match `EDGE_SCHEMA`. Each iteration partitions the edges by node and contracts them
    in bounded batches. If a node gets different roots in different batches, edges between those
    roots form a smaller graph for the next iteration. The result does not depend on partitioning,
    so Spark is free to split skewed nodes. Partitions are sorted on both columns so that a retried
    task contracts the same batches.
    """
    roots, min_root = None, col("roots")[0]
    while roots is None or not edges.isEmpty():
        reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
        partitioned_edges = (
            edges.select(inline(array(struct("node", "other"), reverse_edge)))
            .hint("rebalance", "node")
            .sortWithinPartitions("node", "other")
        )
        contracted = checkpointed(
            partitioned_edges.mapInArrow(
                lambda batches: contract_to_stars(batches, links_at_once), EDGE_SCHEMA
            )
            .groupBy("node")
            .agg(sort_array(collect_set("other")).alias("roots"))
        )
        if roots is None:
            roots = contracted.select("node", min_root.alias("root"))
        else:
            root_updates = contracted.select(
                col("node").alias("root"), min_root.alias("new_root")
            )
            joined = lookup_join(roots, root_updates, ["root"], "left")
            roots = joined.select("node", coalesce("new_root", "root").alias("root"))
        edges = (
            contracted.select(explode("roots").alias("node"), min_root.alias("other"))
            .filter(col("node") != col("other"))
            .distinct()
        )
    return roots


def contract_to_stars(
    edge_batches: Iterable[pa.RecordBatch], links_at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to its component's minimum per batch, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in edge_batches:
        for start in range(0, len(batch), links_at_once):
            buffer.append(batch.slice(start, links_at_once))
            buffered_rows += len(buffer[-1])
            if buffered_rows >= links_at_once:
                yield _contract_batch(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _contract_batch(pa.concat_batches(buffer))


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, node_indices = np.unique(np.concatenate(edges.columns), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "other": nodes[parent]})
