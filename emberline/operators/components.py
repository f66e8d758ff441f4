"""Distributed connected components for graphs too large and skewed for a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from emberline.operators.skew import join_summary
from emberline.sources.scratch import checkpoint_rows

MAX_CHUNK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_chunk_edges: int = MAX_CHUNK_EDGES, level: int = 0
) -> DataFrame:
    """Label each `node` in `edges` with a `component`, the id of a representative node.

    Edges are `(scope, a, b)`, all 64-bit integers, and nodes are connected only within a scope.
    Chunks of edges are contracted into star graphs, first within the input partitions and again
    after rebalancing by scope. This fully resolves any scope whose stars fit in one chunk. For the
    rest, roots that share a node form a much smaller graph, which is solved recursively.
    """

    def contract_to_stars(df: DataFrame) -> DataFrame:
        # Sort the edges so that the output is deterministic across task retries.
        sorted_df = df.toDF("scope", "a", "b").sortWithinPartitions("scope", "a", "b")
        contract_fn = _make_contraction_task(max_chunk_edges, level)
        return sorted_df.mapInArrow(contract_fn, "scope long, node long, root long")

    local_stars_df = contract_to_stars(edges.select("scope", "a", "b"))
    stars_df = checkpoint_rows(
        contract_to_stars(local_stars_df.hint("rebalance", "scope"))
    )
    # A node has one row for each chunk that it appeared in.
    stars_df = stars_df.withColumn(
        "component", F.min("root").over(Window.partitionBy("node"))
    )
    labels_df = stars_df.select("node", "component").distinct()
    root_edges_df = stars_df.where("root != component").selectExpr(
        "scope", "root a", "component b"
    )
    if root_edges_df.isEmpty():
        return labels_df
    root_labels_df = connected_components(
        root_edges_df.distinct(), max_chunk_edges, level + 1
    )
    return join_summary(
        labels_df, root_labels_df.toDF("component", "merged"), ["component"], "left"
    ).select("node", coalesce("merged", "component").alias("component"))


def spanning_forest(
    edges: DataFrame, max_chunk_edges: int = MAX_CHUNK_EDGES
) -> DataFrame:
    """Reduce `(scope, a, b, weight_a, weight_b)` edges within partitions, preserving connectivity.

    Each chunk emits one row per node `a`, with the total `weight` of its neighbours in that chunk.
    """
    contract_fn = _make_contraction_task(max_chunk_edges, level=0)
    stars_df = edges.mapInArrow(
        contract_fn, "scope long, node long, root long, weight long"
    )
    return stars_df.toDF("scope", "a", "b", "weight")


def _make_contraction_task(max_chunk_edges: int, level: int):
    """Build the `mapInArrow` function as a closure, so executors don't need this package installed."""
    # An odd multiplier permutes the ids. Choosing roots in a different order at each level shrinks
    # long chains by a constant factor instead of one node at a time.
    hash_multiplier = np.uint64(pow(0x9E3779B97F4A7C15, level + 1, 2**64))

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        _, first_indices, node_indices = np.unique(
            endpoints.view(np.uint64) * hash_multiplier,
            return_index=True,
            return_inverse=True,
        )
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(first_indices))
        while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
            np.minimum.at(
                parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        scopes = chunk["scope"].to_numpy()[first_indices % len(chunk)]
        nodes = endpoints[first_indices]
        stars = {"scope": scopes, "node": nodes, "root": nodes[parent]}
        if "weight_a" in chunk.column_names:
            neighbour_weights = np.concatenate(
                [chunk["weight_b"].to_numpy(), chunk["weight_a"].to_numpy()]
            )
            stars["weight"] = np.bincount(node_indices, neighbour_weights).astype(
                np.int64
            )
        return pa.record_batch(stars)

    def contract_partition(batches):
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= max_chunk_edges:
                yield contract_chunk(buffer[:max_chunk_edges])
                buffer = buffer[max_chunk_edges:]
        if buffer is not None and len(buffer):
            yield contract_chunk(buffer)

    return contract_partition
