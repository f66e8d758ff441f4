"""Connected components using only DataFrame operations, for nodes of any orderable type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from emberline.operators.skew import join_summary
from emberline.sources.scratch import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-isolated node in the edge list `(a, b)`.

    A component is identified by one of its nodes. Each step contracts every node into the node with
    the lowest hash among itself and its neighbours. Rehashing at each step removes a constant
    fraction of the nodes, even on a long chain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Edges of high-degree nodes are partially aggregated before the
    shuffle and joined in slices to limit skew. Every step is checkpointed.
    """
    edges = _normalize_edges(edges.select("a", "b"))
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    mappings = []
    while not edges.isEmpty():
        endpoints = explode(array("a", "b")).alias("node")
        min_rank = least(
            _hash_rank("a", len(mappings)), _hash_rank("b", len(mappings))
        ).alias("lowest")
        mapping = edges.select(endpoints, min_rank).groupBy("node")
        mapping = checkpoint_rows(
            mapping.agg(F.min("lowest")["node"].alias("component"))
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    for i, mapping in enumerate(reversed(mappings)):
        labels = _relabel_nodes(mapping, "component", labels) if i else mapping
    return labels


def _hash_rank(column: str, step: int) -> Column:
    return struct(xxhash64(lit(step), column).alias("rank"), col(column).alias("node"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint, then deduplicate as undirected edges."""
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint_rows(canonical_edges.distinct())


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_summary(df, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)
