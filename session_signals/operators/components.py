"""Connected components of a graph that may have long paths and high-degree nodes.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path length.
Before each iteration, every task runs union-find on its local batches of edges, which eliminates
most iterations.

An edge points from ``child`` to the smaller ``parent``. Nodes are strings or integers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from session_signals.operators.skew import join_lookup
from session_signals.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each node to its component's smallest node, which itself has no row."""
    edges = materialize_to_parquet(
        _compress_paths_per_batch(edges.distinct()).distinct()
    )
    while not _has_converged(edges):
        edges = _small_star(materialize_to_parquet(_large_star(edges)))
        edges = materialize_to_parquet(_compress_paths_per_batch(edges).distinct())
    return edges


def _compress_paths_per_batch(edges: DataFrame) -> DataFrame:
    """Within each Arrow batch, point every node directly at the smallest node connected to it."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node: str, parents: dict[str, str]) -> str:
            path = []
            while node in parents:
                path.append(node)
                node = parents[node]
            parents.update(dict.fromkeys(path, node))
            return node

        for batch in batches:
            parents = {}
            for edge in zip(batch["child"].to_pylist(), batch["parent"].to_pylist()):
                min_root, max_root = sorted(find_root(node, parents) for node in edge)
                if min_root != max_root:
                    parents[max_root] = min_root
            children = list(parents)
            roots = [find_root(child, parents) for child in children]
            yield pa.record_batch(
                {"child": children, "parent": roots}, schema=batch.schema
            )

    # Sort for determinism: a retried task must form the same batches, and so emit the same edges.
    sorted_edges = edges.select("child", "parent").sortWithinPartitions(
        "parent", "child"
    )
    return sorted_edges.mapInArrow(compress_batches, sorted_edges.schema)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree, its parent count, and the minimum of itself and its parents."""
    return (
        edges.select(explode(array("child", "parent")).alias("node"), "parent")
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            count_if(col("parent") != col("node")).alias("parents"),
            F.min("parent").alias("least"),
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    return (
        _compute_node_stats(edges)
        .where((col("parents") > 0) & (col("degree") > 1))
        .isEmpty()
    )


def _with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
    lookup = _compute_node_stats(edges).select(
        col("node").alias(join_key), "degree", "least"
    )
    return join_lookup(edges, lookup, join_key, weight="degree")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    reparented = _with_min_neighbor(edges, "parent").select(
        "child", col("least").alias("parent")
    )
    return reparented.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        _with_min_neighbor(edges, "child")
        .select(new_child.alias("child"), col("least").alias("parent"))
        .distinct()
    )
