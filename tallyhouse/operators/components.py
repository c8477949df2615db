"""Connected components by alternating star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations. Between
iterations each task contracts its own edges locally, which saves several iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join
from tallyhouse.workspace import checkpoint, checkpoint_to_parquet

EDGES_PER_TASK = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with its ``component`` (the smallest node in it) and ``component_size``.

    ``nodes`` has one column of distinct values, returned as ``node``. ``edges`` has two columns
    of the same type; direction, duplicate edges and self-loops are ignored.
    """
    labels = component_labels(edges).toDF("high", "low")
    sizes = labels.groupBy("low").agg((F.count("*") + 1).alias("component_size"))
    leaves = lookup_join(
        labels, sizes, ["low"], rows_per_key="component_size", spread_by=["high"]
    )
    members = leaves.unionByName(sizes.withColumn("high", F.col("low")))
    return (
        nodes.toDF("node")
        .join(members.withColumnRenamed("high", "node"), "node", "left")
        .select(
            "node",
            F.coalesce("low", "node").alias("component"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def component_labels(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node reachable from it as ``component``."""
    edges = _merge_within_tasks(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        # A regular checkpoint would carry over Spark's size estimate, which every join squares.
        edges = checkpoint_to_parquet(_large_star(edges))
        edges = _merge_within_tasks(_small_star(edges))
    return edges.toDF("node", "component")


def find_component_roots(count: int, ends: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of the nodes 0 to ``count`` - 1.

    ``ends`` holds the edge endpoints in two rows, with one column per edge.
    """
    roots = np.arange(count)
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        ends = roots[ends]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its ``high`` endpoint to its ``low`` endpoint."""
    return (
        edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    )


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Replace each block of ``EDGES_PER_TASK`` edges with stars that connect the same nodes."""
    block_size = EDGES_PER_TASK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_size:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    edges = checkpoint(edges)
    num_partitions = edges.count() // block_size + 1
    return checkpoint(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)
    )


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns).to_numpy(zero_copy_only=False)
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), endpoint_indices.reshape(2, -1))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], schema=edges.schema)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Emit every edge twice, once with each endpoint as ``node``."""
    return edges.withColumn("node", F.explode(F.array("high", "low")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    nodes = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.min("low").alias("least"), F.count("*").alias("n"))
    )
    return nodes.filter((F.col("least") < F.col("node")) & (F.col("n") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node_stats = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
        .withColumnRenamed("node", "low")
    )
    joined = lookup_join(
        edges, node_stats, ["low"], rows_per_key="degree", spread_by=["high"]
    )
    return joined.select("high", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    joined = lookup_join(
        edges, node_stats, ["high"], rows_per_key="degree", spread_by=["low"]
    )
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(source.alias("high"), F.col("least").alias("low")).distinct()
