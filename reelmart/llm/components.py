"""Connected components of a document graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graph import connected_components
from reelmart.operators.joins import lookup
from reelmart.storage.scratch import materialize, materialize_with_count

LINKS_PER_TASK = 1_000_000


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of a (2, n) edge array and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    src, dst = endpoints.reshape(2, -1)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield pa.record_batch(
            list(local_connected_components(np.hstack(edges))), ["node", "root"]
        )


def components_of(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with the smallest reachable node id as its ``component``.

    Edges are partitioned evenly, ``LINKS_PER_TASK`` per task, so high-degree nodes cause no skew. Each task
    contracts its edges into trees, leaving the iterative algorithm to merge only trees that overlap across tasks.
    """
    materialized_df, num_edges = materialize_with_count(edges_df.select("a", "b"))
    num_tasks = max(math.ceil(num_edges / LINKS_PER_TASK), 1)
    trees_df = materialize(
        materialized_df.repartition(num_tasks).mapInArrow(
            _contract_partition, "node BIGINT, root BIGINT"
        )
    )
    if num_tasks == 1:
        return trees_df.toDF("node", "component")
    min_roots_df = materialize(
        trees_df.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    root_edges_df = (
        lookup(trees_df, min_roots_df, "node")
        .filter("root <> lowest")
        .selectExpr("root AS a", "lowest AS b")
    )
    merged_df = connected_components(root_edges_df.distinct()).selectExpr(
        "node AS lowest", "component"
    )
    return materialize(
        lookup(min_roots_df, merged_df, "lowest").selectExpr(
            "node", "coalesce(component, lowest) AS component"
        )
    )
