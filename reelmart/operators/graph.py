"""Graph algorithms implemented with joins and aggregations.

Iterations are checkpointed to the shared scratch directory, which truncates lineage and limits recomputation
after executor loss to one step. To handle skew from high-degree nodes, messages are combined before each
shuffle and joins use ``lookup``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup, union_by_name
from reelmart.session import create_small_dataframe
from reelmart.storage.scratch import materialize, materialize_with_count

# BFS prunes visited members' rows once there are at most this many remaining rows per newly visited member.
_ROWS_PER_MEMBER = 16

# Below this ratio of frontier size to row count, materialize the frontier's groups so Spark can broadcast them.
_SMALL_FRONTIER_RATIO = 0.001

_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", *attribute_columns)


def _find_contraction_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``root``: its lowest-hash neighbour, or that node's lowest-hash neighbour if lower.

    The two-hop lookahead lets a hub and all its leaves converge on the same root in one iteration.
    """
    hashed_neighbour = F.struct(
        F.xxhash64(F.lit(seed), "other").alias("lot"), F.col("other").alias("node")
    )
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(hashed_neighbour).alias("pick"))
    )
    two_hop = lookup(
        min_neighbours.withColumn("picked", F.col("pick.node")),
        min_neighbours.toDF("picked", "next_pick"),
        "picked",
    )
    return two_hop.selectExpr("node", "least(pick, next_pick).node AS root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges (a, b) with its ``component`` (lowest node id) and its ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): nodes merge into randomly chosen nearby
    nodes. The graph shrinks by a constant factor per iteration, so the iteration count is logarithmic even for
    long chains. The root mappings are then composed in reverse order.
    """
    remaining, edge_count = materialize_with_count(edges.select("a", "b"))
    root_mappings = []
    while edge_count or not root_mappings:
        root_mappings.append(
            materialize(_find_contraction_roots(remaining, seed=len(root_mappings)))
        )
        for endpoint in ("a", "b"):
            remaining = lookup(
                remaining, root_mappings[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted = remaining.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        remaining, edge_count = materialize_with_count(
            contracted.filter("a <> b").distinct()
        )

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = lookup(mapping, roots.toDF("root", "last_root"), "root")
        roots = joined.selectExpr("node", "coalesce(last_root, root) AS root")
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, "root", "inner").drop("root")


def bipartite_shortest_paths(memberships: DataFrame, source: str) -> DataFrame:
    """Return the minimum ``hops`` from ``source`` to each reachable member, where a hop is a shared group.

    ``memberships`` has the string columns ``member`` and ``group``. The breadth-first search (BFS) alternates
    between members and groups, which avoids generating all member pairs within a group.
    """
    remaining, row_count = materialize_with_count(memberships.select("member", "group"))
    frontier = create_small_dataframe(
        memberships.sparkSession, [(source,)], "member STRING"
    )
    levels, frontier_size = [frontier], 1
    to_prune, prune_count = [], 0
    while True:
        groups = (
            lookup(remaining, frontier, "member", "left_semi")
            .select("group")
            .distinct()
        )
        if frontier_size < _SMALL_FRONTIER_RATIO * row_count:
            groups = materialize(groups)
        neighbours = (
            lookup(remaining, groups, "group", "left_semi").select("member").distinct()
        )
        to_prune.append(frontier)
        prune_count += frontier_size
        # Any previously visited neighbour of the frontier must be in one of the last two levels.
        frontier, frontier_size = materialize_with_count(
            neighbours.join(union_by_name(levels[-2:]), "member", "left_anti")
        )
        if frontier_size == 0:
            return union_by_name(
                level.withColumn("hops", F.lit(hops))
                for hops, level in enumerate(levels)
            )
        levels.append(frontier)
        if prune_count * _ROWS_PER_MEMBER >= row_count:
            remaining, row_count = materialize_with_count(
                lookup(remaining, union_by_name(to_prune), "member", "left_anti")
            )
            to_prune, prune_count = [], 0


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s degree (``neighbours``) and weighted PageRank ``score``. Scores sum to 1.

    The undirected edges (a, b, weight) must have positive weights. Weights of duplicate edges are summed.
    """
    adjacency = materialize(
        _symmetrize_edges(edges)
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    node_count = max(adjacency.select("node").distinct().count(), 1)

    # Edges are symmetric, so the aggregation that computes a node's score also yields its strength (weighted degree).
    strength = F.sum("weight").alias("strength")
    degree = F.count("*").alias("neighbours")
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    score = ((1 - damping) / node_count + damping * incoming_score).alias("score")
    nodes = adjacency.groupBy("node").agg(
        strength, degree, F.lit(1 / node_count).alias("score")
    )
    for iteration in range(1, iterations + 1):
        messages = lookup(adjacency, nodes.drop("neighbours"), "node", "inner")
        nodes = messages.groupBy(F.col("other").alias("node")).agg(
            strength, degree, score
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            nodes = materialize(nodes)
    return nodes.drop("strength")
