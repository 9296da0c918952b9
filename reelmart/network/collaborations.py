"""Collaboration graphs built from shared movie credits."""

from pyspark.sql import DataFrame

from reelmart.functions.text import is_non_empty
from reelmart.marts.movies import movie_people
from reelmart.operators.graph import (
    connected_components,
    bipartite_shortest_paths,
    page_rank,
)


def _links(pairs: DataFrame) -> DataFrame:
    """Convert the director mart to edges weighted by movie count, dropping self-loops and missing ids."""
    edges = pairs.selectExpr(
        "director_nconst AS a", "dop_nconst AS b", "movie_count AS weight"
    )
    return edges.filter("a <> '' AND b <> '' AND a <> b")


def find_collaboration_groups(pairs: DataFrame) -> DataFrame:
    """Return each collaborator's connected component, identified by its lowest person id, and its size."""
    return connected_components(_links(pairs)).toDF("nconst", "group_id", "group_size")


def compute_influence(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each collaborator's partner count and PageRank, weighting edges by the number of shared movies."""
    return page_rank(_links(pairs), iterations).toDF("nconst", "partners", "influence")


def compute_degrees_of_separation(
    basics: DataFrame, crew: DataFrame, principals: DataFrame, nconst: str
) -> DataFrame:
    """Compute the shortest path length from ``nconst`` to everyone reachable through shared movies, in any role."""
    credits = movie_people(basics, crew, principals).filter(is_non_empty("nconst"))
    memberships = credits.selectExpr("nconst AS member", "tconst AS group")
    return bipartite_shortest_paths(memberships, nconst).toDF("nconst", "hops")
