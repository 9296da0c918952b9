"""Entry points for the network analyses. ``location`` is a warehouse or a directory of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.network.collaborations import (
    find_collaboration_groups,
    compute_influence,
    compute_degrees_of_separation,
)
from reelmart.plans.tables import open_tables


def collaboration_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of the director-cinematographer collaboration graph."""
    return find_collaboration_groups(
        open_tables(spark, location)["mart_director_credits"]
    )


def collaboration_influence(
    spark: SparkSession, location: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank centrality of each director and cinematographer in the collaboration graph."""
    return compute_influence(
        open_tables(spark, location)["mart_director_credits"], iterations
    )


def collaboration_distance(
    spark: SparkSession, location: str, nconst: str
) -> DataFrame:
    """Compute the degrees of separation between ``nconst`` and everyone reachable through shared movies."""
    tables = open_tables(spark, location)
    return compute_degrees_of_separation(
        tables["basics"], tables["crew"], tables["principals"], nconst
    )
