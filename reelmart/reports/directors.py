"""Reports over ``mart_director_credits``, which has one row per director-cinematographer pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import round_stable, safe_ratio
from reelmart.marts.catalog import REFRESHED_AT
from reelmart.operators.ranking import sort_order, rank_top_n

# Minimum vote count for a pair's average rating to be considered meaningful.
POPULAR_VOTE_THRESHOLD = 10_000


def coverage(pairs: DataFrame) -> DataFrame:
    """Summarize cinematographer and rating coverage in one row, with movie and vote totals across all pairs."""
    return pairs.agg(
        F.count("*").alias("total_director_rows"),
        F.count("dop_nconst").alias("with_dop"),
        F.count("avg_rating").alias("with_avg_rating"),
        F.sum("movie_count").alias("summed_movie_count"),
        F.sum("total_votes").alias("summed_votes"),
        safe_ratio(F.count("dop_nconst"), F.count("*")).alias("dop_share"),
    )


def busiest_pairs(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the pairs that made the most movies together."""
    order = sort_order("-movie_count", "-total_votes", "director_nconst", "dop_nconst")
    return rank_top_n(pairs.drop(REFRESHED_AT), order, limit)


def most_voted(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the directors with the most votes across their pairs. A movie counts once per cinematographer."""
    directors = pairs.groupBy("director_nconst", "director_name").agg(
        F.count("*").alias("relationship_rows"),
        F.sum("movie_count").alias("total_movie_count"),
        F.sum("total_votes").alias("total_votes"),
        round_stable(F.avg("avg_rating")).alias("avg_relationship_rating"),
    )
    return rank_top_n(directors, sort_order("-total_votes", "director_nconst"), limit)


def leaderboard(pairs: DataFrame) -> DataFrame:
    """Aggregate movies, votes and rating per director name. Counts use max, not sum, to avoid double counting."""
    popular_rating = F.when(
        F.col("total_votes") >= POPULAR_VOTE_THRESHOLD, F.col("avg_rating")
    )
    return (
        pairs.filter("director_name IS NOT NULL")
        .groupBy("director_name")
        .agg(
            F.max("movie_count").alias("max_movie_count"),
            F.max("total_votes").alias("max_total_votes"),
            F.avg(popular_rating).alias("popular_avg_rating"),
        )
    )


def collaboration_matrix(pairs: DataFrame) -> DataFrame:
    """Return the non-empty cells of the heat map of director name by cinematographer name."""
    named_pairs = pairs.filter("director_name IS NOT NULL AND dop_name IS NOT NULL")
    return named_pairs.groupBy("director_name", "dop_name").agg(
        F.max("movie_count").alias("max_movie_count")
    )
