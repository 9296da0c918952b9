"""Reports over ``mart_titles_enriched``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.labels import is_movie
from reelmart.functions.measures import percentage, round_stable
from reelmart.operators.ranking import sort_order, add_row_numbers


def rating_profile(titles: DataFrame) -> DataFrame:
    """Return rating coverage and average rating per title type (scope 'type') and overall (scope 'all')."""
    totals = titles.rollup("title_type").agg(
        F.when(F.grouping("title_type") == 1, "all").otherwise("type").alias("scope"),
        F.count("*").alias("total_titles"),
        F.count("average_rating").alias("rated_titles"),
        round_stable(F.avg("average_rating")).alias("avg_rating"),
    )
    pct_rated = percentage("rated_titles", "total_titles", 1).alias("pct_rated")
    return totals.select(
        "scope", "title_type", "total_titles", "rated_titles", pct_rated, "avg_rating"
    )


def by_era_and_bucket(titles: DataFrame) -> DataFrame:
    """Count titles and movies by era and rating bucket (at most 35 rows), with title subtotals for each dimension."""
    counts = titles.groupBy("era", "rating_bucket").agg(
        F.count("*").alias("titles"), F.count_if(is_movie()).alias("movies")
    )
    return counts.coalesce(1).select(
        "*",
        F.sum("titles").over(Window.partitionBy("era")).alias("era_titles"),
        F.sum("titles")
        .over(Window.partitionBy("rating_bucket"))
        .alias("bucket_titles"),
    )


def releases_per_year(titles: DataFrame) -> DataFrame:
    """Count movies per start year, including null, and rank the years by descending count."""
    yearly_counts = (
        titles.filter(is_movie())
        .groupBy("start_year")
        .agg(F.count("*").alias("movie_count"))
    )
    ranked = add_row_numbers(
        yearly_counts, sort_order("-movie_count", "-start_year"), "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def popularity_points(titles: DataFrame) -> DataFrame:
    """Return the movies with both a vote count and a rating, for a scatter plot of the two."""
    movies = titles.filter(is_movie()).dropna(subset=["average_rating", "num_votes"])
    return movies.select(
        "tconst", "primary_title", "era", "rating_bucket", "average_rating", "num_votes"
    )


def vote_quantiles(titles: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Estimate the vote quantiles of ``popularity_points`` per era and rating bucket, using a mergeable sketch."""
    quantiles = F.percentile_approx(
        "num_votes", [0.5, 0.9, 0.99], round(1 / relative_error)
    )
    return (
        popularity_points(titles)
        .groupBy("era", "rating_bucket")
        .agg(
            F.count("*").alias("movies"),
            quantiles[0].alias("votes_p50"),
            quantiles[1].alias("votes_p90"),
            quantiles[2].alias("votes_p99"),
        )
    )
