"""The mart that matches diary entries to catalogue movies."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import activity_date, is_movie
from reelmart.operators.joins import lookup

BY_PRIMARY_TITLE = "exact_primary_title_year"
BY_ORIGINAL_TITLE = "exact_original_title_year"
CONFIDENT_MATCH_METHODS = (BY_PRIMARY_TITLE, BY_ORIGINAL_TITLE)
LOW_CONFIDENCE = "low_confidence"
UNMATCHED = "unmatched"


def build_title_index(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the best-matching movie and the candidate count for each release year and lower-cased title.

    Primary titles rank above original titles; ties are broken by most votes, highest rating, then lowest id.
    The ranking is independent of the diary entry, so resolving it here means each entry joins at most one row.
    """
    candidates = (
        basics.filter(is_movie() & F.col("start_year").isNotNull())
        .join(ratings, "tconst", "left")
        .selectExpr(
            "*",
            "posexplode(array(lower(primary_title), nullif(lower(original_title), lower(primary_title))))"
            " AS (title_rank, title_key)",
        )
        .filter("title_key IS NOT NULL")
    )
    sort_key = F.expr(
        "struct(title_rank, coalesce(-num_votes, 1), coalesce(-average_rating, 1), tconst)"
    )
    movie = F.struct(
        "tconst", "primary_title", "original_title", "average_rating", "num_votes"
    )
    confidence = F.when(F.min("title_rank") == 0, BY_PRIMARY_TITLE).otherwise(
        BY_ORIGINAL_TITLE
    )
    best_matches = candidates.groupBy("start_year", "title_key").agg(
        F.min_by(movie, sort_key).alias("movie"),
        F.count("*").alias("candidate_count"),
        confidence.alias("match_confidence"),
    )
    return best_matches.selectExpr(
        "start_year AS film_year",
        "title_key",
        "movie.tconst AS matched_tconst",
        "movie.primary_title AS matched_primary_title",
        "movie.original_title AS matched_original_title",
        "start_year AS matched_start_year",
        "movie.average_rating AS catalog_rating",
        "movie.num_votes AS catalog_votes",
        "candidate_count",
        "match_confidence",
    )


def match_entries(
    diary: DataFrame, index: DataFrame, join: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Join diary entries to the ``build_title_index`` output on year and title, keeping unmatched entries."""
    matched = join(
        diary.withColumn("title_key", F.lower("film_name")),
        index,
        ["film_year", "title_key"],
    )
    return matched.select(
        "diary_id",
        activity_date().alias("activity_date"),
        "film_name",
        "film_year",
        "entry_uri",
        F.col("rating").alias("diary_rating"),
        "rewatch",
        "tags",
        "matched_tconst",
        "matched_primary_title",
        "matched_original_title",
        "matched_start_year",
        "catalog_rating",
        "catalog_votes",
        "candidate_count",
        F.coalesce("match_confidence", F.lit(UNMATCHED)).alias("match_confidence"),
    )


def movie_matches(diary: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Match each diary entry to the top-ranked movie with the same year and case-insensitive title."""
    return match_entries(diary, build_title_index(basics, ratings))
