"""The enriched titles mart."""

from pyspark.sql import DataFrame

from reelmart.functions.labels import era, rating_bucket
from reelmart.operators.dedupe import top_n_per_key
from reelmart.operators.ranking import sort_order


def titles_enriched(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Enrich each title with its rating (if any), rating bucket and era."""
    return basics.join(ratings, "tconst", "left").select(
        "tconst",
        "primary_title",
        "original_title",
        "title_type",
        "start_year",
        "end_year",
        "runtime_minutes",
        "genres",
        "is_adult",
        "average_rating",
        "num_votes",
        rating_bucket().alias("rating_bucket"),
        era().alias("era"),
    )


def latest_per_title(basics: DataFrame) -> DataFrame:
    """Deduplicate titles by id, keeping the row with the latest start year."""
    return top_n_per_key(basics, ["tconst"], sort_order("-start_year", *basics.columns))


def most_voted_per_title(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings by title id, keeping the row with the most votes, then the highest rating."""
    return top_n_per_key(
        ratings, ["tconst"], sort_order("-num_votes", "-average_rating")
    )
