"""Random recommendations sampled from well-rated movies with high vote counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.labels import is_movie
from reelmart.functions.text import contains_all_words, or_empty
from reelmart.operators.ranking import sample

MIN_VOTES = 10_000
BUCKETS = ("average", "good", "excellent")


@dataclass(frozen=True)
class RecommendationCriteria:
    """Filters for candidate movies. ``min_votes=0`` also includes movies with a null vote count."""

    buckets: Sequence[str] = BUCKETS
    min_votes: int = MIN_VOTES
    era: str | None = None
    start_year: int | None = None
    genre: str | None = None

    def __post_init__(self):
        if self.min_votes < 0:
            raise ValueError(f"min_votes must not be negative, but is {self.min_votes}")

    def eligible(self, titles: DataFrame) -> DataFrame:
        """Return the movies that match the criteria, without applying the rating bucket filter."""
        movies = titles.filter(is_movie() & F.col("primary_title").isNotNull())
        if self.min_votes:
            movies = movies.filter(F.col("num_votes") >= self.min_votes)
        if self.era:
            movies = movies.filter(F.col("era") == self.era)
        if self.start_year is not None:
            movies = movies.filter(F.col("start_year") == self.start_year)
        if self.genre and not self.genre.isspace():
            movies = movies.filter(contains_all_words("genres", self.genre))
        return movies


def draw(
    titles: DataFrame, criteria: RecommendationCriteria, count: int, seed: int
) -> DataFrame:
    """Return a uniform random sample of ``count`` matching movies, deterministic for a given seed."""
    candidates = criteria.eligible(titles).filter(
        F.col("rating_bucket").isin(*criteria.buckets)
    )
    projected = candidates.select(
        "tconst",
        "primary_title",
        "start_year",
        "average_rating",
        "num_votes",
        or_empty("genres"),
        "rating_bucket",
    )
    return sample(projected, ["tconst"], count, seed)


def with_crew_names(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Add each movie's director and cinematographer names, defaulting to empty strings."""
    joined = movies.join(
        credits.select("tconst", "directors_names", "dop_names"), "tconst", "left"
    )
    return joined.select(
        *movies.columns, or_empty("directors_names"), or_empty("dop_names")
    )


def pool_sizes(titles: DataFrame, criteria: RecommendationCriteria) -> DataFrame:
    """Count eligible movies per rating bucket, with totals across all buckets and across the selected ones."""
    bucket_counts = (
        criteria.eligible(titles)
        .groupBy("rating_bucket")
        .agg(F.count("*").alias("movies"))
    )
    is_selected = F.col("rating_bucket").isin(*criteria.buckets)
    global_window = Window.partitionBy()
    return bucket_counts.select(
        "*",
        is_selected.alias("selected"),
        F.sum("movies").over(global_window).alias("total_eligible"),
        F.sum(F.when(is_selected, F.col("movies")).otherwise(0))
        .over(global_window)
        .alias("selected_eligible"),
    )


def format_for_display(movies: DataFrame) -> DataFrame:
    """Format year, rating and votes as strings ("1999", "7.5", "12,000"), replacing nulls with empty strings."""
    formatted_columns = {
        "start_year": F.col("start_year").cast("string"),
        "average_rating": F.format_number("average_rating", 1),
        "num_votes": F.format_number("num_votes", 0),
    }
    return movies.withColumns(formatted_columns).fillna("")
