"""Saved searches for the starter dashboard, one per panel."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from reelmart.operators.ranking import sort_order
from reelmart.reports.directors import POPULAR_VOTE_THRESHOLD
from reelmart.session import run_concurrently, create_small_dataframe
from reelmart.storage.warehouse import Tables, Warehouse


@dataclass(frozen=True)
class SavedSearch:
    name: str
    mart: str
    condition: str
    fields: tuple[str, ...]
    order: tuple[str, ...] = ()

    def run(self, tables: Tables) -> DataFrame:
        df = tables[self.mart].filter(self.condition).select(*self.fields)
        return df.orderBy(sort_order(*self.order)) if self.order else df


STARTER_SEARCHES = (
    SavedSearch(
        "ratings_by_era",
        "mart_titles_enriched",
        "title_type = 'movie'",
        ("era", "rating_bucket", "start_year", "average_rating", "num_votes"),
    ),
    SavedSearch(
        "releases_over_time",
        "mart_titles_enriched",
        "title_type = 'movie' AND start_year >= 1900",
        ("start_year", "primary_title", "average_rating", "num_votes"),
    ),
    SavedSearch(
        "most_voted_movies",
        "mart_titles_enriched",
        "title_type = 'movie' AND num_votes IS NOT NULL",
        ("primary_title", "start_year", "average_rating", "num_votes", "rating_bucket"),
        order=("-num_votes",),
    ),
    SavedSearch(
        "director_productivity",
        "mart_director_credits",
        "director_name IS NOT NULL AND movie_count >= 1",
        ("director_name", "movie_count", "avg_rating", "total_votes"),
    ),
    SavedSearch(
        "director_quality",
        "mart_director_credits",
        f"director_name IS NOT NULL AND avg_rating IS NOT NULL AND total_votes >= {POPULAR_VOTE_THRESHOLD}",
        ("director_name", "movie_count", "avg_rating", "total_votes", "dop_name"),
    ),
    SavedSearch(
        "ratings_by_season",
        "mart_episode_enriched",
        "average_rating IS NOT NULL AND season_number >= 1",
        (
            "series_title",
            "season_number",
            "episode_number",
            "average_rating",
            "num_votes",
        ),
    ),
    SavedSearch(
        "credit_mix",
        "mart_episode_credits",
        "credit_type IS NOT NULL",
        ("series_title", "episode_tconst", "credit_type", "person_name"),
    ),
    SavedSearch(
        "titles_by_region",
        "mart_series_akas",
        "region IS NOT NULL AND aka_count >= 1",
        ("series_title", "region", "language", "aka_count"),
    ),
)


def write_starter_extracts(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite each search's extract in the warehouse and return its 1-based index and row count."""
    searches_per_mart = Counter(search.mart for search in STARTER_SEARCHES)
    run_concurrently(
        warehouse.spark,
        [
            partial(tables.keep, mart)
            for mart, count in searches_per_mart.items()
            if count > 1
        ],
    )
    write_tasks = [
        partial(warehouse.extract(search.name).replace, search.run(tables))
        for search in STARTER_SEARCHES
    ]
    row_counts = [part.rows for part in run_concurrently(warehouse.spark, write_tasks)]
    return create_small_dataframe(
        warehouse.spark,
        enumerate(row_counts, start=1),
        "search_no INT, row_count BIGINT",
    )
