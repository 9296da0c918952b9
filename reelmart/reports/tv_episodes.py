"""Reports over ``mart_episode_enriched`` and ``mart_series_akas``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import round_stable, safe_ratio, total
from reelmart.operators.joins import lookup, with_group_total
from reelmart.operators.ranking import sort_order, add_row_numbers, rank_top_n
from reelmart.storage.scratch import materialize

_EPISODE_COLUMNS = (
    "episode_tconst",
    "series_title",
    "season_number",
    "episode_number",
    "episode_title",
    "average_rating",
    "num_votes",
    "episode_aka_count",
)
_MOST_VOTED_ORDER = ("-num_votes", "-average_rating", "episode_tconst")


def series_filter(series_title: str) -> Column:
    """Return a predicate that matches the series title case-insensitively."""
    return F.lower("series_title") == F.lower(F.lit(series_title))


def series_and_episodes(
    rows_of: Callable[[str], DataFrame], series_title: str
) -> DataFrame:
    """Return the tconst of every title matching ``series_title`` and of its episodes, from the staging tables."""
    matching_titles = (
        rows_of("basics")
        .withColumnRenamed("primary_title", "series_title")
        .filter(series_filter(series_title))
    )
    parent_ids = materialize(
        matching_titles.select(F.col("tconst").alias("parent_tconst")).distinct()
    )
    return (
        lookup(rows_of("episodes"), parent_ids, "parent_tconst", "left_semi")
        .select("tconst")
        .union(parent_ids)
    )


def episodes_per_series(episodes: DataFrame) -> DataFrame:
    """Count episodes per series title, including those without a season number."""
    return (
        episodes.filter("series_title IS NOT NULL")
        .groupBy("series_title")
        .agg(F.count("*").alias("episodes"))
    )


def episode_totals(episodes: DataFrame) -> DataFrame:
    """Return a single-row summary of episode counts, ratings and alternative title counts."""
    return episodes.agg(
        F.count("*").alias("total_episodes"),
        F.count("average_rating").alias("rated_episodes"),
        round_stable(F.avg("average_rating")).alias("avg_rating"),
        safe_ratio(F.count_if(F.col("average_rating") >= 8), F.count("*")).alias(
            "high_rated_share"
        ),
        F.sum("episode_aka_count").alias("episode_akas"),
    )


def locale_totals(locales: DataFrame) -> DataFrame:
    """Return a single-row localisation summary. Its episode and AKA counts must match ``episode_totals``."""
    return locales.agg(
        F.count("*").alias("locale_rows"),
        F.count_distinct("episode_tconst").alias("locale_episodes"),
        F.count_distinct("region").alias("region_count"),
        F.count_distinct("language").alias("language_count"),
        F.sum("aka_count").alias("locale_akas"),
        safe_ratio(F.count_if(F.col("aka_count") >= 3), F.count("*")).alias(
            "pocket_share"
        ),
    )


def most_voted(episodes: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top episodes by vote count."""
    return rank_top_n(
        episodes.select(*_EPISODE_COLUMNS), sort_order(*_MOST_VOTED_ORDER), limit
    )


def spotlight(episodes: DataFrame, series_title: str, limit: int = 20) -> DataFrame:
    """Return a series' top episodes by vote count, with the regions and languages of their alternative titles."""
    series_episodes = episodes.filter(series_filter(series_title))
    return rank_top_n(
        series_episodes.select(
            *_EPISODE_COLUMNS, "episode_regions", "episode_languages"
        ),
        sort_order(*_MOST_VOTED_ORDER),
        limit,
    )


def season_trends(episodes: DataFrame) -> DataFrame:
    """Return episode count, average rating and votes per regular season, with the series title's episode total."""
    season_stats = (
        episodes.filter("series_title IS NOT NULL")
        .groupBy("series_title", "season_number")
        .agg(
            F.count("*").alias("episodes"),
            F.avg("average_rating").alias("avg_rating"),
            total("num_votes").alias("total_votes"),
        )
    )
    with_series_totals = with_group_total(
        materialize(season_stats), "series_title", "episodes", "series_episodes"
    )
    return with_series_totals.filter(F.col("season_number") >= 1)


def locale_volumes(locales: DataFrame) -> DataFrame:
    """Count alternative titles per region and language."""
    return locales.groupBy("region", "language").agg(
        F.sum("aka_count").alias("aka_count")
    )


def ranked_locales(locales: DataFrame) -> DataFrame:
    """Rank ``locale_volumes`` by descending count and add subtotals per region and per language."""
    ranked = add_row_numbers(
        locale_volumes(locales), sort_order("-aka_count", "region", "language"), "place"
    )
    ranked = with_group_total(ranked, "region", "aka_count", "region_akas")
    ranked = with_group_total(ranked, "language", "aka_count", "language_akas")
    rank = F.col("place").cast("int")
    return ranked.select(
        "region", "language", "aka_count", "region_akas", "language_akas", rank
    )


def localisation_breadth(locales: DataFrame) -> DataFrame:
    """Count alternative episode titles and their distinct regions and languages per series title."""
    return (
        locales.filter("series_title IS NOT NULL")
        .groupBy("series_title")
        .agg(
            F.count_distinct("region").alias("region_count"),
            F.count_distinct("language").alias("language_count"),
            F.sum("aka_count").alias("aka_count"),
        )
    )
