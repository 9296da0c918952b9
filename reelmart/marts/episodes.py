"""The four TV episode and series marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import is_series
from reelmart.functions.measures import safe_ratio, concat_sorted_distinct, total
from reelmart.functions.text import explode_list, is_non_empty
from reelmart.marts.movies import with_person_name
from reelmart.operators.joins import lookup, union_by_name, pad_missing_keys
from reelmart.operators.sieve import prefilter_by_keys, split_duplicate_candidates

_EPISODE_COLUMNS = (
    "series_tconst",
    "series_title",
    "episode_tconst",
    "episode_title",
    "season_number",
    "episode_number",
)
_ENGAGEMENT_COLUMNS = (
    "series_tconst",
    "series_title",
    "person_nconst",
    "person_name",
    "credit_type",
)
_LABEL_COLUMNS = ("series_title", "person_name")

# Input columns of the two marts that are derived from other marts.
ROLLUP_COLUMNS = (
    *_ENGAGEMENT_COLUMNS,
    "episode_tconst",
    "season_number",
    "episode_number",
    "average_rating",
    "num_votes",
)
LOCALISATION_COLUMNS = tuple(
    name for name in _EPISODE_COLUMNS if name != "episode_title"
)

# Each id has one title or name, so dropping those columns does not change the rollup's grain or measures.
ROLLUP_BY_ID_COLUMNS = tuple(
    name for name in ROLLUP_COLUMNS if name not in _LABEL_COLUMNS
)

# Series with more credits than this are aggregated across multiple tasks.
LARGE_SERIES_CREDITS = 10_000


def _prefilter_episodes(df: DataFrame, episodes: DataFrame) -> DataFrame:
    """Drop most non-episode rows early. The filter is approximate; a later join to episodes drops the rest."""
    return prefilter_by_keys(df, ["tconst"], episodes.select("tconst"))


def _series_episodes(
    basics: DataFrame, episodes: DataFrame, *detail_dfs: DataFrame
) -> DataFrame:
    """Join known episodes to known series and left-join ``detail_dfs``, which must have one row per title.

    All joins on the episode key share one partitioning. The join on the series key may be skewed, so it runs last.
    """
    enriched = episodes.join(_prefilter_episodes(basics, episodes), "tconst")
    for detail_df in detail_dfs:
        enriched = enriched.join(
            _prefilter_episodes(detail_df, episodes), "tconst", "left"
        )
    enriched = enriched.withColumnsRenamed(
        {
            "tconst": "episode_tconst",
            "primary_title": "episode_title",
            "parent_tconst": "series_tconst",
        }
    )
    series = basics.filter(is_series()).selectExpr(
        "tconst AS series_tconst", "primary_title AS series_title"
    )
    return lookup(enriched, series, "series_tconst", "inner")


def episode_enriched(
    basics: DataFrame, episodes: DataFrame, akas: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Enrich each episode with its series, rating, and the count, regions and languages of its alternative titles."""
    aka_summary = akas.groupBy(F.col("title_id").alias("tconst")).agg(
        F.count("*").alias("aka_count"),
        concat_sorted_distinct("region", ",").alias("episode_regions"),
        concat_sorted_distinct("language", ",").alias("episode_languages"),
    )
    return _series_episodes(basics, episodes, ratings, aka_summary).select(
        *_EPISODE_COLUMNS,
        "start_year",
        "runtime_minutes",
        "genres",
        "average_rating",
        "num_votes",
        F.coalesce("aka_count", F.lit(0)).alias("episode_aka_count"),
        "episode_regions",
        "episode_languages",
    )


def episode_credits(
    basics: DataFrame,
    episodes: DataFrame,
    principals: DataFrame,
    crew: DataFrame,
    names: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return the deduplicated episode credits from ``principals`` and ``crew``.

    This is the largest mart, so rows are kept narrow during shuffles. Only duplicate candidates are deduplicated,
    on the five key columns, which distributes even a single episode's or person's credits across all tasks.
    Titles are joined last, and most non-episode credits are filtered out before the first shuffle.
    """
    principals = _prefilter_episodes(principals, episodes)
    crew = _prefilter_episodes(crew, episodes)
    principal_credits = principals.selectExpr(
        "tconst", "nconst", "lower(category) AS credit_type", "job", "characters"
    )
    crew_lists = crew.selectExpr(
        "tconst",
        "stack(2, 'director', directors, 'writer', writers) AS (credit_type, ids)",
    )
    credits = (
        union_by_name(
            [principal_credits, explode_list(crew_lists, "ids", "nconst").drop("ids")]
        )
        .filter(is_non_empty("nconst"))
        .withColumnsRenamed({"tconst": "episode_tconst", "nconst": "person_nconst"})
    )
    episode_details = _series_episodes(basics, episodes, ratings).select(
        *_EPISODE_COLUMNS, "average_rating", "num_votes"
    )
    unique_credits, duplicate_candidates = split_duplicate_candidates(
        credits, credits.columns
    )
    with_names = with_person_name(
        union_by_name([unique_credits, duplicate_candidates.distinct()]),
        names,
        "person_nconst",
        "person_name",
    )
    return lookup(with_names, episode_details, "episode_tconst", "inner").select(
        *_EPISODE_COLUMNS,
        "person_nconst",
        "person_name",
        "credit_type",
        "job",
        "characters",
        "average_rating",
        "num_votes",
    )


def series_people_rollup(credits: DataFrame) -> DataFrame:
    """Aggregate episode credits by series, person and credit type.

    Ratings and votes are aggregated over credits, so an episode counts twice if the person plays two characters.
    A single repartition by series serves all aggregation steps. Only large series are reshuffled at each step, which
    distributes even one person's credits across all tasks. Title and name columns are retained if present.
    """
    small_series, large_series = split_duplicate_candidates(
        credits, ["series_tconst"], at_most=LARGE_SERIES_CREDITS
    )
    return union_by_name(
        [
            _aggregate_engagements(small_series.repartition("series_tconst")),
            _aggregate_engagements(large_series),
        ]
    )


def _aggregate_engagements(credits: DataFrame) -> DataFrame:
    """Compute the rollup from credits that cover complete series.

    Pre-aggregating by season avoids the 3x row expansion caused by two distinct counts.
    The result is exact because each episode belongs to one season.
    """
    group_columns = [
        name
        for name in _ENGAGEMENT_COLUMNS
        if name not in _LABEL_COLUMNS or name in credits.columns
    ]
    season_stats = credits.groupBy(*group_columns, "season_number").agg(
        F.count_distinct("episode_tconst").alias("episodes"),
        F.min("episode_number").alias("first_episode"),
        F.max("episode_number").alias("last_episode"),
        F.sum("average_rating").alias("rating_sum"),
        F.count("average_rating").alias("rated_credits"),
        F.sum("num_votes").alias("votes"),
    )
    return season_stats.groupBy(*group_columns).agg(
        F.sum("episodes").alias("episode_count"),
        F.count("season_number").alias("season_count"),
        F.min("season_number").alias("first_season"),
        F.max("season_number").alias("last_season"),
        F.min("first_episode").alias("first_episode_number"),
        F.max("last_episode").alias("last_episode_number"),
        safe_ratio(F.sum("rating_sum"), F.sum("rated_credits")).alias(
            "avg_episode_rating"
        ),
        total("votes").alias("total_episode_votes"),
    )


def series_akas(episodes: DataFrame, akas: DataFrame) -> DataFrame:
    """Aggregate alternative titles by episode, region and language. Episodes with none get one row with count 0."""
    titles = akas.withColumnRenamed("title_id", "episode_tconst")
    akas_by_locale = (
        prefilter_by_keys(titles, ["episode_tconst"], episodes.select("episode_tconst"))
        .groupBy("episode_tconst", "region", "language")
        .agg(
            F.count("*").alias("aka_count"),
            concat_sorted_distinct("title", " | ").alias("sample_titles"),
        )
    )
    padded = pad_missing_keys(akas_by_locale, episodes.select("episode_tconst"))
    return lookup(padded, episodes, "episode_tconst", "inner").select(
        *LOCALISATION_COLUMNS,
        "region",
        "language",
        F.coalesce("aka_count", F.lit(0)).alias("aka_count"),
        "sample_titles",
    )
