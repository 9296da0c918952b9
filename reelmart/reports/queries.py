"""Report entry points.

``location`` is either a warehouse, in which case the stored marts are read, or a folder of raw inputs, in which
case only the required columns are computed on the fly. The report logic lives in the sibling modules as
DataFrame transformations. Ranked results include a ``place`` column and break ties deterministically.
"""

import random
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.exports.csv_files import export_csv
from reelmart.marts.episodes import (
    LOCALISATION_COLUMNS,
    ROLLUP_COLUMNS,
    ROLLUP_BY_ID_COLUMNS,
)
from reelmart.marts.movies import movie_roles
from reelmart.operators.joins import combine_summaries
from reelmart.plans.tables import open_tables, output_warehouse
from reelmart.reports import (
    dashboard,
    diary,
    directors,
    matches,
    movies,
    people,
    presets,
    recommendations,
    titles,
    tv_episodes,
    tv_people,
)
from reelmart.reports.recommendations import BUCKETS, MIN_VOTES, RecommendationCriteria
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Tables


def title_rating_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return rating coverage and average rating, per title type and overall."""
    return titles.rating_profile(open_tables(spark, location)["mart_titles_enriched"])


def titles_by_era_and_bucket(spark: SparkSession, location: str) -> DataFrame:
    """Count titles by era and rating bucket, with subtotals for each dimension."""
    return titles.by_era_and_bucket(
        open_tables(spark, location)["mart_titles_enriched"]
    )


def movie_releases_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Count movies per release year and rank the years by that count."""
    return titles.releases_per_year(open_tables(spark, location)["basics"])


def popularity_against_rating(spark: SparkSession, location: str) -> DataFrame:
    """Return each movie's vote count and rating for a scatter plot by era."""
    return titles.popularity_points(
        open_tables(spark, location)["mart_titles_enriched"]
    )


def approx_popularity_by_rating(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of movie votes per era and rating bucket."""
    return titles.vote_quantiles(open_tables(spark, location)["mart_titles_enriched"])


def top_movies_by_votes(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the top movies by vote count, with their credits."""
    tables = open_tables(spark, location)
    top_movie_ids = materialize(
        movies.most_voted(tables["mart_movie_credits"], limit).select("tconst")
    )
    return movies.most_voted(
        tables.for_titles("mart_movie_credits", top_movie_ids), limit
    )


def movie_credit_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count the movies with a credit for each role, and those with a rating."""
    return movies.credit_coverage(
        open_tables(spark, location).outline("mart_movie_credits")
    )


def movie_credit_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Group movies by whether they have a director, a cinematographer, both or neither."""
    return movies.credit_completeness(
        open_tables(spark, location).outline("mart_movie_credits")
    )


def movie_director_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per movie and listed director."""
    tables = open_tables(spark, location)
    return movies.director_pairs(tables["basics"], tables["crew"], tables["names"])


def movies_by_person(
    spark: SparkSession, location: str, name: str, role: str = "director"
) -> DataFrame:
    """Return the movies that credit a person in the given role."""
    searches = [(role, name)]
    return movies.find_movies_by_person(
        movies.get_credits_for_searches(open_tables(spark, location), searches),
        searches,
    )


def person_movies_watched(
    spark: SparkSession, location: str, name: str, role: str = "director"
) -> DataFrame:
    """Return a person's movies with their watched status from the diary."""
    tables = open_tables(spark, location)
    credits = movies.get_credits_for_searches(tables, [(role, name)])
    return movies.watched_by_person(credits, tables["mart_movie_matches"], role, name)


def diary_by_person(spark: SparkSession, location: str) -> DataFrame:
    """Return diary coverage and diary ratings for each filmmaker's movies."""
    tables = open_tables(spark, location)
    roles = movie_roles(tables["basics"], tables["crew"], tables["principals"])
    return movies.watched_per_person(
        roles, tables["mart_movie_matches"], tables["names"]
    )


def recommend_movies(
    spark: SparkSession,
    location: str,
    count: int = 10,
    seed: int | None = 42,
    buckets: Sequence[str] = BUCKETS,
    min_votes: int = MIN_VOTES,
    era: str | None = None,
    start_year: int | None = None,
    genre: str | None = None,
    formatted: bool = False,
) -> DataFrame:
    """Sample movies that match the criteria. A fixed seed is reproducible; ``seed=None`` resamples on each call."""
    tables = open_tables(spark, location)
    criteria = RecommendationCriteria(buckets, min_votes, era, start_year, genre)
    sampled = materialize(
        recommendations.draw(
            tables["mart_titles_enriched"], criteria, count, _resolve_seed(seed)
        )
    )
    enriched = recommendations.with_crew_names(
        sampled, tables.for_titles("mart_movie_credits", sampled)
    )
    return recommendations.format_for_display(enriched) if formatted else enriched


def recommendation_pool(
    spark: SparkSession,
    location: str,
    buckets: Sequence[str] = BUCKETS,
    min_votes: int = MIN_VOTES,
    era: str | None = None,
    start_year: int | None = None,
    genre: str | None = None,
) -> DataFrame:
    """Count the candidate movies for ``recommend_movies`` per rating bucket."""
    criteria = RecommendationCriteria(buckets, min_votes, era, start_year, genre)
    return recommendations.pool_sizes(
        open_tables(spark, location)["mart_titles_enriched"], criteria
    )


def director_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the size, completeness and totals of the director mart."""
    return directors.coverage(open_tables(spark, location)["mart_director_credits"])


def top_director_dop_pairs(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the director-cinematographer pairs with the most collaborations."""
    return directors.busiest_pairs(
        open_tables(spark, location)["mart_director_credits"], limit
    )


def top_directors_by_votes(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the top directors by total votes across their collaborations."""
    return directors.most_voted(
        open_tables(spark, location)["mart_director_credits"], limit
    )


def director_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    """Return productivity, popularity and rating metrics for each director."""
    return directors.leaderboard(open_tables(spark, location)["mart_director_credits"])


def director_dop_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Return the director-by-cinematographer heat map data, one row per non-empty cell."""
    return directors.collaboration_matrix(
        open_tables(spark, location)["mart_director_credits"]
    )


def approx_prolific_people(
    spark: SparkSession, location: str, min_share: float = 0.001
) -> DataFrame:
    """Find the people with a large share of all credits. These are also the hot keys in joins on person."""
    return people.prolific_people(open_tables(spark, location)["principals"], min_share)


def tv_credit_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the episode credit totals alongside the rollup totals for reconciliation."""
    tables = open_tables(spark, location)
    tables.keep("mart_episode_credits", ROLLUP_BY_ID_COLUMNS)
    return combine_summaries(
        tv_people.credit_totals(tables["mart_episode_credits"]),
        tv_people.rollup_totals(tables["mart_series_people_rollup"]),
    )


def credit_type_mix(
    spark: SparkSession, location: str, per_series: bool = False
) -> DataFrame:
    """Count credits and distinct episodes per credit type."""
    return tv_people.credit_type_mix(
        open_tables(spark, location)["mart_episode_credits"], per_series
    )


def approx_credit_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct episodes and people per credit type, for each series and overall."""
    return tv_people.credit_cardinality(
        open_tables(spark, location)["mart_episode_credits"]
    )


def top_tv_contributors(
    spark: SparkSession, location: str, limit: int = 15
) -> DataFrame:
    """Return the names credited on the most episodes."""
    return tv_people.top_contributors(
        open_tables(spark, location)["mart_episode_credits"], limit
    )


def top_series_people(spark: SparkSession, location: str, limit: int = 15) -> DataFrame:
    """Return the top (series, person, credit type) combinations by episode count."""
    return tv_people.longest_engagements(
        _load_series_people_rollup(spark, location), limit
    )


def recurring_people(
    spark: SparkSession, location: str, series_tconst: str | None = None
) -> DataFrame:
    """Return each contributor's maximum episode count on a single series."""
    return tv_people.recurring_people(
        _load_series_people_rollup(spark, location), series_tconst
    )


def people_impact(spark: SparkSession, location: str) -> DataFrame:
    """Return episode count, rating and votes per rated (series, person, credit type) for a bubble chart."""
    return tv_people.impact_points(_load_series_people_rollup(spark, location))


def series_spotlight_people(
    spark: SparkSession, location: str, series_title: str, limit: int = 20
) -> DataFrame:
    """Return the top contributors and credit totals for a series."""
    tables = open_tables(spark, location).narrowed(
        partial(tv_episodes.series_and_episodes, series_title=series_title)
    )
    tables.keep("mart_episode_credits", ROLLUP_COLUMNS)
    credits = tables["mart_episode_credits"]
    rollup = tables["mart_series_people_rollup"]
    return tv_people.top_series_contributors(credits, rollup, series_title, limit)


def series_spotlight_episodes(
    spark: SparkSession, location: str, series_title: str, limit: int = 20
) -> DataFrame:
    """Return a series' top episodes by vote count, with their localisation regions and languages."""
    return tv_episodes.spotlight(
        open_tables(spark, location)["mart_episode_enriched"], series_title, limit
    )


def episode_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Summarise rating and localisation coverage from both episode marts."""
    tables = _open_with_materialized_episodes(
        spark, location, "average_rating", "episode_aka_count"
    )
    return combine_summaries(
        tv_episodes.episode_totals(tables["mart_episode_enriched"]),
        tv_episodes.locale_totals(tables["mart_series_akas"]),
    )


def top_episodes(spark: SparkSession, location: str, limit: int = 15) -> DataFrame:
    """Return the top episodes by vote count."""
    return tv_episodes.most_voted(
        open_tables(spark, location)["mart_episode_enriched"], limit
    )


def season_trends(spark: SparkSession, location: str) -> DataFrame:
    """Return episode count, average rating and total votes per series and season."""
    return tv_episodes.season_trends(
        open_tables(spark, location)["mart_episode_enriched"]
    )


def episodes_per_series(spark: SparkSession, location: str) -> DataFrame:
    """Count episodes per series, including those without a season number."""
    return tv_episodes.episodes_per_series(
        open_tables(spark, location)["mart_episode_enriched"]
    )


def aka_volume_by_locale(spark: SparkSession, location: str) -> DataFrame:
    """Rank region-language pairs by their number of alternative episode titles."""
    return tv_episodes.ranked_locales(
        _open_with_materialized_episodes(spark, location)["mart_series_akas"]
    )


def series_localisation_breadth(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct regions and languages per series."""
    return tv_episodes.localisation_breadth(
        _open_with_materialized_episodes(spark, location)["mart_series_akas"]
    )


def diary_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return a single-row summary of the diary."""
    return diary.overview(open_tables(spark, location)["mart_diary_rollup"])


def diary_year_overview(spark: SparkSession, location: str, year: int) -> DataFrame:
    """Return a single-row summary of one viewing year."""
    return diary.year_overview(open_tables(spark, location)["diary"], year)


def diary_monthly(
    spark: SparkSession, location: str, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return monthly viewing statistics, newest first."""
    return diary.monthly_stats(
        open_tables(spark, location)["mart_diary_rollup"], year, limit
    )


def diary_rewatch_months(
    spark: SparkSession, location: str, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the months with the most rewatches."""
    return diary.rewatch_months(
        open_tables(spark, location)["mart_diary_rollup"], year, limit
    )


def diary_top_tags(
    spark: SparkSession, location: str, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the most frequently used tags."""
    return diary.top_tags(open_tables(spark, location)["diary"], year, limit)


def diary_top_film_years(
    spark: SparkSession, location: str, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the release years with the highest diary ratings."""
    return diary.best_film_years(open_tables(spark, location)["diary"], year, limit)


def diary_recent_entries(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    film_year: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the latest diary entries, optionally filtered by viewing year and release year."""
    return diary.recent_entries(
        open_tables(spark, location)["diary"], year, film_year, limit
    )


def diary_movie_entries(
    spark: SparkSession,
    location: str,
    title: str,
    film_year: int | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Return all diary entries for a title and export them as CSV."""
    return export_csv(
        diary.movie_entries(open_tables(spark, location)["diary"], title, film_year),
        csv_folder,
    )


def diary_never_rewatched(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    film_year: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the latest diary films that were never rewatched."""
    return diary.never_rewatched(
        open_tables(spark, location)["diary"], year, film_year, limit
    )


def diary_most_logged(spark: SparkSession, location: str, limit: int = 15) -> DataFrame:
    """Return the films with the most diary entries."""
    return diary.most_logged(open_tables(spark, location)["diary"], limit)


def diary_top_film_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return all diary entries for the most frequently logged film."""
    return diary.top_film_entries(open_tables(spark, location)["diary"])


def diary_metric_slice(
    spark: SparkSession,
    location: str,
    metric_type: str | None = None,
    metric_key: str | None = None,
    sort_by: str = "films_logged",
    ascending: bool = False,
    limit: int = 25,
) -> DataFrame:
    """Return the top rows of the diary mart, ordered by the ``sort_by`` measure."""
    rollup = open_tables(spark, location)["mart_diary_rollup"]
    return diary.metric_slice(
        rollup, metric_type, metric_key, sort_by, ascending, limit
    )


def diary_metric_sample(
    spark: SparkSession,
    location: str,
    metric_type: str | None = None,
    metric_key: str | None = None,
    sort_by: str = "films_logged",
    ascending: bool = False,
    limit: int = 25,
    seed: int | None = None,
) -> DataFrame:
    """Return a random sample of the diary mart for spot checks."""
    rollup = open_tables(spark, location)["mart_diary_rollup"]
    return diary.metric_slice(
        rollup, metric_type, metric_key, sort_by, ascending, limit, _resolve_seed(seed)
    )


def match_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return a single-row summary of the diary's match rate."""
    return matches.overview(open_tables(spark, location)["mart_movie_matches"])


def match_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return entry counts per confidence label, along with the match rate."""
    return matches.confidence_distribution(
        open_tables(spark, location)["mart_movie_matches"]
    )


def rating_gap_monthly(
    spark: SparkSession, location: str, limit: int | None = None
) -> DataFrame:
    """Compare diary ratings with audience ratings by month."""
    return matches.rating_gap_monthly(
        open_tables(spark, location)["mart_movie_matches"], limit
    )


def top_matched_movies(
    spark: SparkSession, location: str, limit: int = 20
) -> DataFrame:
    """Return the catalogue movies with the most matched diary entries."""
    return matches.most_watched(
        open_tables(spark, location)["mart_movie_matches"], limit
    )


def unmatched_films(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    """Return the films with the most unmatched diary entries."""
    return matches.most_unmatched(
        open_tables(spark, location)["mart_movie_matches"], limit
    )


def recent_matches(
    spark: SparkSession, location: str, film_year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the latest diary entries with their catalogue matches."""
    return matches.recent(
        open_tables(spark, location)["mart_movie_matches"], film_year, limit
    )


def film_year_entries(
    spark: SparkSession, location: str, film_year: int, csv_folder: str | None = None
) -> DataFrame:
    """Return all diary entries for a release year with their matches, and export them as CSV."""
    tables = open_tables(spark, location)
    entries = matches.film_year_entries(
        tables["diary"], tables["mart_movie_matches"], film_year
    )
    return export_csv(entries, csv_folder)


def suggest_matches_for_unmatched(spark: SparkSession, location: str) -> DataFrame:
    """Suggest catalogue matches for films logged under a translated title or an adjacent year."""
    tables = open_tables(spark, location)
    return matches.suggest_matches(
        tables["mart_movie_matches"], tables["mart_titles_enriched"], tables["akas"]
    )


def fuzzy_title_matches(
    spark: SparkSession, location: str, max_edits: int = 2
) -> DataFrame:
    """Suggest catalogue matches for misspelled diary titles, based on edit distance."""
    tables = open_tables(spark, location)
    return matches.find_fuzzy_matches(
        tables["mart_movie_matches"], tables["basics"], max_edits
    )


def film_filter_presets(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows matching each filter preset of the film marts."""
    return presets.preset_counts(
        open_tables(spark, location), list(presets.FILM_PRESETS)
    )


def tv_filter_presets(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows matching each filter preset of the TV marts."""
    tables = _open_with_materialized_episodes(
        spark, location, "average_rating", "num_votes", "episode_aka_count"
    )
    tables.keep("mart_episode_credits", (*ROLLUP_COLUMNS, "job"))
    return presets.preset_counts(tables, list(presets.TV_PRESETS))


def filter_mart(
    spark: SparkSession, location: str, mart: str, preset: str
) -> DataFrame:
    """Return the rows of a mart that match the given filter preset."""
    condition = presets.get_preset_filter(mart, preset)
    return open_tables(spark, location)[mart].filter(condition)


def starter_dashboard_extracts(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the eight extracts for the starter dashboard and return their sizes."""
    tables = open_tables(spark, location)
    return dashboard.write_starter_extracts(tables, output_warehouse(tables, warehouse))


def _open_with_materialized_episodes(
    spark: SparkSession, location: str, *further_columns: str
) -> Tables:
    """Open the tables with the episodes materialized, since the localisation mart reads them several times."""
    tables = open_tables(spark, location)
    tables.keep("mart_episode_enriched", (*LOCALISATION_COLUMNS, *further_columns))
    return tables


def _load_series_people_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Load the series-people rollup. Unless stored, it reads the credits several times, so they are materialized."""
    tables = open_tables(spark, location)
    tables.keep("mart_episode_credits", ROLLUP_COLUMNS)
    return tables["mart_series_people_rollup"]


def _resolve_seed(seed: int | None) -> int:
    """Return ``seed``, or generate one on the driver if it is None, so that retried tasks sample the same rows."""
    return random.getrandbits(62) if seed is None else seed
