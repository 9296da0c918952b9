"""Preset filters for each mart, defined as SQL predicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import SERIES_TYPES
from reelmart.functions.measures import STABLE_DECIMALS
from reelmart.marts.matches import CONFIDENT_MATCH_METHODS, LOW_CONFIDENCE
from reelmart.operators.joins import union_by_name
from reelmart.reports.parameters import validate_choice
from reelmart.storage.warehouse import Tables

_STRONG_EPISODE_FILTER = "average_rating >= 8 AND num_votes >= 1000"

FILM_PRESETS = {
    "mart_titles_enriched": {
        "movies": "title_type = 'movie'",
        "tv": f"title_type IN {SERIES_TYPES}",
        "signal": "average_rating >= 6 AND num_votes >= 1000",
        "hits": "average_rating >= 8 AND num_votes >= 10000",
        "recent": "era IN ('2010s', '2020s+')",
    },
    "mart_movie_credits": {
        "has_director": "directors_nconsts IS NOT NULL",
        "has_dop": "dop_nconsts IS NOT NULL",
        "has_editor": "editor_nconsts IS NOT NULL",
        "has_composer": "composer_nconsts IS NOT NULL",
        "no_director": "directors_nconsts IS NULL",
        "no_dop": "dop_nconsts IS NULL",
        "no_composer": "composer_nconsts IS NULL",
        "popular": "average_rating >= 7 AND num_votes >= 5000",
    },
    "mart_director_credits": {
        "has_dop": "dop_nconst IS NOT NULL",
        "no_dop": "dop_nconst IS NULL",
        "productive": "movie_count >= 5",
        "well_rated": f"movie_count >= 5 AND round(avg_rating, {STABLE_DECIMALS}) >= 7",
        "audience": "total_votes >= 100000",
    },
    "mart_movie_matches": {
        "confident": f"match_confidence IN {CONFIDENT_MATCH_METHODS}",
        "comparable": "matched_tconst IS NOT NULL",
        "not_low": f"matched_tconst IS NOT NULL AND match_confidence <> '{LOW_CONFIDENCE}'",
    },
}

TV_PRESETS = {
    "mart_episode_enriched": {
        "rated": "average_rating IS NOT NULL AND num_votes IS NOT NULL",
        "strong": _STRONG_EPISODE_FILTER,
        "many_akas": "episode_aka_count >= 5",
        "seasonal": "season_number >= 1",
    },
    "mart_episode_credits": {
        "directors": "credit_type = 'director'",
        "writers": "credit_type = 'writer'",
        "actors": "credit_type IN ('actor', 'actress')",
        "has_job": "job IS NOT NULL",
        "strong": _STRONG_EPISODE_FILTER,
    },
    "mart_series_people_rollup": {
        "recurring": "episode_count >= 10",
        "long_running": "season_count >= 3",
        "high_impact": f"episode_count >= 10 AND round(avg_episode_rating, {STABLE_DECIMALS}) >= 7.5",
        "directors": "credit_type = 'director'",
    },
    "mart_series_akas": {
        "known_locale": "region IS NOT NULL AND language IS NOT NULL",
        "pockets": "aka_count >= 3",
        "us_english": "region = 'US' AND language = 'en'",
    },
}

PRESETS = FILM_PRESETS | TV_PRESETS


def get_preset_filter(mart_name: str, name: str) -> Column:
    """Return a mart's preset filter for use in ``DataFrame.where``."""
    mart_presets = PRESETS[validate_choice(mart_name, PRESETS, "the mart")]
    return F.expr(
        mart_presets[validate_choice(name, mart_presets, f"a preset of {mart_name}")]
    )


def preset_counts(tables: Tables, mart_names: Sequence[str]) -> DataFrame:
    """Count the rows matching each preset filter, using one scan per mart."""

    def count_preset_rows(mart_name: str) -> DataFrame:
        preset_names = list(PRESETS[mart_name])
        count_exprs = [
            F.count_if(get_preset_filter(mart_name, name)).alias(name)
            for name in preset_names
        ]
        totals = tables.outline(mart_name).agg(
            F.lit(mart_name).alias("mart_name"), *count_exprs
        )
        return totals.unpivot("mart_name", preset_names, "preset", "row_count")

    return union_by_name(map(count_preset_rows, mart_names))
