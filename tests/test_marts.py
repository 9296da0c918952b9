"""Tests for mart edge cases on small, hand-checkable datasets, and for the mart build job."""

import pytest

from reelmart.errors import MissingInputError
from reelmart.marts import queries
from reelmart.marts.build import build_mart
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.marts.diary import diary_rollup
from reelmart.marts.episodes import (
    episode_credits,
    episode_enriched,
    series_akas,
    series_people_rollup,
)
from reelmart.marts.matches import movie_matches
from reelmart.marts.movies import director_credits, movie_credits
from reelmart.marts.titles import titles_enriched
from tests.support import assert_rows, column, build_staging_df


def make_movie_row(
    tconst: str,
    title: str = "T",
    original_title: str | None = None,
    year: str | None = "1999",
) -> tuple:
    return tconst, "movie", title, original_title, "0", year


def test_rating_bucket_and_era_boundaries(spark):
    cases = [
        ("1949", "3.9", "pre-1950", "poor"),
        ("1950", "4", "1950s-1970s", "average"),
        ("1980", "5.9", "1980s-1990s", "average"),
        ("2000", "6", "2000s", "good"),
        ("2019", "7.9", "2010s", "good"),
        ("2020", "8", "2020s+", "excellent"),
        ("0", "11", None, "unrated"),
    ]
    basics_df = build_staging_df(
        spark, "basics", *[make_movie_row(year, year=year) for year, *_ in cases]
    )
    ratings_df = build_staging_df(spark, "ratings", *[case[:2] for case in cases])
    enriched_df = titles_enriched(basics_df, ratings_df).select(
        "tconst", "era", "rating_bucket"
    )
    assert_rows(enriched_df, [(year, era, bucket) for year, _, era, bucket in cases])


def test_credit_can_match_multiple_roles_and_lists_are_sorted_independently(spark):
    credits_df = movie_credits(
        build_staging_df(spark, "basics", make_movie_row("tt1")),
        build_staging_df(spark, "crew", ("tt1", "nm2, nm1,,nm2,nm9")),
        build_staging_df(
            spark,
            "principals",
            ("tt1", "1", "nm1", "editor", "Music COMPOSER"),
            ("tt1", "2", None, "actor"),
        ),
        build_staging_df(spark, "names", ("nm1", "Zed"), ("nm2", "Abe")),
        build_staging_df(spark, "ratings"),
    )
    roles_df = credits_df.select(
        "directors_nconsts",
        "directors_names",
        "editor_names",
        "composer_names",
        "actors_nconsts",
    )
    assert_rows(roles_df, [(",nm1,nm2,nm9", "Abe, Zed", "Zed", "Zed", None)])


def test_duplicate_director_is_weighted_twice_but_cinematographer_is_deduplicated(
    spark,
):
    credit_keys = [("tt1", "1"), ("tt1", "2"), ("tt2", "1")]
    pairs_df = director_credits(
        build_staging_df(
            spark,
            "basics",
            make_movie_row("tt1"),
            make_movie_row("tt2", year="2005"),
            make_movie_row("tt3", year=None),
        ),
        build_staging_df(
            spark, "crew", ("tt1", "nm1,nm1"), ("tt2", "nm1"), ("tt3", "nm1")
        ),
        build_staging_df(
            spark,
            "principals",
            *[(*key, "nm2", "cinematographer") for key in credit_keys],
        ),
        build_staging_df(spark, "names", ("nm1", "Di")),
        build_staging_df(spark, "ratings", ("tt1", "9", "100"), ("tt2", "6", "1")),
    )
    assert_rows(
        pairs_df,
        [
            ("nm1", "Di", "nm2", None, 2, 8.0, 201, 1999, 2005),
            ("nm1", "Di", None, None, 1, None, 0, None, None),
        ],
    )


def test_episodes_require_known_series_and_credits_are_deduplicated(spark):
    basics_df = build_staging_df(
        spark,
        "basics",
        ("s", "tvSeries"),
        ("e1", "short"),
        ("e2",),
        ("e3",),
        make_movie_row("m"),
    )
    episodes_df = build_staging_df(
        spark,
        "episodes",
        ("e1", "s", "1", "4"),
        ("e2", "s"),
        ("e3", "m"),
        ("unknown", "s"),
    )
    ratings_df = build_staging_df(spark, "ratings", ("e1", "9", "10"), ("e2", "6", "1"))
    principals_df = build_staging_df(
        spark,
        "principals",
        ("e1", "1", "nm1", "WRITER"),
        ("e1", "2", "nm1", "writer", "story"),
    )
    crew_df = build_staging_df(
        spark, "crew", ("e1", "", "nm1"), ("e2", None, " nm1,"), ("e3", "nm1")
    )
    credits_df = episode_credits(
        basics_df,
        episodes_df,
        principals_df,
        crew_df,
        build_staging_df(spark, "names"),
        ratings_df,
    )
    assert_rows(
        credits_df.select("episode_tconst", "job"),
        [("e1", None), ("e1", "story"), ("e2", None)],
    )
    assert_rows(
        series_people_rollup(credits_df),
        [("s", None, "nm1", None, "writer", 2, 1, 1, 1, 4, 4, 8.0, 21)],
    )

    akas_df = build_staging_df(
        spark,
        "akas",
        ("e1", "1", "b"),
        ("e1", "2", "a"),
        ("e1", "3"),
        ("e1", "4", "c", ""),
    )
    locales_df = series_akas(
        episode_enriched(basics_df, episodes_df, akas_df, ratings_df), akas_df
    )
    assert_rows(
        locales_df.select("episode_tconst", "region", "aka_count", "sample_titles"),
        [("e1", None, 3, "a | b"), ("e1", "", 1, "c"), ("e2", None, 0, None)],
    )


def test_diary_rollup_counts_duplicate_tags_and_omits_month_for_undated_entries(spark):
    diary_df = build_staging_df(
        spark,
        "diary",
        ("2024-1-5", "A", "", "", "4", "", "X, x,,y"),
        ("", "A", "0", "", "", "Yes"),
    )
    assert_rows(
        diary_rollup(diary_df).select(
            "metric_type", "metric_key", "films_logged", "unique_titles", "avg_rating"
        ),
        [
            ("overall", "all", 2, 1, 4.0),
            ("watched_month", "2024-01", 1, 1, 4.0),
            ("film_year", "0", 1, 1, None),
            ("tag", "x", 2, 1, 4.0),
            ("tag", "y", 1, 1, 4.0),
        ],
    )


def test_match_candidates_are_ranked_by_title_then_votes_then_rating_then_id(spark):
    titles = {
        "a1": ("x", "a"),
        "a2": ("A", "a"),
        "b1": ("b",),
        "b2": ("b",),
        "c1": ("c",),
        "c2": ("c",),
    }
    titles |= {
        "d10": ("y", "D"),
        "d9": ("z", "d"),
        "e": (" e",),
        "f": ("f", None, "2000"),
    }
    basics_df = build_staging_df(
        spark,
        "basics",
        *[make_movie_row(tconst, *fields) for tconst, fields in titles.items()],
    )
    ratings_df = build_staging_df(
        spark, "ratings", ("a1", "9", "99"), ("b1", "9"), ("b2", "1", "0"), ("c2", "0")
    )
    diary_df = build_staging_df(
        spark, "diary", *[("", name, "1999") for name in "abcdef"]
    )
    assert_rows(
        movie_matches(diary_df, basics_df, ratings_df).select(
            "matched_tconst", "candidate_count", "match_confidence"
        ),
        [
            *[(tconst, 2, "exact_primary_title_year") for tconst in ("a2", "b2", "c2")],
            ("d10", 2, "exact_original_title_year"),
            *[(None, None, "unmatched")] * 2,
        ],
    )


def test_build_fails_on_missing_or_empty_input(spark, warehouse):
    warehouse.table("diary").replace(build_staging_df(spark, "diary"))
    with pytest.raises(MissingInputError, match="diary, basics"):
        queries.mart_movie_matches(spark, warehouse.root)
    assert "mart_movie_matches" not in warehouse


def test_build_succeeds_with_warning_when_ratings_are_missing(
    spark, warehouse, odd_warehouse, caplog
):
    for name in ("basics", "crew", "principals", "names", "episodes", "akas", "diary"):
        warehouse.table(name).replace(odd_warehouse[name])
    for mart in (mart for mart in MARTS.values() if "ratings" in mart.optional):
        assert (
            build_mart(mart, warehouse, warehouse)
            == odd_warehouse.table(mart.name).row_count()
        )
        mart_df = warehouse[mart.name]
        assert mart_df.dtypes == odd_warehouse[mart.name].dtypes
        rating_col = next(
            name
            for name in ("average_rating", "avg_rating", "catalog_rating")
            if name in mart_df.columns
        )
        assert set(column(mart_df, rating_col)) == {None}
        assert f"{mart.name}: there is no ratings table" in caplog.text


def test_duplicate_input_keys_do_not_duplicate_titles(spark, warehouse):
    for year, rating, votes in [
        (None, "9", None),
        ("2001", "5", "7"),
        ("1990", "6", "7"),
    ]:
        warehouse.table("basics").append(
            build_staging_df(spark, "basics", make_movie_row("tt1", year=year))
        )
        warehouse.table("ratings").append(
            build_staging_df(spark, "ratings", ("tt1", rating, votes))
        )
    mart_df = queries.mart_titles_enriched(spark, warehouse.root)
    assert_rows(
        mart_df.select("start_year", "average_rating", "num_votes"), [(2001, 6.0, 7)]
    )
    assert warehouse.index("mart_titles_enriched").row_count() == 1


def test_schema_evolution_adds_missing_columns_even_if_rebuild_is_interrupted(
    warehouse, odd_warehouse, stop_at
):
    current_df = odd_warehouse["mart_movie_credits"]
    warehouse.table("mart_movie_credits").replace(
        current_df.drop("composer_nconsts", "composer_names")
    )
    with stop_at("mart_movie_credits", after=1):
        build_mart(MARTS["mart_movie_credits"], odd_warehouse, warehouse)
    assert set(column(warehouse["mart_movie_credits"], "composer_names")) == {None}


def test_each_mart_has_single_refresh_timestamp_no_earlier_than_upstream_marts(
    odd_warehouse,
):
    refresh_times = {
        name: set(column(odd_warehouse[name], REFRESHED_AT)) for name in MARTS
    }
    assert all(len(timestamps) == 1 for timestamps in refresh_times.values())
    for mart in MARTS.values():
        assert all(
            max(refresh_times[source]) <= max(refresh_times[mart.name])
            for source in mart.inputs
            if source in MARTS
        )
