"""Tests for report parameters and for reports with random or approximate results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart import examples
from reelmart.reports import queries
from reelmart.reports.dashboard import STARTER_SEARCHES
from reelmart.reports.diary import top_film_entries
from reelmart.reports.people import prolific_people
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    sort_rows,
    run_reference_query,
    select,
    build_staging_df,
    get_fixture_dir,
)

RECOMMENDATION_CANDIDATES_SQL = """
    SELECT tconst, t.primary_title, t.start_year, t.average_rating, t.num_votes, coalesce(genres, '') AS genres,
           rating_bucket, coalesce(directors_names, '') AS directors_names, coalesce(dop_names, '') AS dop_names
    FROM mart_titles_enriched t JOIN mart_movie_credits USING (tconst)
    WHERE t.primary_title IS NOT NULL AND {}
"""


@pytest.mark.parametrize(
    ("report", "parameters"),
    [
        (queries.diary_monthly, {"year": 1869}),
        (queries.diary_monthly, {"limit": 0}),
        (queries.diary_year_overview, {"year": None}),
        (queries.diary_top_tags, {"year": 2101}),
        (queries.diary_never_rewatched, {"film_year": 0}),
        (queries.diary_movie_entries, {"title": " \t"}),
        (queries.diary_metric_slice, {"sort_by": "nothing"}),
        (queries.diary_metric_sample, {"metric_type": "week"}),
        (queries.film_year_entries, {"film_year": None}),
        (queries.recent_matches, {"film_year": 99}),
        (queries.movies_by_person, {"name": "Ann", "role": "gaffer"}),
        (queries.recommend_movies, {"count": 0}),
        (queries.recommend_movies, {"min_votes": -1}),
        (queries.filter_mart, {"mart": "mart_series_akas", "preset": "hits"}),
    ],
)
def test_rejects_invalid_parameters(spark, odd_warehouse, report, parameters):
    with pytest.raises(ValueError):
        report(spark, odd_warehouse.root, **parameters)


@pytest.mark.parametrize(
    ("report", "parameters", "sql"),
    [
        (
            queries.diary_never_rewatched,
            {"year": 2023, "film_year": 1999, "limit": 999},
            """SELECT film_name, count(*) AS diary_entries FROM diary_entries
               WHERE year(activity_date) = 2023 AND film_year = 1999 AND film_name NOTNULL
               GROUP BY ALL HAVING NOT bool_or(rewatch)""",
        ),
        (
            queries.diary_top_tags,
            {"year": 2025},
            "SELECT tag, count(*) AS films_logged FROM diary_tag_uses WHERE year(activity_date) = 2025 GROUP BY ALL",
        ),
        (
            queries.diary_top_film_years,
            {"year": 2025},
            """SELECT film_year, count(*) AS films_logged FROM diary_entries
               WHERE year(activity_date) = 2025 AND film_year NOTNULL GROUP BY ALL""",
        ),
        (
            queries.diary_rewatch_months,
            {"year": 2023},
            "SELECT '2023-12' AS watched_month",
        ),
        (
            queries.diary_monthly,
            {"year": None, "limit": 1},
            "SELECT '2025-01' AS watched_month",
        ),
        (
            queries.rating_gap_monthly,
            {"limit": 1},
            "SELECT DATE '2025-01-01' AS activity_month",
        ),
        (
            queries.diary_movie_entries,
            {"title": ' "UNCLOSED\xa0', "film_year": 1999},
            """SELECT diary_id FROM diary WHERE film_name = '"Unclosed' AND film_year = 1999""",
        ),
        (
            queries.recent_matches,
            {"film_year": 2000, "limit": 999},
            "SELECT diary_id FROM diary WHERE film_year = 2000",
        ),
        (
            queries.diary_metric_slice,
            {"metric_type": "film_year", "sort_by": "avg_rating", "ascending": True},
            """SELECT row_number() OVER (ORDER BY coalesce(avg_rating, -1), metric_key) AS place, metric_key
               FROM mart_diary_rollup WHERE metric_type = 'film_year'""",
        ),
        (
            queries.diary_metric_slice,
            {"metric_key": "all", "sort_by": "metric_key"},
            "SELECT 1 AS place, 'overall' AS metric_type UNION ALL SELECT 2, 'tag'",
        ),
        (
            queries.movies_by_person,
            {"name": "ZOË", "role": "composer"},
            "SELECT tconst FROM mart_movie_credits WHERE composer_names LIKE '%Zoë%'",
        ),
        (
            queries.recurring_people,
            {"series_tconst": "tt2"},
            """SELECT person_name, credit_type, max(episode_count) AS max_episode_count
               FROM mart_series_people_rollup WHERE series_tconst = 'tt2' AND person_name NOTNULL GROUP BY ALL""",
        ),
        (
            queries.credit_type_mix,
            {"per_series": True},
            "SELECT series_title, credit_type, count(*) AS credit_rows FROM mart_episode_credits GROUP BY ALL",
        ),
        (
            queries.filter_mart,
            {"mart": "mart_titles_enriched", "preset": "recent"},
            "SELECT tconst FROM basics WHERE start_year >= 2010",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_applies_report_parameters(
    spark, odd_inputs, odd_warehouse, report, parameters, sql
):
    columns, expected = run_reference_query(odd_inputs, sql)
    assert expected
    assert_rows(
        report(spark, odd_warehouse.root, **parameters).select(columns), expected
    )


def test_unknown_series_returns_no_rows(spark, odd_warehouse):
    for report in (queries.series_spotlight_people, queries.series_spotlight_episodes):
        assert report(spark, odd_warehouse.root, f" {examples.SERIES}").count() == 0


def test_top_film_allows_null_year_but_requires_name(spark):
    diary_df = build_staging_df(spark, "diary", ("", "A"), ("", "A"), ("", "A", "1999"))
    assert column(top_film_entries(diary_df), "diary_id") == [2, 1]
    assert (
        top_film_entries(
            build_staging_df(spark, "diary", ("",), ("",), ("", "A"))
        ).count()
        == 0
    )


def test_recommendations_are_eligible_distinct_and_reproducible(spark):
    fixture_dir = get_fixture_dir("sf0.01")
    eligible = select(
        fixture_dir,
        RECOMMENDATION_CANDIDATES_SQL.format(
            "t.num_votes >= 10000 AND t.average_rating >= 4"
        ),
    )
    sample, same_seed_sample, other_seed_sample = (
        sort_rows(queries.recommend_movies(spark, fixture_dir, seed=seed).collect())
        for seed in (42, 42, 7)
    )
    assert len(set(sample)) == 10 and set(sample) <= set(eligible)
    assert sample == same_seed_sample != other_seed_sample


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        ({"era": "1980s-1990s"}, "t.start_year BETWEEN 1980 AND 1999"),
        ({"start_year": 1999, "genre": " "}, "t.start_year = 1999"),
        ({"genre": "FI sci"}, "genres IN ('Sci-Fi', 'Drama, sci fi', 'fi,SCI')"),
    ],
)
def test_oversized_sample_returns_all_matching_movies(
    spark, odd_inputs, odd_warehouse, filters, condition
):
    buckets = ["unrated", "good"]
    sample_df = queries.recommend_movies(
        spark, odd_warehouse.root, 999, buckets=buckets, min_votes=0, **filters
    )
    assert sample_df.count()
    assert_matches_sql(
        sample_df,
        odd_inputs,
        RECOMMENDATION_CANDIDATES_SQL.format(
            f"rating_bucket IN {buckets} AND {condition}"
        ),
    )


def test_recommendations_can_be_formatted_for_display(spark, odd_warehouse):
    formatted_df = queries.recommend_movies(
        spark, odd_warehouse.root, 999, min_votes=0, formatted=True
    )
    assert set(column(formatted_df, "num_votes")) <= {
        "",
        "0",
        "9,999",
        "10,000",
        "50,000",
        "2,147,483,647",
    }
    assert set(column(formatted_df, "average_rating")) <= {
        "4.0",
        "6.0",
        "7.0",
        "7.9",
        "8.0",
        "10.0",
    }


def test_metric_sample_is_subset_of_mart_in_display_order(spark):
    fixture_dir = get_fixture_dir("sf0.01")
    sql = "SELECT * EXCLUDE (avg_rating) FROM mart_diary_rollup"
    sorted_rows = sorted(
        sorted(select(fixture_dir, sql)),
        key=lambda row: (row[2], row[1].lower()),
        reverse=True,
    )
    sample = sorted(
        map(
            tuple,
            queries.diary_metric_sample(spark, fixture_dir)
            .drop("avg_rating")
            .collect(),
        )
    )
    assert [row[0] for row in sample] == list(range(1, 26))
    assert [row[1:] for row in sample] == [
        row for row in sorted_rows if row in {row[1:] for row in sample}
    ]
    assert [row[1:] for row in sample] != sorted_rows[:25]


def test_cardinality_estimates_are_within_tolerance(spark, any_inputs):
    sql = """SELECT series_tconst, credit_type, count(*), count(DISTINCT episode_tconst), count(DISTINCT person_nconst)
             FROM mart_episode_credits GROUP BY credit_type, ROLLUP (series_tconst)"""
    exact = {row[:3]: row[3:] for row in select(any_inputs, sql)}
    estimated = {
        row[:3]: row[3:]
        for row in queries.approx_credit_cardinality(spark, any_inputs).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.04, abs=1)


def test_vote_quantiles_are_within_rank_error(spark, any_inputs):
    sql = "SELECT era, rating_bucket, list(num_votes ORDER BY num_votes) FROM popularity_against_rating GROUP BY ALL"
    votes_by_group = {row[:2]: row[2] for row in select(any_inputs, sql)}
    estimated = queries.approx_popularity_by_rating(spark, any_inputs).collect()
    assert {row[:2]: row.movies for row in estimated} == {
        group: len(votes) for group, votes in votes_by_group.items()
    }
    for row in estimated:
        votes = votes_by_group[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in votes
            assert bisect_right(votes, estimate) >= (quantile - 0.005) * len(votes)
            assert bisect_left(votes, estimate) <= (quantile + 0.005) * len(votes)


def test_finds_prolific_people_when_cardinality_exceeds_sketch_capacity(spark):
    person_expr = "CASE WHEN id % 3 = 0 THEN 'star' WHEN id % 100 = 1 THEN 'regular' ELSE string(id) END AS nconst"
    credits_df = spark.range(60_000, numPartitions=7).selectExpr(person_expr)
    assert_rows(
        prolific_people(credits_df, 0.005),
        [("star", 20_000, 60_000), ("regular", 400, 60_000)],
    )


def test_dashboard_extracts_have_expected_columns_and_sort_order(
    spark, settings, odd_warehouse, warehouse
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    queries.starter_dashboard_extracts(spark, odd_warehouse.root, warehouse.root)
    assert all(
        tuple(warehouse.extract(search.name).read().columns) == search.fields
        for search in STARTER_SEARCHES
    )
    files = sorted(
        Path(warehouse.extract("most_voted_movies").path).glob("*/*.parquet")
    )
    votes = [
        count
        for file in files
        for count in pq.read_table(file)["num_votes"].to_pylist()
    ]
    assert len(files) > 1 and votes == sorted(votes, reverse=True)
