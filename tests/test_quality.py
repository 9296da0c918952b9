import json
import shutil
from collections import Counter

import pytest

from reelmart import examples
from reelmart.errors import DataProblem
from reelmart.quality import queries
from reelmart.quality.audits import audit_primary_key
from reelmart.quality.suite import Check, run_checks
from reelmart.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    run_reference_query,
    select,
)

# Reference queries for checks whose results (or a subset of their columns) can be expressed in SQL.
CHECK_RESULTS_SQL = {
    "rated_share": "SELECT total_titles, rated_titles, pct_rated FROM title_rating_profile WHERE scope = 'all'",
    "titles_per_bucket": "SELECT DISTINCT rating_bucket, bucket_titles AS count FROM titles_by_era_and_bucket",
    "titles_per_era": "SELECT DISTINCT era, era_titles AS count FROM titles_by_era_and_bucket",
    "most_voted_movies": "SELECT tconst FROM mart_movie_credits ORDER BY num_votes DESC, tconst LIMIT 10",
    "rating_by_title_type": """SELECT title_type, avg_rating, rated_titles FROM title_rating_profile
                               WHERE scope = 'type' AND avg_rating NOTNULL""",
    "busiest_movie_years": "SELECT * FROM movie_releases_per_year WHERE place <= 15",
    "largest_locales": "SELECT place, region, language, aka_count FROM aka_volume_by_locale WHERE place <= 15",
    "spotlight_totals": "SELECT DISTINCT COLUMNS('^all_') FROM series_spotlight_people",
    "spotlight_contributors": "SELECT place, person_nconst, credit_type FROM series_spotlight_people",
    "spotlight_episodes": "SELECT * FROM series_spotlight_episodes",
    "most_logged_films": "SELECT * FROM diary_most_logged",
}


def test_suite_runs_27_checks_and_persists_results(spark, odd_inputs, odd_warehouse):
    report = queries.validate_marts(
        spark, odd_warehouse.root, examples.SERIES
    ).collect()
    assert list(dict.fromkeys(row.check_no for row in report)) == list(range(1, 28))
    assert {(row.status, row.error, row.overall_status) for row in report} == {
        ("ok", None, "ok")
    }
    result_counts = Counter(row.check_no for row in report if row.result)
    assert all(result_counts[row.check_no] == row.result_rows for row in report)
    assert [
        json.loads(row.result)["place"] for row in report if row.check_no == 8
    ] == list(range(1, 11))
    for name, sql in CHECK_RESULTS_SQL.items():
        columns, expected = run_reference_query(odd_inputs, sql)
        assert_rows(
            odd_warehouse.extract(f"check_{name}").read().select(columns), expected
        )


def test_suite_continues_after_check_errors(spark, odd_warehouse, tmp_path):
    ignore_mart = shutil.ignore_patterns("mart_series_akas")
    incomplete_warehouse_dir = shutil.copytree(
        odd_warehouse.root, tmp_path / "damaged", ignore=ignore_mart
    )
    with pytest.warns(DataProblem):
        report_df = queries.validate_marts(spark, str(incomplete_warehouse_dir))
    assert column(
        report_df.filter("status = 'error' AND error LIKE '%mart_series_akas'"),
        "check_no",
    ) == [1, 20, 21]
    assert len(set(column(report_df.filter("status = 'ok'"), "check_no"))) == 24
    assert set(column(report_df, "overall_status")) == {"failed"}


def test_large_result_is_not_truncated_and_empty_result_has_placeholder_row(
    odd_warehouse,
):
    checks = [
        Check("all", "diary", lambda diary_df: diary_df.orderBy("diary_id")),
        Check("none", "diary", lambda diary_df: diary_df.limit(0)),
    ]
    *entries, empty_result = column(run_checks(odd_warehouse, checks), "result")
    assert [json.loads(entry)["diary_id"] for entry in entries] == sorted(
        column(odd_warehouse["diary"], "diary_id")
    )
    assert len(entries) > 100 and empty_result is None


@pytest.mark.filterwarnings("error::reelmart.errors.DataProblem")
def test_healthy_warehouse_meets_default_thresholds(spark, odd_warehouse):
    assert set(
        column(queries.validate_row_thresholds(spark, odd_warehouse.root), "status")
    ) == {"ok"}


def test_mart_freshness_reports_row_counts_and_recent_refresh_times(spark, odd_inputs):
    freshness_df = queries.mart_freshness(spark, odd_inputs)
    row_counts_sql = """
        SELECT table_name AS mart_name, NULL AS metric_type, row_count FROM table_sizes
        WHERE table_name LIKE 'mart%' AND table_name NOT IN ('mart_diary_rollup', 'mart_movie_matches')
        UNION ALL SELECT 'mart_diary_rollup', metric_type, count(*) FROM mart_diary_rollup GROUP BY ALL
    """
    assert_matches_sql(
        freshness_df.drop("last_refreshed_at"), odd_inputs, row_counts_sql
    )
    recency_filter = "last_refreshed_at BETWEEN now() - INTERVAL 10 MINUTES AND now()"
    assert freshness_df.filter(recency_filter).count() == freshness_df.count()


def test_row_thresholds_are_inclusive_and_warn_when_not_met(
    spark, odd_inputs, odd_warehouse
):
    [(row_count,)] = select(odd_inputs, "SELECT count(*) FROM diary")
    report_df = queries.validate_row_thresholds(
        spark, odd_warehouse.root, minimums={"diary": row_count}
    )
    assert set(column(report_df, "status")) == {"ok"}
    with pytest.warns(DataProblem, match="diary"):
        queries.validate_row_thresholds(
            spark, odd_warehouse.root, minimums={"diary": row_count + 1}
        )


@pytest.mark.parametrize("minimums", [{"basics": -1}, {"basics; drop": 1}])
def test_invalid_thresholds_are_rejected_before_build(
    spark, odd_warehouse, monkeypatch, minimums
):
    monkeypatch.delattr(queries, "stored_warehouse")
    with pytest.raises(ValueError):
        queries.validate_row_thresholds(spark, odd_warehouse.root, minimums=minimums)


def test_audit_detects_primary_key_violations(spark):
    df = create_small_dataframe(
        spark,
        [("a", None), ("a", None), ("a", ""), (None, "x")],
        "id STRING, part STRING",
    )
    assert_rows(audit_primary_key(df, "t", ["id", "part"]), [("t", 4, 1, 1)])
