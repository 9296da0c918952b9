import pytest

from reelmart.plans.refresh import ALL_TABLES
from reelmart.quality.profiles import COLLIDING_TAGS, report_profile
from tests.support import (
    column,
    sort_rows,
    run_reference_query,
    select,
    build_staging_df,
)

PROFILE_METRICS_SQL = {
    "principals": """count_if(category = 'cinematographer' OR contains(lower(job), 'director of photography'))
                     AS cinematographer_credits""",
    "mart_titles_enriched": "count_if(rating_bucket <> 'unrated') AS rated_rows",
    "mart_movie_credits": ", ".join(
        f"count(nullif({role}_nconsts, '')) AS with_{role}"
        for role in "directors actors dop editor composer".split()
    ),
    "mart_director_credits": "count(dop_nconst) AS with_dop",
    "mart_episode_enriched": "count(average_rating) AS rated_rows",
    "mart_episode_credits": "count(DISTINCT series_tconst) AS series, count(DISTINCT episode_tconst) AS episodes",
    "mart_series_people_rollup": "count(DISTINCT series_tconst) AS series",
    "mart_series_akas": "count(DISTINCT region) AS regions",
    "mart_diary_rollup": "(SELECT count(*) FROM audit_tag_collisions) AS tags_merged_by_the_cut",
    "mart_movie_matches": "count(matched_tconst) AS matched_rows",
}

# Reference SQL for selected columns of each ordered sample. Unlisted tables sample five arbitrary rows (ten for marts).
PROFILE_SAMPLES_SQL = {
    "ratings": {"most_voted": "num_votes FROM {} ORDER BY 1 DESC LIMIT 5"},
    "diary": {"latest": "entry_date, diary_id FROM {} ORDER BY ALL DESC LIMIT 5"},
    "mart_titles_enriched": {
        "per_era_and_bucket": "era, rating_bucket, count(*) AS count FROM {} GROUP BY ALL",
        "most_voted": "num_votes FROM {} ORDER BY 1 DESC LIMIT 5",
    },
    "mart_movie_credits": {"most_voted": "num_votes FROM {} ORDER BY 1 DESC LIMIT 10"},
    "mart_director_credits": {
        "largest": "movie_count, total_votes FROM {} ORDER BY ALL DESC LIMIT 10"
    },
    "mart_series_people_rollup": {
        "most_episodes": "episode_count FROM {} ORDER BY 1 DESC LIMIT 10"
    },
    "mart_series_akas": {"most_titles": "aka_count FROM {} ORDER BY 1 DESC LIMIT 10"},
    "mart_diary_rollup": {
        "commonest_tags": "films_logged FROM {} WHERE metric_type = 'tag' ORDER BY 1 DESC LIMIT 10",
        "latest_months": "metric_key FROM {} WHERE metric_type = 'watched_month' ORDER BY 1 DESC LIMIT 6",
    },
    "mart_movie_matches": {
        "commonest_unmatched": """count(*) AS count FROM {} WHERE matched_tconst ISNULL
                                  GROUP BY film_name, film_year ORDER BY 1 DESC LIMIT 10"""
    },
}


@pytest.mark.parametrize("name", ALL_TABLES)
def test_profile_metrics_and_samples_match_reference_sql(
    odd_inputs, odd_warehouse, name
):
    profile = report_profile(name, odd_warehouse)
    metric_names, [expected_metrics] = run_reference_query(
        odd_inputs,
        f"SELECT count(*) AS row_count, {PROFILE_METRICS_SQL.get(name, '')} FROM {name}",
    )
    assert tuple(map(profile.pop, metric_names)) == expected_metrics
    for sample_name, sql in PROFILE_SAMPLES_SQL.get(name, {}).items():
        columns, expected = run_reference_query(
            odd_inputs, "SELECT " + sql.format(name)
        )
        assert sort_rows(
            [row[col_name] for col_name in columns] for row in profile.pop(sample_name)
        ) == sort_rows(expected)
    if name not in PROFILE_SAMPLES_SQL:
        table_rows = select(odd_inputs, f"SELECT * FROM {name}")
        sample = profile.pop("sample")
        assert len(sample) == min(
            len(table_rows), 10 if name.startswith("mart_") else 5
        )
        assert all(
            tuple(row.values())[: len(table_rows[0])] in table_rows for row in sample
        )
    assert not profile


def test_all_tag_truncation_collisions_are_persisted(
    spark, warehouse, odd_warehouse, caplog
):
    tags = [f"{'x' * 100}{suffix}" for suffix in range(16)]
    warehouse.table("diary").replace(
        build_staging_df(spark, "diary", ("", "A", "", "", "", "", ",".join(tags)))
    )
    warehouse.table("mart_diary_rollup").replace(odd_warehouse["mart_diary_rollup"])
    assert (
        report_profile("mart_diary_rollup", warehouse)["tags_merged_by_the_cut"] == 16
    )
    assert sorted(column(warehouse.extract(COLLIDING_TAGS).read(), "tag")) == sorted(
        tags
    )
    assert (
        "16 different tags" in caplog.text
        and warehouse.extract(COLLIDING_TAGS).path in caplog.text
    )
