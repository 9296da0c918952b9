import shutil

import pyarrow.parquet as pq
import pytest

from reelmart.definitions import get_sql_definition
from reelmart.errors import PipelineError
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.plans.queries import refresh_stale_marts, refresh_warehouse
from reelmart.plans.refresh import (
    ALL_TABLES,
    FAILED,
    HELD_BACK,
    WRITTEN,
    refresh,
    with_upstream,
)
from reelmart.sources.inputs import Inputs
from reelmart.staging.loads import load_dump
from reelmart.staging.rules import AKAS
from reelmart.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, raw


@pytest.fixture
def built(spark, odd_warehouse, tmp_path):
    """Return a copy of the edge-case warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(odd_warehouse.root, tmp_path / "copy"))


def get_names_with_status(outcomes: dict, status: str) -> set[str]:
    return {name for name, outcome in outcomes.items() if outcome.status == status}


@pytest.mark.parametrize("name", ALL_TABLES)
def test_stored_tables_match_sql_definitions(odd_inputs, odd_warehouse, name):
    assert_matches_sql(
        odd_warehouse[name].drop(REFRESHED_AT, "loaded_at"),
        odd_inputs,
        get_sql_definition(name),
    )


def test_refresh_is_noop_when_inputs_are_unchanged(spark, odd_inputs, built):
    state_before = built.state_of(ALL_TABLES), [
        built.index(name).version() for name in MARTS
    ]
    summary_df = refresh_warehouse(spark, odd_inputs, built.root)
    assert_matches_sql(summary_df, odd_inputs, get_sql_definition("refresh_warehouse"))
    assert (
        built.state_of(ALL_TABLES),
        [built.index(name).version() for name in MARTS],
    ) == state_before


def test_failure_blocks_only_downstream_tables_and_retry_writes_only_missing_tables(
    spark, odd_inputs, warehouse, failing_commit
):
    inputs = Inputs(spark, odd_inputs)
    with failing_commit("tables/akas"), failing_commit("indexes/mart_episode_credits"):
        initial_outcomes = refresh(warehouse, inputs, profile=False)
    assert get_names_with_status(initial_outcomes, FAILED) == {
        "akas",
        "mart_episode_credits",
    }
    assert get_names_with_status(initial_outcomes, HELD_BACK) == {
        "mart_episode_enriched",
        "mart_series_akas",
    }

    retry_outcomes = refresh(warehouse, inputs, profile=False)
    assert get_names_with_status(retry_outcomes, WRITTEN) == {
        "akas",
        "mart_episode_enriched",
        "mart_series_akas",
    }
    summary_df = refresh_warehouse(spark, odd_inputs, warehouse.root)
    assert_matches_sql(summary_df, odd_inputs, get_sql_definition("refresh_warehouse"))


def test_upstream_change_rebuilds_downstream_marts_after_interruption(
    spark, built, stop_at
):
    episode_id = built["mart_episode_enriched"].first().episode_tconst
    load_dump(raw(spark, "akas", (episode_id, "99", "New", "ZZ")), AKAS, built)
    unaffected_marts = set(MARTS) - {"mart_episode_enriched", "mart_series_akas"}
    state_before = built.state_of(unaffected_marts)
    with stop_at("tables/mart_series_akas"):
        refresh_stale_marts(spark, built.root)

    rebuilt = refresh_stale_marts(spark, built.root).filter("rebuilt").collect()
    assert [(row.mart_name, row.rows_after - row.rows_before) for row in rebuilt] == [
        ("mart_series_akas", 1)
    ]
    assert built.state_of(unaffected_marts) == state_before
    assert (
        built.index("mart_series_akas")
        .read()
        .filter(f"doc_id = '{episode_id}::ZZ::na'")
        .count()
        == 1
    )


def test_refresh_detects_changed_input_file(spark, odd_inputs, warehouse, tmp_path):
    input_dir = shutil.copytree(odd_inputs, tmp_path / "inputs")
    inputs = Inputs(spark, str(input_dir))
    tables = ["mart_diary_rollup", "names"]
    refresh(warehouse, inputs, tables)
    pq.write_table(
        pq.read_table(input_dir / "raw_diary.parquet").slice(0, 50),
        input_dir / "raw_diary.parquet",
    )
    assert get_names_with_status(refresh(warehouse, inputs, tables), WRITTEN) == {
        "diary",
        "mart_diary_rollup",
    }


def test_optional_ratings_block_marts_on_load_failure_but_not_when_missing(
    spark, odd_inputs, warehouse, failing_commit, tmp_path
):
    tables = ["mart_movie_matches"]
    refresh_options = {"export": False, "profile": False}
    with failing_commit("tables/ratings"):
        outcomes = refresh(
            warehouse, Inputs(spark, odd_inputs), tables, **refresh_options
        )
    assert (
        get_names_with_status(outcomes, HELD_BACK) == set(tables)
        and tables[0] not in warehouse
    )

    no_ratings_dir = shutil.copytree(
        odd_inputs, tmp_path / "unrated", ignore=shutil.ignore_patterns("raw_ratings*")
    )
    assert (
        refresh(
            warehouse, Inputs(spark, str(no_ratings_dir)), tables, **refresh_options
        )[tables[0]].status
        == WRITTEN
    )


def test_refresh_without_inputs_reports_failed_and_blocked_tables(spark, tmp_path):
    with pytest.raises(
        PipelineError, match="basics failed.*mart_series_akas held back"
    ):
        refresh_warehouse(spark, str(tmp_path))


def test_with_upstream_returns_tables_in_dependency_order():
    assert with_upstream(["mart_series_akas"]) == [
        *["basics", "ratings", "akas", "episodes"],
        *["mart_episode_enriched", "mart_series_akas"],
    ]
    with pytest.raises(ValueError):
        with_upstream(["mart_unknown"])
