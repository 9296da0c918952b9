"""Check that every entry point with a SQL definition matches the result of running that SQL in DuckDB."""

import inspect
import re

import pytest

from reelmart import cli, examples
from reelmart.definitions import get_sql_definition
from tests.support import assert_matches_sql, assert_types_match_sql, get_fixture_dir

JOBS = {name: getattr(examples, name, job) for name, job in cli.JOBS.items()}
JOBS_WITH_DEFINITIONS = [name for name in JOBS if get_sql_definition(name)]
WAREHOUSE_READER_JOBS = [
    name
    for name in JOBS_WITH_DEFINITIONS
    if "location" in inspect.signature(JOBS[name]).parameters
    and not name.startswith("mart_")
]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_reference_sql_on_fixture_tables(spark, capsys, name):
    fixture_dir = get_fixture_dir("sf0.01")
    result_df = JOBS[name](spark, fixture_dir)
    assert_matches_sql(result_df, fixture_dir, get_sql_definition(name))
    assert_types_match_sql(result_df, fixture_dir, get_sql_definition(name))
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_reference_sql_on_edge_cases(
    spark, odd_inputs, odd_warehouse, name
):
    location = odd_warehouse.root if name in WAREHOUSE_READER_JOBS else odd_inputs
    assert_matches_sql(
        JOBS[name](spark, location), odd_inputs, get_sql_definition(name)
    )
