"""Helpers shared by the tests."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmart.definitions import build_standalone_sql
from reelmart.session import create_small_dataframe
from reelmart.sources.layouts import LAYOUTS
from reelmart.staging.rules import STAGING


def get_fixture_dir(scale_factor: str) -> str:
    """Return the directory of fixture tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in the directory."""
    connection = duckdb.connect()
    for file in [
        *Path(input_dir).glob("raw_*.parquet"),
        *Path(input_dir).glob("tsv_lines.parquet"),
    ]:
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def run_reference_query(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the raw tables and the library's SQL definitions in DuckDB, returning column names and rows."""
    with connect(input_dir) as connection:
        result = connection.execute(build_standalone_sql(sql))
        return [column[0] for column in result.description], result.fetchall()


def select(input_dir: str, sql: str) -> list[tuple]:
    return run_reference_query(input_dir, sql)[1]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, comparing non-float values first to tolerate floating-point error."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)]) + repr(
            row
        )

    return sorted(map(tuple, rows), key=sort_key)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order and within float tolerance."""
    actual_rows = sort_rows(actual_df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, input_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_reference_query(input_dir, sql)
    assert actual_df.columns == expected_columns
    assert_rows(actual_df, expected_rows)


def assert_types_match_sql(actual_df: DataFrame, input_dir: str, sql: str) -> None:
    duckdb_to_spark = {"varchar": "string", "integer": "int", "hugeint": "bigint"}
    with connect(input_dir) as connection:
        duckdb_types = [
            row[1].lower()
            for row in connection.execute(
                f"DESCRIBE {build_standalone_sql(sql)}"
            ).fetchall()
        ]
    assert [data_type for _, data_type in actual_df.dtypes] == [
        duckdb_to_spark.get(name, name) for name in duckdb_types
    ]


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def raw(
    spark: SparkSession, table: str, *rows: Sequence[str | None], first_line: int = 1
) -> DataFrame:
    """Build a raw DataFrame with sequential line numbers, padding missing trailing columns with nulls."""
    column_names = LAYOUTS[table].cells
    padded_rows = [
        (first_line + n, *row, *[None] * (len(column_names) - len(row)))
        for n, row in enumerate(rows)
    ]
    return create_small_dataframe(
        spark,
        padded_rows,
        ", ".join(["line_no BIGINT", *(f"{name} STRING" for name in column_names)]),
    )


def build_staging_df(
    spark: SparkSession, table: str, *rows: Sequence[str | None]
) -> DataFrame:
    return STAGING[table].stage(raw(spark, table, *rows))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
