"""Shared helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelmart.definitions import definitions
from tests.support import assert_rows, get_fixture_dir

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def read_fixture_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_fixture_dir(scale)}/{table_name}.parquet").to_pylist()


def write_with_edge_cases(
    output_dir, table_name: str, column: str, values: list, scale: str = "sf0.001"
) -> list[dict]:
    """Write a fixture table to ``output_dir`` with one extra row per value, and return all its rows."""
    fixture_table = pq.read_table(f"{get_fixture_dir(scale)}/{table_name}.parquet")
    edge_case_rows = [
        {fixture_table.schema.names[0]: 10**6 + i, column: value}
        for i, value in enumerate(values)
    ]
    combined_table = pa.concat_tables(
        [fixture_table, pa.Table.from_pylist(edge_case_rows, fixture_table.schema)]
    )
    pq.write_table(combined_table, f"{output_dir}/{table_name}.parquet")
    return combined_table.to_pylist()


def assert_matches_reference_sql(query, spark, input_dir, table_name: str) -> DataFrame:
    """Assert that the query matches its reference SQL on the leading columns the SQL defines, and return its result."""
    result_df = query(spark, str(input_dir))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{input_dir}/{table_name}.parquet'"
        )
        cursor = connection.execute(definitions()[query.__name__])
        expected_columns = [field[0] for field in cursor.description]
        assert result_df.columns[: len(expected_columns)] == expected_columns
        assert_rows(result_df.select(expected_columns), cursor.fetchall())
    return result_df


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
