"""Entry points for refreshing an entire warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.marts.build import require_non_empty_tables
from reelmart.marts.catalog import MARTS
from reelmart.plans.refresh import (
    ALL_TABLES,
    WRITTEN,
    refresh,
    require_success,
    with_upstream,
)
from reelmart.session import create_small_dataframe
from reelmart.sources.inputs import Inputs
from reelmart.storage.warehouse import Warehouse


def _resolve_tables_except(skipped: Sequence[str]) -> tuple[str, ...]:
    if unknown := set(skipped) - set(ALL_TABLES):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    return tuple(with_upstream([name for name in ALL_TABLES if name not in skipped]))


def refresh_warehouse(
    spark: SparkSession,
    inputs: str,
    warehouse: str | None = None,
    strict: bool = False,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Load all inputs, build and export all marts, and return each table's row and document counts.

    Completed work is never repeated. If a job fails, all jobs that do not depend on it still finish before
    the run fails. ``skip`` excludes tables that no other selected table depends on, such as a diary mart
    maintained by a streaming job.
    """
    target = Warehouse.at(spark, warehouse)
    tables = _resolve_tables_except(skip)
    require_success(refresh(target, Inputs(spark, inputs), tables, strict=strict))
    require_non_empty_tables(target, tables, "a complete warehouse")

    def summarize_table(name: str) -> tuple:
        layer, document_count = (
            ("mart", target.index(name).row_count())
            if name in MARTS
            else ("staging", None)
        )
        return name, layer, target.table(name).row_count(), document_count

    schema = "table_name STRING, layer STRING, row_count BIGINT, documents BIGINT"
    return create_small_dataframe(spark, map(summarize_table, tables), schema)


def refresh_stale_marts(
    spark: SparkSession, location: str, skip: Sequence[str] = ()
) -> DataFrame:
    """Rebuild and export only the marts whose inputs changed, and report which were rebuilt."""
    warehouse = Warehouse(spark, location)
    tables = _resolve_tables_except(skip)
    counts_before = {
        name: warehouse.table(name).row_count() for name in MARTS if name in tables
    }
    results = refresh(warehouse, tables=tables)
    require_success(results)
    changes = [
        (
            name,
            results[name].status == WRITTEN,
            rows_before,
            warehouse.table(name).row_count(),
        )
        for name, rows_before in counts_before.items()
    ]
    schema = "mart_name STRING, rebuilt BOOLEAN, rows_before BIGINT, rows_after BIGINT"
    return create_small_dataframe(spark, changes, schema)


def list_unused_parts(spark: SparkSession, location: str) -> DataFrame:
    """List warehouse directories that are safe to delete while no job is running. The library never deletes data."""
    return create_small_dataframe(
        spark,
        [(path,) for path in Warehouse(spark, location).unused_parts()],
        "path STRING",
    )
