"""Existence, row count and freshness checks for stored tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.operators.joins import union_by_name
from reelmart.session import run_concurrently, create_small_dataframe
from reelmart.storage.warehouse import Warehouse

# Marts built only from the catalogue, which is available in every deployment.
CATALOGUE_MARTS = tuple(
    name for name, mart in MARTS.items() if "diary" not in mart.inputs
)


def _freshness_aggregates() -> list:
    return [F.count("*").alias("row_count"), F.max(REFRESHED_AT).alias(REFRESHED_AT)]


def freshness(
    warehouse: Warehouse, mart_names: Iterable[str] = CATALOGUE_MARTS
) -> DataFrame:
    """Return each mart's row count and latest refresh time."""
    return union_by_name(
        warehouse[name].agg(F.lit(name).alias("mart_name"), *_freshness_aggregates())
        for name in mart_names
    )


def freshness_by_metric(rollup: DataFrame) -> DataFrame:
    """Return the diary mart's row count and latest refresh time for each metric type."""
    return rollup.groupBy("metric_type").agg(*_freshness_aggregates())


def validate_min_row_counts(
    warehouse: Warehouse, thresholds: Mapping[str, int]
) -> None:
    """Reject negative thresholds and invalid table names."""
    if negative := [name for name, min_rows in thresholds.items() if min_rows < 0]:
        raise ValueError(f"minimums must not be negative: {', '.join(negative)}")
    for name in thresholds:
        warehouse.table(name)


def check_row_counts(warehouse: Warehouse, thresholds: Mapping[str, int]) -> DataFrame:
    """Return each table's status: 'missing', 'too_few' or 'ok'. Rows are counted directly from the data files."""
    validate_min_row_counts(warehouse, thresholds)
    existing_tables = [name for name in thresholds if name in warehouse]
    row_counts = run_concurrently(
        warehouse.spark, [warehouse[name].count for name in existing_tables]
    )
    counts_by_table = dict(zip(existing_tables, row_counts, strict=True))

    def check_table(name: str, min_rows: int) -> tuple:
        if name not in counts_by_table:
            return name, min_rows, 0, "missing"
        return (
            name,
            min_rows,
            counts_by_table[name],
            "too_few" if counts_by_table[name] < min_rows else "ok",
        )

    results = [check_table(name, min_rows) for name, min_rows in thresholds.items()]
    schema = "table_name STRING, min_rows BIGINT, row_count BIGINT, status STRING"
    return create_small_dataframe(warehouse.spark, results, schema)
