"""Build marts and write them to the warehouse."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.errors import MissingInputError
from reelmart.marts.catalog import REFRESHED_AT, Mart
from reelmart.session import run_concurrently
from reelmart.storage.warehouse import Tables, Warehouse
from reelmart.streaming.upkeep import require_sole_writer


def with_refresh_timestamp(df: DataFrame) -> DataFrame:
    """Add a refresh timestamp column set to the current time."""
    return df.withColumn(REFRESHED_AT, F.lit(datetime.now(UTC)))


def require_non_empty_tables(
    tables: Tables, names: tuple[str, ...], required_by: str
) -> None:
    """Raise ``MissingInputError`` listing any tables that are missing or empty."""
    non_empty_flags = run_concurrently(
        tables.spark, [partial(tables.has_rows, name) for name in names]
    )
    if missing := [
        name
        for name, has_rows in zip(names, non_empty_flags, strict=True)
        if not has_rows
    ]:
        raise MissingInputError(
            f"{required_by} needs tables that are missing or empty: {', '.join(missing)}"
        )


def build_mart(mart: Mart, tables: Tables, warehouse: Warehouse) -> int:
    """Check that no stream maintains the mart and its required inputs are non-empty, then call ``write_mart``."""
    require_sole_writer(warehouse.table(mart.name), None)
    for upstream_mart, columns in mart.reads.items():
        tables.keep(upstream_mart, columns)
    require_non_empty_tables(tables, mart.required, mart.name)
    return write_mart(mart, tables, warehouse)


def write_mart(mart: Mart, tables: Tables, warehouse: Warehouse) -> int:
    """Overwrite the stored mart and return its row count.

    Missing columns are first added to a mart written by an older release, so readers that expect the new schema
    work during the rebuild and even if it fails.
    """
    input_versions = warehouse.state_of(mart.inputs) if tables is warehouse else None
    inputs = mart.read_inputs(tables)
    inputs.update({name: clean(inputs[name]) for name, clean in mart.guards.items()})
    mart_df = with_refresh_timestamp(mart.transform(*inputs.values()))
    table = warehouse.table(mart.name)
    table.add_columns(mart_df.schema)
    return table.replace(mart_df, input_versions).rows


def is_current(mart: Mart, warehouse: Warehouse) -> bool:
    """Return whether the mart was last built from the current versions of its inputs.

    The input versions are stored with the mart itself, so a pending rebuild is never missed.
    """
    last_part = warehouse.table(mart.name).last_part()
    return last_part is not None and last_part.label == warehouse.state_of(mart.inputs)


def refresh_mart(mart: Mart, warehouse: Warehouse) -> bool:
    """Rebuild a mart from the warehouse tables if it is stale, and return whether it was rebuilt."""
    if is_current(mart, warehouse):
        return False
    build_mart(mart, warehouse, warehouse)
    return True
