"""DataFrame helpers shared by several operators."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup
from reelmart.storage.files import Folder
from reelmart.storage.scratch import materialize, materialize_with_count

# At this row count, a table with a few numbers or digests per row is well under 100 MB.
BROADCAST_ROWS = 500_000

# Minimum amount of compressed text that justifies a separate task.
MIN_TASK_BYTES = 1 << 20

# Approximate size of a full Parquet row group, which Spark cannot split.
_ROW_GROUP_BYTES = 128 << 20

_RANDOM_KEY_RANGE = 1 << 40


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(folder, name))


def read_table_parallel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the same rows as ``read_table``, partitioned for work that costs far more per row than a copy.

    A table with so few files and row groups that half the cores would be idle is first rewritten as one file per core.
    Other tables are read in place, so the copy never exceeds 64 MB per core.
    """
    df = read_table(spark, folder, name)
    size_bytes = Folder(spark, _table_path(folder, name)).total_bytes()
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    if (
        2 * size_bytes > num_tasks * _ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) > num_tasks
    ):
        return df
    return materialize(df.repartition(num_tasks))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once and replacing columns with the same names."""
    temp_col = f"result_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def adaptive_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table of fixed-width rows to a fact table whose join key may be skewed.

    The lookup table is materialized and counted first. Up to ``BROADCAST_ROWS`` rows, it is broadcast to avoid
    shuffling the facts; larger tables use a shuffle join that splits hot keys. Both strategies return the same rows.
    """
    right_df, num_rows = materialize_with_count(lookup_df)
    return (
        facts_df.join(F.broadcast(right_df), on, how)
        if num_rows <= BROADCAST_ROWS
        else lookup(facts_df, right_df, on, how)
    )


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1), for reproducible sampling."""
    return F.pmod(F.xxhash64(*columns), F.lit(_RANDOM_KEY_RANGE)) / _RANDOM_KEY_RANGE


def repartition_evenly(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Materialize and count the rows, then repartition them round-robin regardless of their keys or byte size."""
    materialized_df, num_rows = materialize_with_count(df)
    return materialized_df.repartition(max(math.ceil(num_rows / rows_per_task), 1))
