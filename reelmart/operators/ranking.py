"""Ordering, top-k, sampling and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.storage.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def sort_order(*column_names: str) -> list[Column]:
    """Build nulls-last sort expressions; a leading '-' sorts that column in descending order."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in column_names
    ]


def first_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps only its local top rows, which avoids a full sort."""
    if limit < 1:
        raise ValueError(
            f"the number of rows asked for must be at least 1, not {limit}"
        )
    return df.orderBy(*order_by).limit(limit)


def rank_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank in a leading ``place`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return first_rows(df, order_by, limit).select(rank.alias("place"), "*")


def sample(df: DataFrame, key_columns: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly. The result depends on the seed and keys, not on the partitioning."""
    return first_rows(
        df, [F.xxhash64(F.lit(seed), *key_columns), *sort_order(*key_columns)], n
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a DataFrame of any size. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized with their position in the partition, which keeps
    the numbers stable if an executor is lost. Only the per-partition counts are processed in a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("_id", _POSITION_BITS))
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        "_range", (preceding_rows + start - F.col("first_id")).alias("_shift")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )
