"""Deterministic deduplication by key, using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``.

    Spark applies the limit before and after the shuffle (``WindowGroupLimit``), so each task shuffles at most
    ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= n)
        .drop("_position")
    )


def aggregate_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key without the ``order_by`` columns, which must have no ties within a key.

    Unlike ``top_n_per_key``, this is an aggregate, so Spark knows the key is unique and can eliminate a left
    join to it when no column is used. A semi join on the key is also pushed below the shuffle. This suits narrow
    lookup tables but is slower for wide rows.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    return df.groupBy(*key_columns).agg(
        *[F.min_by(name, sort_key).alias(name) for name in value_columns]
    )
