"""Joins for skewed inputs. A side is broadcast only when Spark determines that it is small enough."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import salted, aqe_handles_skew
from reelmart.storage.scratch import materialize


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``facts`` to ``dimension``, handling skewed join keys in ``facts``.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come
    directly from the join's own shuffle. A dimension that was just deduplicated on the same key does
    not, so the hot key would end up in one task. Adding the key's hash to the join forces that shuffle on
    both sides, and lets the sort compare numbers instead of ids with a long common prefix. The hash is
    truncated to two bytes, which is enough for this, because hashes do not compress. If the session cannot
    split skewed partitions, hot keys are salted instead and identified by the full hash.

    Only the dimension may be broadcast. Spark overestimates the size of a dimension built from joins and would
    broadcast the facts instead, so an inner join runs as a left join followed by dropping unmatched rows.
    """
    join_keys = _normalize_join_keys(on)
    key_hash = F.expr(f"xxhash64({', '.join(f'string({key})' for key in join_keys)})")
    needs_salt = not aqe_handles_skew(facts.sparkSession)
    if not needs_salt:
        key_hash = key_hash.bitwiseAND(0xFFFF)
    facts, dimension = (
        side.withColumn("_key_hash", key_hash) for side in (facts, dimension)
    )
    helper_columns = ["_key_hash"]
    if needs_salt:
        facts, dimension = salted(facts, dimension, "_key_hash", "_salt")
        helper_columns.append("_salt")
    if how != "inner":
        return facts.join(dimension, [*helper_columns, *join_keys], how).drop(
            *helper_columns
        )
    joined = facts.join(
        dimension.withColumn("_found", F.col("_key_hash")),
        [*helper_columns, *join_keys],
        "left",
    )
    return joined.filter("_found <=> _key_hash").drop(*helper_columns, "_found")


def probe(
    batch: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` for a batch that is typically much smaller than the table.

    The table is first semi-joined to the batch's keys. As long as those are small enough to broadcast, the
    full table is only scanned, not shuffled.
    """
    join_keys = _normalize_join_keys(on)
    return lookup(
        batch,
        table.join(batch.select(*join_keys).distinct(), join_keys, "left_semi"),
        join_keys,
        how,
    )


def pad_missing_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Append a null-filled row for each key missing from ``facts``. ``keys`` must be distinct.

    Spark cannot split a skewed partition on the right side of a left join. An inner ``lookup`` from the padded
    rows gives the same result with the facts on the left side.
    """
    facts = materialize(facts)
    return union_by_name(
        [
            facts,
            keys.join(facts.select(keys.columns).distinct(), keys.columns, "left_anti"),
        ]
    )


def with_group_total(
    df: DataFrame, group_column: str, measure: str, name: str
) -> DataFrame:
    """Add the per-group sum of ``measure`` as column ``name``, treating null as its own group.

    Reads ``df`` twice rather than using a window, which would move an entire group into one task.
    """
    keyed = df.withColumn("_group", F.struct(group_column))
    totals = keyed.groupBy("_group").agg(F.sum(measure).alias(name))
    return lookup(keyed, totals, "_group").drop("_group")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
