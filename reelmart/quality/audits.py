"""Audits of primary keys and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import total
from reelmart.functions.text import is_non_empty
from reelmart.operators.joins import union_by_name
from reelmart.operators.sieve import split_duplicate_candidates
from reelmart.session import create_small_dataframe
from reelmart.staging.rules import StagingSpec
from reelmart.storage.warehouse import Tables

# Columns that reference title or person IDs, by table.
FOREIGN_KEYS = {
    "ratings": ("tconst",),
    "akas": ("title_id",),
    "crew": ("tconst", "directors", "writers"),
    "episodes": ("tconst", "parent_tconst"),
    "principals": ("tconst", "nconst"),
    "names": ("known_for_titles",),
}
_PERSON_FOREIGN_KEYS = ("principals.nconst", "crew.directors", "crew.writers")
_LIST_FOREIGN_KEYS = ("names.known_for_titles", "crew.directors", "crew.writers")


def audit_raw_keys(raw_df: DataFrame, dump: StagingSpec) -> DataFrame:
    """Return a one-row summary of a raw dump's missing keys, duplicate keys and keys with conflicting rows.

    Exact duplicates are collapsed first, so each remaining row is a distinct variant of its key.
    """
    key_exprs = [F.expr(dump.value(name)).alias(name) for name in dump.key]
    value_cols = [name for name in dump.layout.cells if name not in dump.key]
    variants = raw_df.groupBy(*key_exprs, *value_cols).agg(F.count("*").alias("copies"))
    key_counts = variants.groupBy(*dump.key).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in dump.key))
    return key_counts.agg(
        F.lit(dump.layout.raw_table).alias("table_name"),
        total("rows").alias("row_count"),
        total(F.when(~has_key, F.col("rows"))).alias("missing_key_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
    )


def count_rejections_by_reason(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    """Count the raw rows a load would reject for each reason, with the first affected line number."""
    by_reason = spec.rejected(raw_df).groupBy(
        F.lit(spec.table).alias("table_name"), "reason"
    )
    return by_reason.agg(
        F.count("*").alias("rejected_rows"), F.min("line_no").alias("first_line_no")
    )


def audit_primary_key(df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a table's primary key violations. Parquet does not enforce key constraints.

    Full keys are shuffled only for duplicate candidates.
    """
    unique_df, candidates_df = split_duplicate_candidates(df.select(*key), key)
    key_counts = union_by_name(
        [
            candidates_df.groupBy(*key).agg(F.count("*").alias("rows")),
            unique_df.withColumn("rows", F.lit(1)),
        ]
    )
    return key_counts.agg(
        F.lit(name).alias("table_name"),
        total("rows").alias("row_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        total(F.when(F.col(key[0]).isNull(), F.col("rows"))).alias("unidentified_rows"),
    )


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Count total and orphaned references for each column in ``FOREIGN_KEYS``.

    Each table is read once. IDs are aggregated before the join, so a person with many credits is a single row.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{table}.{column}', {column}" for column in FOREIGN_KEYS[table]
        )
        return tables[table].selectExpr(
            f"stack({len(FOREIGN_KEYS[table])}, {stack_args}) AS (link, value)"
        )

    is_list = F.col("link").isin(*_LIST_FOREIGN_KEYS)
    reference_counts = (
        union_by_name(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .withColumn(
            "id",
            F.explode(
                F.when(is_list, F.split("value", ",")).otherwise(F.array("value"))
            ),
        )
        .withColumn("id", F.when(is_list, F.trim("id")).otherwise(F.col("id")))
        .filter(is_non_empty("id"))
        .groupBy("link", "id")
        .count()
        .withColumn("is_person", F.col("link").isin(*_PERSON_FOREIGN_KEYS))
    )
    titles = tables["basics"].selectExpr(
        "tconst AS id", "false AS is_person", "true AS known"
    )
    people = tables["names"].selectExpr(
        "nconst AS id", "true AS is_person", "true AS known"
    )
    joined_df = reference_counts.join(
        titles.unionByName(people), ["id", "is_person"], "left"
    )

    foreign_key_names = [
        (f"{table}.{column}",)
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    with_all_keys = union_by_name(
        [
            joined_df,
            create_small_dataframe(tables.spark, foreign_key_names, "link STRING"),
        ]
    )
    orphan_count = F.when(F.col("known").isNull(), F.col("count"))
    return with_all_keys.groupBy("link").agg(
        total("count").alias("reference_count"),
        total(orphan_count).alias("orphan_count"),
        F.count(orphan_count).alias("orphan_ids"),
    )
