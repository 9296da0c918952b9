"""Entry points for data quality audits and checks.

Checks on stored tables take a warehouse as ``location``. Given a directory of raw inputs instead, they first
build the required tables in the shared scratch directory, which serves as a dry run for those inputs.
"""

import warnings
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import DataProblem
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.marts.diary import find_tag_collisions
from reelmart.operators.joins import union_by_name
from reelmart.plans.refresh import ALL_TABLES, stored_warehouse
from reelmart.plans.tables import open_tables
from reelmart.quality.audits import (
    audit_raw_keys,
    audit_foreign_keys,
    count_rejections_by_reason,
    audit_primary_key,
)
from reelmart.quality.suite import find_longest_series, build_mart_checks, run_checks
from reelmart.quality.volumes import (
    CATALOGUE_MARTS,
    validate_min_row_counts,
    freshness,
    freshness_by_metric,
    check_row_counts,
)
from reelmart.sources.inputs import Inputs
from reelmart.staging.rules import DUMPS, STAGING
from reelmart.storage.warehouse import Warehouse

_DIARY_MART = "mart_diary_rollup"


def audit_dump_keys(spark: SparkSession, inputs: str) -> DataFrame:
    """Count missing, duplicate and conflicting keys in each raw dump, for review before loading."""
    source = Inputs(spark, inputs)
    return union_by_name(audit_raw_keys(source.raw(dump.table), dump) for dump in DUMPS)


def audit_rejected_rows(spark: SparkSession, inputs: str) -> DataFrame:
    """Count the rows that would be quarantined, by table and reason, to show whether a strict run can succeed."""
    source = Inputs(spark, inputs)
    return union_by_name(
        count_rejections_by_reason(source.raw(table), spec)
        for table, spec in STAGING.items()
    )


def audit_orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Count references to titles and people missing from the catalogue, which the marts drop or leave unnamed."""
    return audit_foreign_keys(open_tables(spark, location))


def audit_tag_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Return the diary tags that collide after truncation in the diary mart."""
    return find_tag_collisions(open_tables(spark, location)["diary"])


def audit_stored_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check every stored table for duplicate keys and for nulls in its leading key column."""
    warehouse = stored_warehouse(spark, location, ALL_TABLES)
    primary_keys = {
        name: table.key or ("diary_id",) for name, table in (STAGING | MARTS).items()
    }
    return union_by_name(
        audit_primary_key(warehouse[name], name, key)
        for name, key in primary_keys.items()
        if name in warehouse
    )


def mart_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count and refresh time of each catalogue mart, and of the diary mart per metric type."""
    warehouse = stored_warehouse(spark, location, [*CATALOGUE_MARTS, _DIARY_MART])
    by_metric = freshness_by_metric(warehouse[_DIARY_MART]).withColumn(
        "mart_name", F.lit(_DIARY_MART)
    )
    return union_by_name([freshness(warehouse), by_metric]).select(
        "mart_name", "metric_type", "row_count", REFRESHED_AT
    )


def validate_row_thresholds(
    spark: SparkSession,
    location: str,
    min_rows: int = 1,
    minimums: Mapping[str, int] = MappingProxyType({}),
) -> DataFrame:
    """Check that each catalogue table has at least ``min_rows`` rows; ``minimums`` overrides that or adds tables."""
    thresholds = dict.fromkeys(
        [*(dump.table for dump in DUMPS), *CATALOGUE_MARTS], min_rows
    ) | dict(minimums)
    validate_min_row_counts(Warehouse(spark, location), thresholds)
    warehouse = stored_warehouse(spark, location, thresholds.keys() & ALL_TABLES)
    results_df = check_row_counts(warehouse, thresholds)
    if failed_tables := [
        row.table_name for row in results_df.filter("status <> 'ok'").collect()
    ]:
        warnings.warn(
            f"row thresholds are not met by {', '.join(failed_tables)}",
            DataProblem,
            stacklevel=2,
        )
    return results_df


def validate_marts(
    spark: SparkSession, location: str, series_title: str | None = None
) -> DataFrame:
    """Run the 27 mart checks and return each check's status and full result, with the overall status.

    Three checks focus on ``series_title``, which defaults to the series with the most episodes.
    """
    warehouse = stored_warehouse(spark, location, [*CATALOGUE_MARTS, _DIARY_MART])
    return run_checks(
        warehouse, build_mart_checks(series_title or find_longest_series(warehouse))
    )
