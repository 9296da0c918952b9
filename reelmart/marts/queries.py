"""Entry points that build one mart each.

``location`` is either a warehouse or a directory of raw inputs. For a warehouse, the job reads its stored
tables and overwrites its mart. Raw inputs are staged on the fly and the mart is written to the shared scratch
directory. ``warehouse`` overrides the output location. Each job validates its inputs, writes the mart, exports
its documents, logs its profile and returns the stored rows without the refresh timestamp.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.exports.documents import export_mart
from reelmart.marts.build import build_mart
from reelmart.marts.catalog import MARTS, REFRESHED_AT
from reelmart.plans.tables import DerivedTables, open_tables, output_warehouse
from reelmart.quality.profiles import report_profile
from reelmart.session import run_concurrently
from reelmart.sources.inputs import Inputs
from reelmart.storage.warehouse import Tables


def _run(name: str, tables: Tables, output_root: str | None) -> DataFrame:
    mart = MARTS[name]
    warehouse = output_warehouse(tables, output_root)
    build_mart(mart, tables, warehouse)
    post_build_tasks = [
        partial(export_mart, mart, warehouse),
        partial(report_profile, name, warehouse, tables),
    ]
    run_concurrently(tables.spark, post_build_tasks)
    return warehouse[name].drop(REFRESHED_AT)


def mart_titles_enriched(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of all titles with their rating, rating bucket and era."""
    return _run("mart_titles_enriched", open_tables(spark, location), warehouse)


def mart_movie_credits(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart that lists each movie's credits for the five roles."""
    return _run("mart_movie_credits", open_tables(spark, location), warehouse)


def mart_director_credits(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of director-cinematographer collaborations."""
    return _run("mart_director_credits", open_tables(spark, location), warehouse)


def mart_episode_enriched(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of episodes with their series, rating and localisation coverage."""
    return _run("mart_episode_enriched", open_tables(spark, location), warehouse)


def mart_episode_credits(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of all episode credits."""
    return _run("mart_episode_credits", open_tables(spark, location), warehouse)


def mart_series_people_rollup(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of episode credits aggregated by series, person and credit type."""
    return _run("mart_series_people_rollup", open_tables(spark, location), warehouse)


def mart_series_akas(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of episode titles per region and language."""
    return _run("mart_series_akas", open_tables(spark, location), warehouse)


def mart_diary_rollup(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart of viewing statistics: overall, by month, by release year and by tag."""
    return _run("mart_diary_rollup", open_tables(spark, location), warehouse)


def mart_movie_matches(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the mart that matches diary entries to catalogue movies."""
    return _run("mart_movie_matches", open_tables(spark, location), warehouse)


def movie_matches_without_ratings(
    spark: SparkSession, inputs: str, warehouse: str | None = None
) -> DataFrame:
    """Match raw diary entries to raw titles as if no ratings were loaded yet; ties are broken by lowest id."""
    return _run(
        "mart_movie_matches",
        DerivedTables(Inputs(spark, inputs), without=["ratings"]),
        warehouse,
    )
