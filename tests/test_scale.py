"""Tests, run on small data, for physical plan properties that only matter at cluster scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart import examples
from reelmart.definitions import get_sql_definition
from reelmart.marts.catalog import MARTS
from reelmart.marts.episodes import episode_credits, episode_enriched, series_akas
from reelmart.marts.matches import movie_matches
from reelmart.marts.movies import director_credits, movie_credits
from reelmart.operators import skew
from reelmart.operators.joins import lookup, probe
from reelmart.plans.tables import open_tables
from reelmart.reports import movies
from reelmart.reports import queries as reports
from reelmart.sources.layouts import LAYOUTS
from reelmart.staging.rules import STAGING
from reelmart.storage.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    column,
    get_final_plan,
    get_fixture_dir,
)

ROWS = 60_000


@pytest.fixture
def as_if_huge(settings):
    """Disable automatic broadcast joins and lower the AQE thresholds so small data triggers skew handling."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def generate_staging_df(spark, table: str, **column_exprs: str):
    """Build a staging table from ``ROWS`` raw rows whose columns are SQL expressions over ``id``."""
    columns = [
        f"string({column_exprs.get(name, 'NULL')}) AS {name}"
        for name in LAYOUTS[table].cells
    ]
    return STAGING[table].stage(
        spark.range(ROWS, numPartitions=16).selectExpr("id AS line_no", *columns)
    )


def build_skewed_key_expr(hot_key: str, remainder: int = 0) -> str:
    return f"IF(id % 3 = {remainder}, {hot_key}, id)"


def get_max_partition_share(df) -> float:
    with_partition_id_df = materialize(df.withColumn("task", F.spark_partition_id()))
    partition_sizes = column(with_partition_id_df.groupBy("task").count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Build skewed tables where one series, title, person and film each account for a third of the rows."""
    title_type_expr = "IF(id < 9000, 'tvSeries', 'movie')"
    title_expr = build_skewed_key_expr("9999")
    person_expr = build_skewed_key_expr("7", 1)
    return {
        "basics": generate_staging_df(
            spark,
            "basics",
            tconst="id",
            title_type=title_type_expr,
            primary_title="id",
            start_year="1999",
        ),
        "episodes": generate_staging_df(
            spark,
            "episodes",
            tconst="id",
            parent_tconst=f"{build_skewed_key_expr('7')} % 9000",
        ),
        "principals": generate_staging_df(
            spark,
            "principals",
            tconst=title_expr,
            ordering="id",
            nconst=person_expr,
            category="'actor'",
        ),
        "crew": generate_staging_df(spark, "crew", tconst="id"),
        "names": generate_staging_df(spark, "names", nconst="id", primary_name="id"),
        "ratings": generate_staging_df(spark, "ratings", tconst="id"),
        "akas": generate_staging_df(spark, "akas", title_id=title_expr, ordering="id"),
        "diary": generate_staging_df(
            spark, "diary", film_name=title_expr, film_year="1999"
        ),
    }


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("mart", "inputs", "hot_joins"),
    [
        (episode_enriched, "basics episodes akas ratings", 1),
        (episode_credits, "basics episodes principals crew names ratings", 3),
        (movie_credits, "basics crew principals names ratings", 2),
        (movie_matches, "diary basics ratings", 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.parametrize("by_spark", [True, False], ids=["adaptive", "salted"])
def test_hot_keys_are_split_across_partitions(
    lopsided, settings, monkeypatch, mart, inputs, hot_joins, by_spark
):
    settings({"spark.sql.adaptive.skewJoin.enabled": str(by_spark).lower()})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    mart_df = mart(*[lopsided[name] for name in inputs.split()])
    assert get_max_partition_share(mart_df) < 0.15
    if by_spark:
        assert get_final_plan(mart_df).count("(skew=true)") >= hot_joins


@pytest.mark.usefixtures("as_if_huge")
def test_hot_title_key_is_split_in_cinematographer_and_locale_joins(spark, lopsided):
    title_expr = build_skewed_key_expr("9999")
    crew_df = generate_staging_df(spark, "crew", tconst="id", directors="id")
    credits_df = generate_staging_df(
        spark,
        "principals",
        tconst=title_expr,
        ordering="id",
        nconst="id",
        category="'cinematographer'",
    )
    pairs_df = director_credits(
        lopsided["basics"], crew_df, credits_df, lopsided["names"], lopsided["ratings"]
    )
    assert re.search(
        r"\(skew=true\) \[_key_hash#\w+, tconst",
        get_final_plan(pairs_df.select("movie_count")),
    )

    episodes_df = materialize(
        episode_enriched(
            *[lopsided[name] for name in ("basics", "episodes", "akas", "ratings")]
        )
    )
    akas_df = generate_staging_df(
        spark, "akas", title_id=title_expr, ordering="id", region="id"
    )
    assert get_max_partition_share(series_akas(episodes_df, akas_df)) < 0.15


@pytest.mark.usefixtures("as_if_huge")
def test_salting_distributes_hot_key_from_single_input_partition(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    fact_df = spark.range(6000, numPartitions=3).selectExpr(
        "greatest(id, 1999) AS k", "id"
    )
    assert (
        get_max_partition_share(lookup(fact_df, spark.range(6000).toDF("k"), "k"))
        < 0.15
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, settings, monkeypatch, how):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS k"
    )
    fact_df = spark.range(6000, numPartitions=8).selectExpr(key_expr, "id")
    dimension_df = spark.range(0, 6000, 3).selectExpr("id AS k", "-id AS v")
    assert_rows(
        lookup(fact_df, dimension_df, "k", how),
        fact_df.join(dimension_df, "k", how).collect(),
    )


def test_aqe_skew_handling_is_not_relied_on_above_2000_partitions(spark, settings):
    assert skew.aqe_handles_skew(spark)
    settings({"spark.sql.shuffle.partitions": "2001"})
    assert not skew.aqe_handles_skew(spark)


def test_keys_are_partially_deduplicated_before_shuffle(lopsided):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit .*Partial",
        get_final_plan(lopsided["principals"]),
    )


def test_lookup_does_not_broadcast_small_fact_table(spark):
    plan = get_final_plan(lookup(spark.range(3), spark.range(2_000_000), "id", "inner"))
    assert "BuildLeft" not in plan


def test_small_batch_does_not_shuffle_probed_table(spark):
    plan = get_final_plan(
        probe(materialize(spark.range(3)), spark.range(2_000_000), "id")
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi, BuildRight.*\n.*Range \(0, 2000000", plan
    )


def test_stored_mart_scan_uses_predicate_pushdown_and_column_pruning(
    spark, settings, odd_warehouse
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(reports.recommendation_pool(spark, odd_warehouse.root))
    assert (
        "EqualTo(title_type,movie)" in plan
        and "GreaterThanOrEqual(num_votes,10000)" in plan
    )
    assert "original_title" not in plan


def test_derived_mart_prunes_inputs_unused_by_report(spark, odd_inputs):
    assert "primary_name" not in get_final_plan(
        reports.director_coverage(spark, odd_inputs)
    )
    assert "category" not in get_final_plan(
        examples.person_movies_watched(spark, odd_inputs)
    )
    assert "num_votes" not in get_final_plan(reports.match_quality(spark, odd_inputs))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_coverage_reports_do_not_use_collect_set(spark, odd_inputs):
    for report in (
        reports.movie_credit_coverage,
        reports.movie_credit_completeness,
        reports.film_filter_presets,
    ):
        result_df = report(spark, odd_inputs)
        assert "collect_set" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, odd_inputs, get_sql_definition(report.__name__))


def test_episode_credits_are_deduplicated_on_key_columns_only(lopsided):
    credits_df = episode_credits(
        *[lopsided[name] for name in MARTS["mart_episode_credits"].inputs]
    )
    grouping_keys = set(
        re.findall(
            r"Aggregate\(keys=\[([^]]*credit_type[^]]*)", get_physical_plan(credits_df)
        )
    )
    assert [len(columns.split(",")) for columns in grouping_keys] == [5]


def test_reports_using_both_credit_marts_compute_credits_once(spark, odd_inputs):
    for report in (
        reports.tv_credit_coverage,
        reports.tv_filter_presets,
        examples.series_spotlight_people,
    ):
        result_df = report(spark, odd_inputs)
        assert not any("raw_principals" in file for file in result_df.inputFiles())
        assert_matches_sql(result_df, odd_inputs, get_sql_definition(report.__name__))


def test_person_search_aggregates_credits_for_matching_movies_only(spark, odd_inputs):
    tables = open_tables(spark, get_fixture_dir("sf0.01"))
    assert (
        0
        < movies.get_credits_for_searches(tables, examples.PEOPLE[:1]).count()
        < tables["mart_movie_credits"].count() / 5
    )
    assert_matches_sql(
        examples.movies_by_person(spark, odd_inputs),
        odd_inputs,
        get_sql_definition("movies_by_person"),
    )
