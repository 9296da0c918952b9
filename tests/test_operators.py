from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.functions.measures import percentage, round_stable, concat_sorted_distinct
from reelmart.operators.dedupe import aggregate_first_per_key, top_n_per_key
from reelmart.operators.joins import lookup, probe, combine_summaries, with_group_total
from reelmart.operators.ranking import sort_order, add_row_numbers, sample, rank_top_n
from reelmart.session import create_small_dataframe
from tests.support import assert_rows, column


def test_deduplication_keeps_first_row_including_null_values(spark):
    df = create_small_dataframe(
        spark,
        [("a", 2, "late"), ("a", 1, None), ("b", 3, "only")],
        "k STRING, n INT, v STRING",
    )
    assert_rows(top_n_per_key(df, ["k"], ["n"]), [("a", 1, None), ("b", 3, "only")])
    assert_rows(aggregate_first_per_key(df, ["k"], ["n"]), [("a", None), ("b", "only")])


@pytest.mark.parametrize("join", [lookup, probe])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_operators_match_dataframe_join(spark, join, how):
    fact_df = create_small_dataframe(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "n")], "k INT, v STRING"
    )
    dimension_df = create_small_dataframe(
        spark, [(1, "one"), (3, "three"), (None, "none")], "k BIGINT, name STRING"
    )
    assert_rows(
        join(fact_df, dimension_df, "k", how),
        fact_df.join(dimension_df, "k", how).collect(),
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (None, 2), ("null", 4), ("", 8)], "g STRING, n INT"
    )
    assert_rows(
        with_group_total(df, "g", "n", "t"),
        [(None, 1, 3), (None, 2, 3), ("null", 4, 4), ("", 8, 8)],
    )


def test_combine_summaries_merges_columns_into_one_row(spark):
    left_df = create_small_dataframe(spark, [(1, None)], "a INT, b DOUBLE")
    right_df = create_small_dataframe(spark, [("x",)], "c STRING")
    assert_rows(combine_summaries(left_df, right_df), [(1, None, "x")])


def test_rank_top_n_sorts_nulls_last_in_both_directions(spark):
    df = create_small_dataframe(spark, [(None,), (1,), (2,)], "n INT")
    assert_rows(rank_top_n(df, sort_order("n"), 2), [(1, 1), (2, 2)])
    assert_rows(rank_top_n(df, sort_order("-n"), 5), [(1, 2), (2, 1), (3, None)])


def test_row_numbers_are_contiguous_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 15_000, 3).repartition(7)
    assert_rows(
        add_row_numbers(df, sort_order("-id"), "n", start=10),
        [(14_997 - 3 * n, 10 + n) for n in range(5000)],
    )
    assert add_row_numbers(df.limit(0), sort_order("id"), "n").count() == 0


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    sampled_ids = column(sample(df, ["id"], 10, seed=1), "id")
    assert column(sample(df.repartition(7), ["id"], 10, seed=1), "id") == sampled_ids
    assert column(sample(df, ["id"], 10, seed=2), "id") != sampled_ids


def test_sample_is_approximately_uniform(spark):
    df = create_small_dataframe(spark, [(f"tt{n}",) for n in range(4)], "id STRING")
    sample_counts = Counter(
        row.id for seed in range(100) for row in sample(df, ["id"], 2, seed).collect()
    )
    assert len(sample_counts) == 4 and all(
        35 <= count <= 65 for count in sample_counts.values()
    )


def test_ties_are_rounded_away_from_zero_despite_floating_point_error(spark):
    df = create_small_dataframe(
        spark,
        [(7.124999999999999, -0.005, 1, 16)],
        "a DOUBLE, b DOUBLE, part LONG, whole LONG",
    )
    assert_rows(
        df.select(round_stable("a"), round_stable("b"), percentage("part", "whole", 1)),
        [(7.13, -0.01, 6.3)],
    )
    assert_rows(
        df.withColumn("whole", F.lit(0)).select(percentage("part", "whole", 1)),
        [(None,)],
    )


def test_concat_sorted_distinct_uses_code_point_order_and_returns_null_without_values(
    spark,
):
    rows = [
        (1, "𝔘"),
        (1, "ﬃ"),
        (1, "b"),
        (1, "B"),
        (1, "b"),
        (1, ""),
        (2, None),
        (3, ""),
    ]
    concatenated_df = (
        create_small_dataframe(spark, rows, "g INT, v STRING")
        .groupBy("g")
        .agg(concat_sorted_distinct("v", ","))
    )
    assert_rows(concatenated_df, [(1, ",B,b,ﬃ,𝔘"), (2, None), (3, "")])
