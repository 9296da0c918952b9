from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reelmart.models import queries
from reelmart.models.ratings import (
    estimate_diary_ratings,
    estimate_title_ratings,
    is_holdout,
)
from reelmart.plans.tables import open_tables
from reelmart.storage.scratch import materialize
from tests.support import assert_matches_sql, column, select, get_fixture_dir


@pytest.fixture(scope="module")
def marts(spark):
    tables = open_tables(spark, get_fixture_dir("sf0.1"))
    return materialize(tables["mart_titles_enriched"]), materialize(
        tables["mart_movie_matches"]
    )


def collect_predictions(estimates) -> dict[str, float]:
    return dict(estimates.predictions.select("tconst", "predicted_rating").collect())


def assert_beats_mean_baseline(
    estimates, examples: list[tuple[str, float]], max_rmse_ratio: float
) -> None:
    """Recompute model and mean-baseline holdout RMSE, then check their ratio and the reported metrics."""
    predictions = collect_predictions(estimates)
    holdout = [(tconst, rating) for tconst, rating in examples if tconst[-1] in "05"]
    train_mean = fmean(rating for tconst, rating in examples if tconst[-1] not in "05")
    model_rmse = (
        fmean((predictions[tconst] - rating) ** 2 for tconst, rating in holdout) ** 0.5
    )
    baseline_rmse = fmean((train_mean - rating) ** 2 for _, rating in holdout) ** 0.5
    assert model_rmse <= max_rmse_ratio * baseline_rmse
    reported_metrics = (
        estimates.held_out_examples,
        estimates.error,
        estimates.error_of_mean,
    )
    assert reported_metrics == pytest.approx((len(holdout), model_rmse, baseline_rmse))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_both_models_beat_mean_baseline_on_holdout_set(spark, scale):
    fixture_dir = get_fixture_dir(scale)
    tables = open_tables(spark, fixture_dir)
    titles_df = tables["mart_titles_enriched"]
    matches_df = tables["mart_movie_matches"]
    title_ratings_sql = "SELECT tconst, average_rating FROM mart_titles_enriched WHERE average_rating NOTNULL"
    assert_beats_mean_baseline(
        estimate_title_ratings(titles_df), select(fixture_dir, title_ratings_sql), 0.9
    )
    diary_ratings_sql = """SELECT matched_tconst, diary_rating FROM mart_movie_matches
                WHERE matched_tconst NOTNULL AND diary_rating BETWEEN 0.5 AND 5"""
    assert_beats_mean_baseline(
        estimate_diary_ratings(titles_df, matches_df),
        select(fixture_dir, diary_ratings_sql),
        0.95,
    )


def test_holdout_title_ratings_do_not_leak_into_predictions(marts):
    titles_df, _ = marts
    perturbed_df = titles_df.withColumns(
        {
            name: F.when(is_holdout(), 1).otherwise(F.col(name))
            for name in ("average_rating", "num_votes")
        }
    )
    original, perturbed = (
        collect_predictions(estimate_title_ratings(df))
        for df in (titles_df, perturbed_df)
    )
    assert max(abs(original[tconst] - perturbed[tconst]) for tconst in original) < 1e-6


def test_holdout_diary_ratings_do_not_leak_into_predictions(marts):
    titles_df, matches_df = marts
    perturbed_df = matches_df.withColumn(
        "diary_rating", F.expr("IF(matched_tconst RLIKE '[05]$', 1, diary_rating)")
    )
    original, perturbed = (
        collect_predictions(estimate_diary_ratings(titles_df, df))
        for df in (matches_df, perturbed_df)
    )
    assert max(abs(original[tconst] - perturbed[tconst]) for tconst in original) < 1e-6


def test_all_edge_case_titles_get_predictions_within_rating_range(
    spark, odd_inputs, odd_warehouse
):
    titles_df = queries.predict_title_ratings(spark, odd_warehouse.root)
    assert all(0 <= rating <= 10 for rating in column(titles_df, "predicted_rating"))
    subsets_sql = """SELECT tconst,
                        if(average_rating ISNULL, 'unrated', if(tconst GLOB '*[05]', 'test', 'train')) AS subset,
                        average_rating FROM mart_titles_enriched"""
    assert_matches_sql(titles_df.drop("predicted_rating"), odd_inputs, subsets_sql)

    movies_df = queries.predict_diary_ratings(spark, odd_warehouse.root)
    assert all(0.5 <= rating <= 5 for rating in column(movies_df, "predicted_rating"))
    flags_sql = """SELECT tconst, tconst GLOB '*[05]' AS held_out,
                      EXISTS (FROM mart_movie_matches WHERE matched_tconst = tconst) AS watched
               FROM basics WHERE title_type = 'movie'"""
    assert_matches_sql(movies_df.drop("predicted_rating"), odd_inputs, flags_sql)


@pytest.mark.parametrize(("only_rating", "expected"), [(None, 5.0), (7.0, 7.0)])
def test_predicts_constant_when_labels_are_missing_or_identical(
    odd_warehouse, only_rating, expected
):
    titles_df = odd_warehouse["mart_titles_enriched"].withColumn(
        "average_rating", F.lit(only_rating).cast("double")
    )
    assert set(collect_predictions(estimate_title_ratings(titles_df)).values()) == {
        expected
    }
