"""Entry points for the rating models. ``location`` is a warehouse or a directory of raw inputs.

Both log their holdout RMSE alongside that of a baseline that always predicts the training mean.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.ratings import estimate_diary_ratings, estimate_title_ratings
from reelmart.plans.tables import open_tables


def predict_title_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Predict the audience rating of every title so that unrated titles can also be ranked."""
    return estimate_title_ratings(
        open_tables(spark, location)["mart_titles_enriched"]
    ).predictions


def predict_diary_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Predict the diary rating of every movie, for recommending unwatched movies."""
    tables = open_tables(spark, location)
    return estimate_diary_ratings(
        tables["mart_titles_enriched"], tables["mart_movie_matches"]
    ).predictions
