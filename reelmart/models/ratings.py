"""Ridge regression models for audience ratings of titles and diary ratings of movies.

Each title is represented by a set of features, such as 'genre=drama'. Feature hashing avoids building a
vocabulary and tolerates unseen features. Examples with identical features are aggregated into one weighted
example, which gives the same fit from a training set that barely grows with the catalogue.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.labels import is_movie
from reelmart.functions.measures import total
from reelmart.storage.scratch import materialize

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 1024

# Ridge penalty, expressed as a number of pseudo-observations that shrink each coefficient towards zero.
_PRIOR_EXAMPLES = 5.0


@dataclass(frozen=True)
class PredictionResult:
    """Predictions with the holdout RMSE of the model and of the training-mean baseline."""

    predictions: DataFrame
    held_out_examples: int
    error: float | None
    error_of_mean: float | None


def is_holdout() -> Column:
    """Return whether a title is in the 20% holdout set. The split is based on the id, so it is deterministic."""
    return F.right("tconst", F.lit(1)).isin("0", "5")


def estimate_title_ratings(titles: DataFrame) -> PredictionResult:
    """Predict every title's audience rating from its type, genres, year, runtime and adult flag."""
    rating = F.col("average_rating")
    dataset = titles.select(
        "tconst",
        "average_rating",
        is_holdout().alias("held_out"),
        rating.isNotNull().cast("long").alias("examples"),
        rating.alias("label_sum"),
        (rating * rating).alias("square_sum"),
        _concat_features(
            _categorical_feature("type", "title_type"),
            _categorical_feature("adult", "is_adult"),
            _categorical_feature("length", "floor(2 * log2(runtime_minutes))"),
            *_threshold_features("start_year", range(1920, 2040, 10)),
        ),
    )
    subset = (
        F.when(rating.isNull(), "unrated")
        .when(F.col("held_out"), "test")
        .otherwise("train")
    )
    output_columns = ["tconst", subset.alias("subset"), "average_rating"]
    return _fit_and_score("title ratings", dataset, (0.0, 10.0), output_columns)


def estimate_diary_ratings(titles: DataFrame, matches: DataFrame) -> PredictionResult:
    """Predict every movie's diary rating from its genres, era and audience rating."""
    rating = F.when(F.col("diary_rating").between(0.5, 5), F.col("diary_rating"))
    diary_stats = matches.groupBy(F.col("matched_tconst").alias("tconst")).agg(
        F.count(rating).alias("examples"),
        F.sum(rating).alias("label_sum"),
        F.sum(rating * rating).alias("square_sum"),
    )
    movies = titles.filter(is_movie()).join(diary_stats, "tconst", "left")
    dataset = movies.select(
        *diary_stats.columns,
        is_holdout().alias("held_out"),
        F.col("examples").isNotNull().alias("watched"),
        _concat_features(
            _categorical_feature("era", "era"),
            *_threshold_features("average_rating", [step / 2 for step in range(6, 19)]),
        ),
    )
    return _fit_and_score(
        "diary ratings", dataset, (0.5, 5.0), ["tconst", "held_out", "watched"]
    )


def _categorical_feature(name: str, value_expr: str) -> str:
    """Build the SQL expression for a ``name=value`` feature, treating null as its own category."""
    return f"concat_ws('=', '{name}', string({value_expr}))"


def _threshold_features(name: str, thresholds: Iterable[float]) -> list[str]:
    """Build SQL for one feature per threshold met, plus a null indicator, so similar values share most features."""
    threshold_exprs = [
        f"IF({name} >= {threshold}, '{name}>={threshold}', NULL)"
        for threshold in thresholds
    ]
    return [*threshold_exprs, f"IF({name} IS NULL, 'no {name}', NULL)"]


def _concat_features(*feature_exprs: str) -> Column:
    """Concatenate a title's genre features and the given features into a comma-separated string."""
    genres = "'genre=' || replace(replace(lower(genres), ' ', ''), ',', ',genre=')"
    return F.expr(f"concat_ws(',', {genres}, {', '.join(feature_exprs)})").alias(
        "traits"
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", F.split("traits", ",")))


def _fit_and_score(
    name: str,
    dataset: DataFrame,
    rating_range: tuple[float, float],
    output_columns: Sequence[Column | str],
) -> PredictionResult:
    """Fit on the training split, then score all rows, clipping predictions to ``rating_range``."""
    dataset = materialize(dataset)
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("examples", "label_sum", "square_sum")
    ]
    groups = materialize(
        dataset.filter("examples > 0").groupBy("held_out", "traits").agg(*sum_exprs)
    )
    training = groups.filter("NOT held_out").withColumn(
        "label", F.col("label_sum") / F.col("examples")
    )
    training_count, mean, labels_differ = training.selectExpr(
        "sum(examples)",
        "sum(label_sum) / sum(examples)",
        "max(label) - min(label) > 1e-6",
    ).first()

    min_rating, max_rating = rating_range
    mean = (min_rating + max_rating) / 2 if mean is None else mean
    model = None
    if labels_differ:
        ridge = LinearRegression(
            weightCol="examples", standardization=False, solver="normal"
        )
        model = ridge.setRegParam(_PRIOR_EXAMPLES / training_count).fit(
            _hash_features(training)
        )

    def predict(df: DataFrame) -> DataFrame:
        raw_predictions = (
            model.transform(_hash_features(df))
            if model
            else df.withColumn("prediction", F.lit(mean))
        )
        clipped = F.least(
            F.greatest("prediction", F.lit(min_rating)), F.lit(max_rating)
        )
        return raw_predictions.withColumn("predicted_rating", clipped)

    def compute_rmse(prediction: Column) -> Column:
        squared_error = (
            F.col("square_sum")
            - 2 * prediction * F.col("label_sum")
            + prediction * prediction * F.col("examples")
        )
        return F.sqrt(F.abs(F.sum(squared_error)) / F.sum("examples"))

    rmse_exprs = [compute_rmse(F.col("predicted_rating")), compute_rmse(F.lit(mean))]
    holdout_count, rmse, baseline_rmse = (
        predict(groups.filter("held_out")).agg(total("examples"), *rmse_exprs).first()
    )
    log.info(
        "%s: error %s on %d held-out examples; the mean's is %s",
        name,
        rmse,
        holdout_count,
        baseline_rmse,
    )
    return PredictionResult(
        predict(dataset).select(*output_columns, "predicted_rating"),
        holdout_count,
        rmse,
        baseline_rmse,
    )
