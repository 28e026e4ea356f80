"""Holdout evaluation of the rating model."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number

from matinee.execution import materialize, run_concurrently
from matinee.model.factorization import TrainingConfig, fit, train, training_set
from matinee.model.scoring import mean_squared_error, with_predictions
from matinee.operators.joins import join_summary
from matinee.operators.ratings import filter_trainable

HOLDOUT_MODULUS = 5
CANDIDATE_DIMS = (8, 16, 32, 64)
# Embedding dimensions are compared on users and movies with at least this many training rows.
MIN_SUPPORT = 20


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the trainable ratings by id into a training set and a 20% holdout set.

    Holdout rows get ``user_rows`` and ``movie_rows``: their user's and movie's training row counts.
    """
    is_holdout = col("id") % HOLDOUT_MODULUS == 0
    training, holdout = (
        filter_trainable(ratings).filter(condition)
        for condition in (~is_holdout, is_holdout)
    )
    for key, count_col in (("user_id", "user_rows"), ("movie_id", "movie_rows")):
        support = training.groupBy(key).agg(count("*").alias(count_col))
        holdout = join_summary(holdout, support, key, "left").fillna({count_col: 0})
    return training, holdout


def predict_holdout(
    ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Predict each holdout rating, or null if its user or movie is not in the training set."""
    training, holdout = split_ratings(ratings)
    model = train(training, config)
    predictions = with_predictions(
        holdout, model.users, model.movies, "left", config.width
    )
    return predictions.select("id", "rating", "user_rows", "movie_rows", "prediction")


def compare_dimensions(
    ratings: DataFrame,
    dims: Sequence[int] = CANDIDATE_DIMS,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Compare the holdout MSE of each embedding dimension with a training-mean baseline.

    ``best`` marks the lowest MSE, or ``config.width`` if no rows could be scored.
    """
    training, holdout = split_ratings(ratings)
    eval_set = materialize(
        holdout.filter(least("user_rows", "movie_rows") >= MIN_SUPPORT)
    )

    with training_set(training) as data:

        def evaluate(dim: int) -> DataFrame:
            model = fit(data, replace(config, width=dim))
            return with_predictions(eval_set, model.users, model.movies, width=dim).agg(
                lit(dim).alias("width"),
                lit(data.rows).cast("bigint").alias("training_rows"),
                count("*").alias("scored_rows"),
                mean_squared_error(lit(data.mean)).alias("baseline_mse"),
                mean_squared_error(col("prediction")).alias("holdout_mse"),
            )

        metrics = reduce(
            DataFrame.union, run_concurrently(ratings.sparkSession, evaluate, dims)
        )

    is_fallback = col("holdout_mse").isNull() & (col("width") == config.width)
    rank_window = Window.orderBy("holdout_mse", is_fallback.desc(), "width")
    return metrics.withColumn("best", row_number().over(rank_window) == 1)
