"""Rating predictions and error metrics for any pair of user and movie vector tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, var_pop, when

from matinee.functions.vectors import VECTOR_DIM, dot, get_vector_error
from matinee.operators.joins import skew_aware_join
from matinee.operators.ratings import filter_trainable


def usable(vectors: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Keep vectors with exactly ``width`` finite values, as required by scoring and search."""
    return vectors.filter(get_vector_error(col("embedding"), width).isNull())


def with_predictions(
    pairs: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    how: str = "inner",
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Add an unclipped ``prediction`` to rows with a ``user_id`` and a ``movie_id``.

    Rows with a missing vector are dropped, or get a null prediction if ``how`` is ``left``. Users
    are joined first to keep rows narrow in that shuffle. If a vector table is too large to
    broadcast, its hot keys are spread across all tasks.
    """
    joined = pairs
    for entity, vectors in (("user", user_vectors), ("movie", movie_vectors)):
        join_key = f"{entity}_id"
        embeddings = vectors.select(
            join_key, col("embedding").alias(f"{entity}_vector")
        )
        joined = skew_aware_join(joined, embeddings, join_key, how, like=pairs)
    prediction = dot("user_vector", "movie_vector", width).alias("prediction")
    return joined.select(*pairs.columns, prediction)


def mean_squared_error(prediction: Column) -> Column:
    """Return an aggregate expression for the MSE of ``prediction`` against the ``rating`` column."""
    return avg(F.pow(prediction - col("rating"), 2))


def compute_model_loss(
    ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame
) -> DataFrame:
    """Return one row with scored and unscored counts, and the MSE and variance of scored ratings."""
    is_scored = col("prediction").isNotNull()
    return with_predictions(
        filter_trainable(ratings), user_vectors, movie_vectors, "left"
    ).agg(
        count_if(is_scored).alias("scored_rows"),
        count_if(~is_scored).alias("unscored_rows"),
        mean_squared_error(col("prediction")).alias("mse"),
        var_pop(when(is_scored, col("rating"))).alias("rating_variance"),
    )
