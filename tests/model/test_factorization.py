import numpy as np
import pytest
from pyspark.sql.functions import col, when

from matinee.model.evaluation import predict_holdout
from matinee.model.factorization import (
    DOUBLING_RATINGS,
    TrainingConfig,
    fit,
    train,
    training_set,
)
from matinee.model.scoring import compute_model_loss
from matinee.tables import RATINGS
from tests.rows import create_df, values


@pytest.fixture(scope="module")
def planted():
    """Sample noisy ratings from a rank-2 matrix with replacement. About a third are for one movie."""
    rng = np.random.default_rng(4)
    user_factors = rng.uniform(0.3, 2, (80, 2))
    movie_factors = rng.uniform(0.3, 2, (40, 2))
    user_ids = rng.integers(80, size=4000)
    movie_ids = rng.integers(-20, 40, size=4000).clip(0)
    rating_values = (user_factors[user_ids] * movie_factors[movie_ids]).sum(
        axis=1
    ) + rng.normal(0, 0.1, 4000)
    return list(
        zip(
            range(4000),
            (user_ids + 2**40).tolist(),
            movie_ids.tolist(),
            rating_values.tolist(),
        )
    )


@pytest.fixture
def ratings(spark, planted):
    return create_df(spark, RATINGS, planted)


def test_recovers_low_rank_matrix_without_holdout_leakage(ratings):
    config = TrainingConfig(width=4, passes=3, penalty=0.5)
    result = predict_holdout(ratings, config)
    actuals, predictions = np.array(values(result, "rating", "prediction")).T
    assert np.mean(np.square(actuals - predictions)) < 0.03 * actuals.var()

    perturbed_rating = when(col("id") % 5 == 0, 99.0).otherwise(col("rating"))
    perturbed_result = predict_holdout(
        ratings.withColumn("rating", perturbed_rating), config
    )
    assert values(perturbed_result, "prediction") == pytest.approx(
        sorted(predictions), abs=1e-4
    )


def test_does_not_overfit_with_many_users_and_few_movies(spark):
    rng = np.random.default_rng(5)
    user_ids = rng.integers(3000, size=60_000)
    movie_ids = rng.integers(60, size=60_000)
    rating_values = 3 + rng.normal(0, 0.5, 60)[movie_ids] + rng.normal(0, 0.7, 60_000)
    rows = zip(
        range(60_000), user_ids.tolist(), movie_ids.tolist(), rating_values.tolist()
    )
    result = predict_holdout(create_df(spark, RATINGS, rows))
    actuals, predictions = np.array(values(result, "rating", "prediction")).T
    assert np.mean(np.square(actuals - predictions)) < 0.8 * actuals.var()


def test_movie_factors_do_not_collapse_with_many_users(spark):
    ratings = spark.range(200_000).selectExpr(
        "id",
        "id DIV 20 AS user_id",
        "pmod(xxhash64(id, 1), 500) AS movie_id",
        "DOUBLE(1 + pmod(xxhash64(id, 2), 5)) AS rating",
    )
    [*_, (_, variance, mse)] = values(
        train(ratings).losses, "epoch", "rating_variance", "mse"
    )
    assert mse <= 0.75 * variance


def test_blockwise_tree_aggregation_matches_exact_ridge_solution(ratings, planted):
    config = TrainingConfig(width=3, passes=2)
    with training_set(ratings, block_ratings=(1, 250)) as data:
        assert data.blocks > 8
        model = fit(data, config, fan_in=2)

    user_factors = dict(values(model.users))
    prior = np.sqrt(data.mean / config.width)
    for movie_id, fitted in values(model.movies):
        rows = np.array(
            [[*user_factors[u], rating] for _, u, m, rating in planted if m == movie_id]
        )
        features, targets = rows[:, :-1], rows[:, -1]
        penalty = config.penalty * (1 + len(rows) / DOUBLING_RATINGS)
        normal_matrix = features.T @ features + penalty * np.eye(config.width)
        expected = np.linalg.solve(
            normal_matrix, features.T @ targets + penalty * prior
        )
        assert fitted == pytest.approx(expected, abs=1e-4)

    [*_, (_, rows, _, _, variance, mse)] = values(model.losses)
    recomputed_loss = compute_model_loss(ratings, model.users, model.movies).first()
    assert (rows, 0, mse, variance) == pytest.approx(tuple(recomputed_loss), rel=1e-4)


@pytest.mark.parametrize("wrong", [{"width": 0}, {"passes": 0}, {"penalty": 0}])
def test_rejects_non_positive_config_values(wrong):
    with pytest.raises(ValueError, match="positive"):
        TrainingConfig(**wrong)
