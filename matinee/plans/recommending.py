"""Vector search and recommendation plans."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import serving, training
from matinee.model import neighbours, recommendations
from matinee.model.scoring import usable
from matinee.operators import edits
from matinee.plans.common import (
    SEED,
    create_scratch_warehouse,
    read_model,
    read_tables,
    create_seeded_warehouse,
)
from matinee.sources.parquet import read_table
from matinee.tables import (
    EDIT_REQUESTS,
    MOVIE_EMBEDDINGS,
    MOVIES,
    RATINGS,
    USER_EMBEDDINGS,
    USER_EVENTS,
    USERS,
)


def nearest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest movies to each user embedding using exact search."""
    return neighbours.find_nearest_movies(*read_model(spark, data_dir))


def nearest_movies_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie index and find each user's 20 nearest movies by probing 10 of 128 cells."""
    users, movies = read_model(spark, data_dir)
    return neighbours.find_nearest_in_cells(users, *_build_movie_index(spark, movies))


def index_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the movie index's recall as the number of probed cells increases."""
    users, movies = read_model(spark, data_dir)
    return neighbours.compute_recall_by_probes(
        users, *_build_movie_index(spark, movies)
    )


def best_predicted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies by predicted rating, flagging any nearest neighbours."""
    return recommendations.get_top_predicted_movies(*read_model(spark, data_dir))


def gateway_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest movies for each user in the model, enriched with catalogue details."""
    hits = nearest_movies(spark, data_dir)
    return recommendations.enrich_hits(hits, read_table(spark, data_dir, MOVIES))


def unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest unrated, unwatched catalogue movies for each user in the model."""
    tables = read_tables(spark, data_dir, MOVIES, RATINGS, USER_EVENTS)
    return recommendations.recommend_unseen_movies(
        *read_model(spark, data_dir), *tables
    )


def recommend_for_accounts(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Store and return personalised cards per account, with a random cold-start fallback."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, USERS, MOVIES, USER_EMBEDDINGS, MOVIE_EMBEDDINGS
    )
    return serving.recommend_for_accounts(warehouse, seed)


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each user's top 20 unrated movies by item-based collaborative filtering."""
    return serving.recommend_co_liked(
        create_seeded_warehouse(spark, data_dir, RATINGS, MOVIES)
    )


def refresh_recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full cards from search hits, using placeholders for movies pending deletion."""
    movies, edit_requests = read_tables(spark, data_dir, MOVIES, EDIT_REQUESTS)
    delete_requests = edits.select_requests_by_kind(edit_requests, "movie_delete")
    return recommendations.refresh_cards(
        nearest_movies(spark, data_dir), movies, delete_requests
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click and watch rates of recommended movies by rank."""
    hits = nearest_movies(spark, data_dir)
    return recommendations.compute_hit_rate(
        hits, read_table(spark, data_dir, USER_EVENTS)
    )


def personalisation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's personalisation status, including whether retraining would help."""
    users, embeddings, ratings = read_tables(
        spark, data_dir, USERS, USER_EMBEDDINGS, RATINGS
    )
    return recommendations.compute_personalisation_coverage(
        users, usable(embeddings), ratings
    )


def _build_movie_index(
    spark: SparkSession, movie_embeddings: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    with create_scratch_warehouse(spark).transaction() as txn:
        return training.build_and_store_index(
            txn, training.MOVIE_SIDE, movie_embeddings
        )
