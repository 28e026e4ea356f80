"""Training, evaluating, indexing and publishing the rating model."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from matinee.execution import run_concurrently
from matinee.functions.vectors import dot
from matinee.jobs import training
from matinee.model import evaluation, factorization, scoring
from matinee.operators.joins import skew_aware_join
from matinee.operators.ratings import build_dense_index, filter_trainable
from matinee.plans.common import (
    create_scratch_warehouse,
    read_model,
    read_tables,
    create_seeded_warehouse,
)
from matinee.sources.parquet import read_table, stream_table
from matinee.sources.warehouse import Warehouse
from matinee.streaming.ingest import rate_events
from matinee.streaming.sink import await_queries
from matinee.tables import (
    EVENT_MESSAGES,
    MOVIE_EMBEDDINGS,
    RATINGS,
    TRACED_RATINGS,
    USER_EMBEDDINGS,
    Table,
)


def dense_rating_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mappings from user and movie ids to matrix indexes, and use them to encode ratings."""
    ratings = filter_trainable(read_table(spark, data_dir, RATINGS))
    with create_scratch_warehouse(spark).transaction() as txn:

        def write_mapping(side: training.ModelSide) -> DataFrame:
            name = f"{side.name}_index"
            mapping_table = Table(name, {side.key: "bigint", name: "bigint"})
            return txn.replace(
                mapping_table, build_dense_index(ratings, side.key, name)
            )

        users, movies = run_concurrently(spark, write_mapping, training.SIDES)
    encoded = skew_aware_join(
        skew_aware_join(ratings, users, "user_id"), movies, "movie_id", like=ratings
    )
    return encoded.select("id", "user_id", "movie_id", "user_index", "movie_index")


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, store its embeddings and return the loss after each iteration."""
    model = factorization.train(read_table(spark, data_dir, RATINGS))
    training.publish_model(
        create_scratch_warehouse(spark), model.users, model.movies, indexed=False
    )
    return model.losses


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated user-movie pair that has embeddings in the serving model."""
    ratings = read_table(spark, data_dir, RATINGS).drop("timestamp")
    return scoring.with_predictions(ratings, *read_model(spark, data_dir))


def model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's loss and count the ratings it cannot score."""
    return scoring.compute_model_loss(
        read_table(spark, data_dir, RATINGS), *read_model(spark, data_dir)
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings and predict the held-out 20%."""
    return evaluation.predict_holdout(read_table(spark, data_dir, RATINGS))


def tune_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare embedding dimensions on held-out ratings and flag the best."""
    return evaluation.compare_dimensions(read_table(spark, data_dir, RATINGS))


def publish_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid embeddings as a new model version and return every embedding's status."""
    warehouse = create_scratch_warehouse(spark)
    embeddings = read_tables(spark, data_dir, USER_EMBEDDINGS, MOVIE_EMBEDDINGS)
    training.publish_model(warehouse, *embeddings, indexed=False)
    published = _read_stored_vectors(warehouse).select(
        "side",
        "id",
        lit("published").alias("status"),
        dot("embedding", "embedding").alias("squared_norm"),
    )
    rejected = warehouse.read(training.REJECTED_VECTORS).drop("embedding")
    return published.unionByName(rejected, allowMissingColumns=True)


def build_vector_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and store the user and movie embeddings, and return their cell assignments."""
    warehouse = create_scratch_warehouse(spark)
    embeddings = read_tables(spark, data_dir, USER_EMBEDDINGS, MOVIE_EMBEDDINGS)
    training.publish_model(warehouse, *embeddings)
    return _read_stored_vectors(warehouse).drop("embedding")


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all ratings and return the published embeddings with their cell assignments."""
    warehouse = create_seeded_warehouse(spark, data_dir, RATINGS)
    with suppress(training.NoTrainingDataError):
        training.retrain(warehouse)
    return _read_stored_vectors(warehouse).drop("squared_distance")


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest implicit ratings, retrain, and return embeddings with rating counts by source."""
    warehouse = create_seeded_warehouse(spark, data_dir, RATINGS)
    await_queries(rate_events(stream_table(spark, data_dir, EVENT_MESSAGES), warehouse))
    with suppress(training.NoTrainingDataError):
        training.retrain(warehouse, indexed=False)

    is_streamed = col("topic_offset").isNotNull()
    rating_counts = (
        filter_trainable(warehouse.read(TRACED_RATINGS))
        .unpivot(
            "topic_offset",
            [col(s.key).alias(s.name) for s in training.SIDES],
            "side",
            "id",
        )
        .groupBy("side", "id")
        .agg(
            count_if(~is_streamed).alias("stored_ratings"),
            count_if(is_streamed).alias("streamed_ratings"),
        )
    )
    return rating_counts.join(_read_stored_vectors(warehouse), ["side", "id"]).drop(
        "cell", "squared_distance"
    )


def _read_stored_vectors(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    users, movies = (
        side.labelled(snapshot.read(side.indexed)) for side in training.SIDES
    )
    return users.union(movies)
