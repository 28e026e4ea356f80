"""Build recommendations from vector search hits and report on their quality and coverage.

A *hit* is a row of ``user_id``, ``rank``, ``movie_id`` and ``squared_distance``. The model may
include movies that are no longer in the catalogue; such hits are dropped and not replaced.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from matinee.model.neighbours import find_nearest_movies
from matinee.operators.accounts import get_account_identities
from matinee.operators.catalogue import (
    select_keyed_by_movie_id,
    movie_cards,
    sample_movies_per_key,
)
from matinee.operators.joins import join_summary, filter_by_keys
from matinee.operators.ratings import filter_trainable
from matinee.tables import MOVIES

FALLBACK_CARDS = 10
# Placeholder overview for a movie that was deleted after it was recommended.
DELETED_MOVIE_OVERVIEW = "Recommended for you based on your viewing history."

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def enrich_hits(hits: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the stored title, genres and poster to each hit. Dropped hits leave gaps in ``rank``."""
    detail_cols = ("title", "genres", "poster_url")
    enriched = hits.join(select_keyed_by_movie_id(movies, *detail_cols), "movie_id")
    return enriched.select("user_id", "rank", "movie_id", *detail_cols)


def filter_catalogue_hits(hits: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep hits on catalogue movies and replace ``rank`` with a consecutive ``position``."""
    position = row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    catalogue_hits = hits.join(
        select_keyed_by_movie_id(movies), "movie_id", "left_semi"
    )
    return catalogue_hits.withColumn("position", position).drop("rank")


def get_account_recommendations(
    users: DataFrame, hits: DataFrame, movies: DataFrame, seed: int
) -> DataFrame:
    """Return each account's recommended movies with their ``position`` and ``source``.

    The source is ``model`` if the account's identity has hits, and ``random`` otherwise.
    """
    accounts = get_account_identities(users)
    personalised = join_summary(
        accounts, filter_catalogue_hits(hits, movies), "user_id"
    ).drop("user_id")
    cold_start_accounts = accounts.join(
        hits.filter(col("rank") == 1), "user_id", "left_anti"
    )
    fallback = sample_movies_per_key(
        cold_start_accounts, "account_id", movies, FALLBACK_CARDS, seed
    )
    return (
        personalised.withColumn("source", lit("model"))
        .unionByName(
            fallback.withColumn("source", lit("random")), allowMissingColumns=True
        )
        .select("account_id", "position", "source", "movie_id", "squared_distance")
    )


def answer_requests(
    requests: DataFrame,
    users: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Return recommendations for known accounts' requests, searching only for requesting users.

    A request that the model cannot serve gets one row at position 0 to signal a random fallback.
    """
    user_requests = requests.join(get_account_identities(users), "account_id")
    query_vectors = filter_by_keys(user_vectors, "user_id", user_requests)
    hits = filter_catalogue_hits(
        find_nearest_movies(query_vectors, movie_vectors), movies
    )
    hits_with_titles = hits.join(select_keyed_by_movie_id(movies, "title"), "movie_id")
    return join_summary(user_requests, hits_with_titles, "user_id", "left").select(
        "request_id",
        "account_id",
        coalesce("position", lit(0)).alias("position"),
        "movie_id",
        "title",
    )


def served_movies(
    requests: DataFrame,
    model_users: DataFrame,
    hits: DataFrame,
    movies: DataFrame,
    seed: int,
) -> DataFrame:
    """Return each request's recommended movies with their ``position``, ``title`` and ``source``.

    ``requests`` has ``request_id``, ``account_id`` and the identity ``user_id``. Users in
    ``model_users`` get their ``hits``; all others get random movies, sampled per request.
    """
    personalised = join_summary(
        requests, filter_catalogue_hits(hits, movies), "user_id"
    )
    cold_start_requests = requests.join(model_users, "user_id", "left_anti")
    sampled = sample_movies_per_key(
        cold_start_requests, "request_id", movies, FALLBACK_CARDS, seed
    )
    fallback = sampled.join(requests, "request_id").withColumn("source", lit("random"))
    return (
        personalised.withColumn("source", lit("model"))
        .unionByName(fallback, allowMissingColumns=True)
        .join(select_keyed_by_movie_id(movies, "title"), "movie_id")
    )


def refresh_cards(hits: DataFrame, movies: DataFrame, deleted: DataFrame) -> DataFrame:
    """Join hits to their movie cards, using a placeholder card for each ``id`` in ``deleted``."""
    deleted_ids = deleted.select("id").distinct()
    active_cards = movie_cards(movies.join(deleted_ids, "id", "left_anti")).withColumn(
        "gone", lit(False)
    )
    placeholders = movies.join(deleted_ids, "id", "left_semi").withColumns(
        {
            "overview": lit(DELETED_MOVIE_OVERVIEW),
            "release_date": lit(None),
            "rating_avg": lit(0.0),
            "gone": lit(True),
        }
    )
    cards = select_keyed_by_movie_id(
        active_cards.unionByName(placeholders), "gone", *MOVIES.attributes
    )
    return hits.join(cards, "movie_id").select("user_id", "rank", *cards.columns)


def get_top_predicted_movies(
    user_vectors: DataFrame, movie_vectors: DataFrame
) -> DataFrame:
    """Return each user's top movies by predicted rating, flagging those the L2 search also finds."""
    nearest = find_nearest_movies(user_vectors, movie_vectors).select(
        *_USER_MOVIE_KEYS, lit(True).alias("also_nearest")
    )
    top_predicted = find_nearest_movies(user_vectors, movie_vectors, metric="dot")
    flagged = top_predicted.join(nearest, _USER_MOVIE_KEYS, "left").fillna(
        {"also_nearest": False}
    )
    return flagged.select(*top_predicted.columns, "also_nearest")


def recommend_unseen_movies(
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return each user's nearest catalogue movies, excluding those they have rated or watched."""
    watched = events.filter(col("event_type") == "watch")
    seen = ratings.select(_USER_MOVIE_KEYS).union(watched.select(_USER_MOVIE_KEYS))
    catalogue_vectors = movie_vectors.join(
        select_keyed_by_movie_id(movies), "movie_id", "left_semi"
    )
    return find_nearest_movies(user_vectors, catalogue_vectors, seen=seen)


def compute_hit_rate(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Compute, per rank, the number and share of recommendations that were clicked or watched."""
    event_type = col("event_type")
    interactions = (
        events.filter(event_type.isin("click", "watch"))
        .groupBy(_USER_MOVIE_KEYS)
        .agg(
            *(
                bool_or(event_type == action).alias(action)
                for action in ("click", "watch")
            )
        )
    )
    recommended_count = count("*")
    click_count = count_if("click")
    watch_count = count_if("watch")
    return (
        hits.join(interactions, _USER_MOVIE_KEYS, "left")
        .groupBy("rank")
        .agg(
            recommended_count.alias("recommended"),
            click_count.alias("clicked"),
            watch_count.alias("watched"),
            (click_count / recommended_count).alias("click_rate"),
            (watch_count / recommended_count).alias("watch_rate"),
        )
    )


def compute_personalisation_coverage(
    users: DataFrame, user_vectors: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Report each account's personalisation status, including whether retraining would enable it."""
    accounts = get_account_identities(users)
    rating_counts = (
        filter_trainable(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("rating_rows"))
    )
    user_stats = (
        accounts.groupBy("user_id")
        .agg(count("*").alias("sharing_accounts"))
        .join(rating_counts, "user_id", "left")
        .join(
            user_vectors.select("user_id", lit(True).alias("modelled")),
            "user_id",
            "left",
        )
    )
    status = (
        when(col("user_id").isNull(), "unmapped")
        .when(col("modelled"), "personalised")
        .when(col("rating_rows") > 0, "awaiting_training")
        .otherwise("no_history")
    )
    return (
        join_summary(accounts, user_stats, "user_id", "left")
        .select("account_id", status.alias("status"), "rating_rows", "sharing_accounts")
        .fillna(0, ["rating_rows", "sharing_accounts"])
    )
