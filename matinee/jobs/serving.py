"""Jobs that precompute serving data: per-account recommendation cards and the admin dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame

from matinee.execution import materialize
from matinee.jobs.training import MOVIE_SIDE, load_published_model
from matinee.model import neighbours
from matinee.model.cells import centroids_from_df
from matinee.model.collaborative import liked_together
from matinee.model.recommendations import get_account_recommendations, served_movies
from matinee.operators.accounts import get_account_identities
from matinee.operators.catalogue import with_cards
from matinee.operators.dashboard import (
    DASHBOARD,
    dashboard_document,
    summarize_activity,
)
from matinee.operators.joins import filter_by_keys
from matinee.sources.warehouse import Snapshot, Warehouse
from matinee.tables import MOVIES, RATINGS, USER_EVENTS, USERS, Table

ACCOUNT_CARDS = Table(
    "account_cards",
    {
        "account_id": "bigint",
        "position": "int",
        "source": "string",
        "movie_id": "bigint",
        "squared_distance": "double",
        **{name: MOVIES.types[name] for name in MOVIES.attributes},
    },
)
CO_LIKED_RECOMMENDATIONS = Table(
    "liked_together",
    {
        "user_id": "bigint",
        "rank": "int",
        "movie_id": "bigint",
        "title": "string",
        "score": "bigint",
    },
)


def search_model(
    snapshot: Snapshot, probes: int | None = None, user_vectors: DataFrame | None = None
) -> DataFrame:
    """Return the nearest movies for ``user_vectors``, defaulting to all users.

    The search is exact unless ``probes`` is given and the model has an index. The result is empty
    if no model is published.
    """
    all_users, movies = load_published_model(snapshot)
    users = all_users if user_vectors is None else user_vectors
    if probes is None or not snapshot.segments(MOVIE_SIDE.centres):
        return neighbours.find_nearest_movies(users, movies)
    centroids = centroids_from_df(snapshot.read(MOVIE_SIDE.centres))
    return neighbours.find_nearest_in_cells(users, movies, centroids, probes=probes)


def recommend_for_accounts(
    warehouse: Warehouse, seed: int, probes: int | None = None
) -> DataFrame:
    """Overwrite every account's recommendation cards and return them.

    The output is range-partitioned and sorted by ``account_id``, so a lookup reads only one file.
    """
    with warehouse.transaction() as txn:
        movies = txn.read(MOVIES)
        nearest_movies = materialize(search_model(txn, probes))
        recommendations = get_account_recommendations(
            txn.read(USERS), nearest_movies, movies, seed
        )
        cards = with_cards(recommendations.repartitionByRange("account_id"), movies)
        return txn.replace(
            ACCOUNT_CARDS, cards.sortWithinPartitions("account_id", "position")
        )


def serve_requests(
    snapshot: Snapshot, requests: DataFrame, probes: int, seed: int
) -> DataFrame:
    """Serve known accounts' requests from the stored index, falling back to random movies.

    The search runs only for the requesting users. Each search result includes its movie's ``cell``.
    """
    user_vectors, movie_vectors = load_published_model(snapshot)
    user_requests = materialize(
        requests.join(get_account_identities(snapshot.read(USERS)), "account_id")
    )
    searchable_vectors = (
        user_vectors.limit(0) if movie_vectors.isEmpty() else user_vectors
    )
    query_vectors = materialize(
        filter_by_keys(searchable_vectors, "user_id", user_requests)
    )
    movie_cells = movie_vectors.select("movie_id", "cell")
    nearest_movies = search_model(snapshot, probes, query_vectors).join(
        movie_cells, "movie_id"
    )
    return served_movies(
        user_requests, query_vectors, nearest_movies, snapshot.read(MOVIES), seed
    )


def recommend_co_liked(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the co-liked movie recommendations, range-partitioned by user."""
    with warehouse.transaction() as txn:
        recs = materialize(liked_together(txn.read(RATINGS), txn.read(MOVIES)))
        sorted_recs = recs.repartitionByRange("user_id").sortWithinPartitions(
            "user_id", "rank"
        )
        return txn.replace(CO_LIKED_RECOMMENDATIONS, sorted_recs)


def publish_dashboard(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compute the dashboard from the full event log, then store and return it as one JSON document."""
    with warehouse.transaction() as txn:
        activity = summarize_activity(txn.read(USER_EVENTS), as_of)
        return txn.replace(
            DASHBOARD, dashboard_document(activity, txn.read(MOVIES), as_of)
        )
