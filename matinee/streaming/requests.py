"""Streaming jobs that process recommendation requests and movie updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs.editing import apply_validated_edits
from matinee.jobs.pending import append_new_requests
from matinee.jobs.serving import serve_requests
from matinee.jobs.training import load_published_model
from matinee.model.cells import NUM_PROBES
from matinee.model.recommendations import answer_requests
from matinee.operators import edits
from matinee.operators.requests import select_by_routes
from matinee.sources.warehouse import Transaction, Warehouse
from matinee.streaming.sink import MicroBatch, start_job
from matinee.tables import MOVIES, USERS, WEB_REQUESTS, Table

RECOMMENDATION_ANSWERS = Table(
    "recommendation_answers",
    {
        "request_id": "bigint",
        "account_id": "bigint",
        "position": "int",
        "movie_id": "bigint",
        "title": "string",
    },
)
SERVED_MOVIES = Table(
    "served_movies",
    {
        "request_id": "bigint",
        "account_id": "bigint",
        "position": "int",
        "source": "string",
        "movie_id": "bigint",
        "title": "string",
        "cell": "int",
        "squared_distance": "double",
    },
)

_ANSWERED_REQUESTS = WEB_REQUESTS.projected(
    "answered_requests", "request_id", "account_id"
)
_SERVED_REQUESTS = WEB_REQUESTS.projected("served_requests", "request_id", "account_id")


def answer_recommendations(
    web_requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Serve each recommendation request once, using the currently published model."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        new_requests = append_new_requests(txn, _ANSWERED_REQUESTS, batch.rows)
        if not new_requests.isEmpty():
            vectors = load_published_model(txn)
            responses = answer_requests(
                new_requests, txn.read(USERS), *vectors, txn.read(MOVIES)
            )
            txn.append(RECOMMENDATION_ANSWERS, responses)

    requests = select_by_routes(web_requests, ["recommend"], "account_id")
    return start_job(
        requests,
        warehouse,
        RECOMMENDATION_ANSWERS.name,
        process_batch,
        interval,
        cache=False,
    )


def serve_from_index(
    web_requests: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    num_probes: int = NUM_PROBES,
    seed: int = 0,
) -> StreamingQuery:
    """Serve each recommendation request once, from ``num_probes`` cells of the published index.

    Cold-start accounts fall back to random movies, as do all accounts until a model is published.
    """

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        new_requests = append_new_requests(txn, _SERVED_REQUESTS, batch.rows)
        if not new_requests.isEmpty():
            txn.append(
                SERVED_MOVIES, serve_requests(txn, new_requests, num_probes, seed)
            )

    requests = select_by_routes(web_requests, ["recommend"], "account_id")
    return start_job(
        requests, warehouse, SERVED_MOVIES.name, process_batch, interval, cache=False
    )


def patch_movies(
    edit_requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge movie updates into the catalogue. Late updates never overwrite newer values."""

    def process_batch(txn: Transaction, batch: MicroBatch) -> None:
        if batch.size:
            validated = edits.vet_requests(batch.rows, txn.read(MOVIES), MOVIES)
            apply_validated_edits(txn, MOVIES, validated)

    updates = edits.select_requests_by_kind(edit_requests, "movie_update")
    return start_job(updates, warehouse, "movie_patches", process_batch, interval)
