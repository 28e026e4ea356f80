"""Jobs that convert web requests to gateway requests and publish them to the topic."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from matinee.jobs.pending import filter_unprocessed
from matinee.operators import accounts, messages
from matinee.operators.requests import distinct_requests
from matinee.sources.topics import Topic
from matinee.sources.warehouse import Warehouse
from matinee.tables import GATEWAY_REQUESTS, MOVIES, USERS, Table

# The gateway's input table, extended with the source event of each request body.
POSTED_ACTIONS = GATEWAY_REQUESTS.extended(
    user_id="bigint", movie_id="bigint", event_type="string"
)

# Every request that the gateway has processed. The body is retained only for rejected requests.
GATEWAY_LOG = Table(
    "gateway_log",
    {
        **GATEWAY_REQUESTS.types,
        "accepted": "boolean",
        "timestamp": "bigint",
        "message": "string",
        "run": "string",
    },
)

_UNPUBLISHED_RUNS_KEY = "unpublished gateway runs"


def post_actions(warehouse: Warehouse, web_requests: DataFrame) -> DataFrame:
    """Write a gateway request for each new click and watch, and return those rows."""
    with warehouse.transaction() as txn:
        actions = distinct_requests(
            web_requests, accounts.ACTION_ROUTES, *accounts.ACTION_COLUMNS
        )
        new_actions = filter_unprocessed(txn, POSTED_ACTIONS, actions, "request_id")
        events = accounts.attribute_actions(
            new_actions, txn.read(USERS), txn.read(MOVIES)
        )
        request_cols = {
            "received_at": col("requested_at"),
            "body": messages.request_body(),
        }
        return txn.append(POSTED_ACTIONS, events.withColumns(request_cols))


def publish_requests(warehouse: Warehouse, requests: DataFrame, topic: Topic) -> None:
    """Validate new requests, log all of them and publish the accepted ones.

    The log is committed first and serves as a transactional outbox: if publishing fails, the next
    run publishes the pending messages.
    """
    run_id = uuid.uuid4().hex
    with warehouse.transaction() as txn:
        new_requests = filter_unprocessed(
            txn, GATEWAY_LOG, requests.distinct(), "request_id"
        )
        log_cols = {"body": when(~col("accepted"), col("body")), "run": lit(run_id)}
        txn.append(
            GATEWAY_LOG, messages.screen_requests(new_requests).withColumns(log_cols)
        )
        txn.set_mark(
            _UNPUBLISHED_RUNS_KEY, [*txn.mark(_UNPUBLISHED_RUNS_KEY, []), run_id]
        )

    with warehouse.transaction() as txn:
        accepted_df = txn.read(GATEWAY_LOG).filter("accepted")
        for pending_id in txn.mark(_UNPUBLISHED_RUNS_KEY):
            outbox = accepted_df.filter(col("run") == pending_id)
            topic.publish(
                outbox.select(col("message").cast("binary").alias("value")), pending_id
            )
        txn.set_mark(_UNPUBLISHED_RUNS_KEY, [])
