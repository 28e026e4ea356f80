"""Filter and deduplicate web requests. Retries are exact duplicates and must count only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def select_by_routes(
    web_requests: DataFrame, routes: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``request_id`` and ``columns`` for requests to ``routes``, including retries."""
    return web_requests.filter(col("route").isin(*routes)).select(
        "request_id", *columns
    )


def distinct_requests(
    web_requests: DataFrame, routes: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``request_id`` and ``columns`` for requests to ``routes``, deduplicating retries."""
    return select_by_routes(web_requests, routes, *columns).distinct()
