"""DuckDB SQL fragments shared by the plans' reference queries."""

AS_OF = "TIMESTAMPTZ '2025-03-17 20:30:00+00'"
DEFAULT_POSTER = "'https://img.example/w500/default.jpg'"
POSTER = f"coalesce(nullif(poster_url, ''), {DEFAULT_POSTER})"
OVERVIEW = "coalesce(nullif(overview, ''), 'No overview available.')"
CARD_COLUMNS = f"title, genres, {POSTER} AS poster_url, {OVERVIEW} AS overview, release_date, rating_avg"
IMPLICIT_RATING = (
    "(CASE event_type WHEN 'click' THEN 4 WHEN 'watch' THEN 5 END)::DOUBLE"
)
LATENCY_MICROS = "(epoch_us(processed_at) - epoch_us(event_timestamp))"

TRAINABLE_RATINGS = """(
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""


def usable_vectors(entity: str) -> str:
    """Return a subquery of ids and embeddings with 32 finite values, as ``<entity>_vector``."""
    return f"""(
        SELECT {entity}_id, embedding::DOUBLE[] AS {entity}_vector FROM {entity}_embeddings
        WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
    )"""


def requests_for_route(route: str) -> str:
    """Return a subquery of the distinct web requests for ``route``."""
    return f"(SELECT DISTINCT * FROM web_requests WHERE route = '{route}')"


def epoch_second(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounded down."""
    return f"epoch(date_trunc('second', {timestamp} AT TIME ZONE 'UTC'))::BIGINT"


def format_utc(unit: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC minute, hour or day."""
    return f"(date_trunc('{unit}', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def utc_text(timestamp: str, pattern: str) -> str:
    """Return SQL that formats a timestamp as a string in UTC."""
    return f"strftime({timestamp} AT TIME ZONE 'UTC', '{pattern}')"


def sum_over_dimensions(term: str) -> str:
    """Return SQL that sums ``term`` over the vector dimensions in order; ``#`` is the index."""
    return (
        "(" + " + ".join(term.replace("#", str(index)) for index in range(1, 33)) + ")"
    )


PREDICTION = sum_over_dimensions("user_vector[#] * movie_vector[#]")
SQUARED_DISTANCE = sum_over_dimensions(
    "(user_vector[#] - movie_vector[#]) * (user_vector[#] - movie_vector[#])"
)
