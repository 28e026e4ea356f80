"""DuckDB reference queries for the plans in :mod:`matinee.plans.browsing`."""

from matinee.plans.common_sql import CARD_COLUMNS, POSTER, requests_for_route


def _like_predicate(field: str) -> str:
    return f"lower({field}) LIKE '%' || lower(text) || '%' ESCAPE '\\'"


def _paged_search_sql(
    route: str, table: str, search_fields: tuple[str, ...], select_list: str
) -> str:
    return f"""
    WITH asked AS (
        SELECT request_id, coalesce(search_text, '') AS text,
            (CASE WHEN per_page >= 1 THEN per_page ELSE 20 END)::BIGINT AS size,
            (CASE WHEN page >= 1 THEN page - 1 ELSE 0 END) * size AS skipped
        FROM {requests_for_route(route)}
    ), matches AS (
        SELECT *, row_number() OVER (PARTITION BY text ORDER BY id) AS place
        FROM (SELECT DISTINCT text FROM asked), {table}
        WHERE text = '' OR {" OR ".join(map(_like_predicate, search_fields))}
    ), totals AS (
        SELECT text, count(*) AS found FROM matches GROUP BY text
    )
    SELECT request_id, coalesce(place - skipped, 0)::INT AS position, {select_list},
        coalesce(found, 0) AS total, (total + size - 1) // size AS pages
    FROM asked
    LEFT JOIN totals USING (text)
    LEFT JOIN matches ON matches.text = asked.text AND place - skipped BETWEEN 1 AND size
    """


MOVIE_DETAILS = f"""
SELECT request_id, movie_id, {CARD_COLUMNS} FROM {requests_for_route("detail")} JOIN movies ON id = movie_id
"""

SIGNED_IN_ACCOUNTS = (
    "SELECT * FROM users WHERE id IN (SELECT account_id FROM web_requests)"
)

ACCOUNTS_BY_EMAIL = f"""
SELECT request_id, users.* FROM {requests_for_route("login")} JOIN users ON email = search_text
QUALIFY id = min(id) OVER (PARTITION BY request_id)
"""

SEARCH_MOVIES = _paged_search_sql(
    "movie_search", "movies", ("title", "genres"), "id AS movie_id, title"
)

BROWSE_GENRE = _paged_search_sql(
    "genre_browse", "movies", ("genres",), "id AS movie_id, title"
)

SEARCH_ACCOUNTS = _paged_search_sql(
    "account_search", "users", ("username", "email"), "id, username, email"
)

SEARCH_TITLES = f"""
WITH asked AS (
    SELECT request_id, search_text AS text FROM {requests_for_route("title_search")} WHERE text <> ''
), matches AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY id)::INT AS position
    FROM (SELECT DISTINCT text FROM asked), movies
    WHERE {_like_predicate("title")}
    QUALIFY position <= 10
)
SELECT request_id, position, id AS movie_id, title, {POSTER} AS poster_url
FROM asked JOIN matches USING (text)
"""

CATALOGUE_LISTING = f"""
SELECT id, title,
    array_to_string(string_split(coalesce(nullif(genres, ''), 'N/A'), '|')[1:3], '|')
        AS genres_shown,
    coalesce(nullif(release_date, ''), 'N/A') AS release_shown,
    CASE WHEN rating_avg IS NULL OR isnan(rating_avg) THEN 0 ELSE coalesce(
        round(TRY_CAST(rating_avg::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE, rating_avg
    ) END AS rating_shown,
    {POSTER} AS poster_url, regexp_replace({POSTER}, 'w500', 'original') AS large_poster_url
FROM movies
"""

ACCOUNT_DIRECTORY = """
SELECT line // 20 + 1 AS page, (line % 20 + 1)::INT AS position, total, (total + 19) // 20 AS pages,
    * EXCLUDE (line, total)
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS line, count(*) OVER () AS total FROM users)
"""

# The rows that random_movies and the random recommendations sample from.
MOVIE_CARDS = f"SELECT id, {CARD_COLUMNS} FROM movies"
