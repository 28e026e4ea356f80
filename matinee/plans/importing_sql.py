"""DuckDB reference queries for the plans in :mod:`matinee.plans.importing`."""

from matinee.plans.common_sql import DEFAULT_POSTER

# Non-empty lines of the three delimited files, with parsed fields and a rejection reason, if any.
_VALIDATED_LINES = """
WITH decoded AS (
    SELECT file_name, line_id, array_to_string(
        list_transform(regexp_extract_all(hex(line), '..'), lambda b: chr(('0x' || b)::INT)), ''
    ) AS line_text
    FROM (
        FROM audience_lines WHERE file_name IN ('users.dat', 'ratings.dat')
        UNION ALL FROM catalogue_lines WHERE file_name = 'movies.dat'
    )
    WHERE octet_length(line) > 0
), layouts(file_name, digits, lengths) AS (
    VALUES ('users.dat', [18, NULL, 9, 9, NULL], [NULL, 10, NULL, NULL, 20]),
           ('movies.dat', [18, NULL, NULL], [NULL, 255, 255]),
           ('ratings.dat', [18, 18, 18, 18], [NULL, NULL, NULL, NULL])
), faults AS (
    SELECT file_name, line_id, line_text, f, CASE
        WHEN len(f) <> len(digits) THEN 'field_count'
        WHEN list_bool_or(list_transform(f, lambda x, i: x <> '' AND digits[i] IS NOT NULL AND NOT (
            regexp_full_match(x, '-?[0-9]+') AND length(ltrim(x, '-')) <= digits[i]
        ))) THEN 'not_integer'
        WHEN file_name <> 'ratings.dat' AND f[1] = '' THEN 'missing_id'
        WHEN list_bool_or(list_transform(f, lambda x, i: length(x) > lengths[i])) THEN 'too_long'
    END AS fault
    FROM (SELECT *, string_split(line_text, '::') AS f FROM decoded) JOIN layouts USING (file_name)
), checked AS MATERIALIZED (
    SELECT file_name, line_id, line_text, list_transform(f, lambda x: nullif(x, '')) AS f,
        coalesce(fault, CASE WHEN file_name <> 'ratings.dat' AND count(*) OVER (
            PARTITION BY file_name, fault, TRY_CAST(f[1] AS BIGINT)
        ) > 1 THEN 'duplicate_id' END) AS reason
    FROM faults
)
"""

IMPORT_DATASET = f"""{_VALIDATED_LINES}
SELECT table_name, count(line_id) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM (VALUES ('users'), ('movies'), ('ratings'), ('user_events')) names(table_name)
LEFT JOIN checked ON file_name = table_name || '.dat'
GROUP BY table_name
"""

IMPORT_USERS = f"""{_VALIDATED_LINES}
SELECT f[1]::BIGINT AS id, f[2] AS gender, f[3]::INT AS age, f[4]::INT AS occupation, f[5] AS zip,
    'user' || id || '@example.com' AS email, 'user' || id AS username, id AS dataset_user_id
FROM checked WHERE file_name = 'users.dat' AND reason IS NULL
"""

IMPORT_MOVIES = f"""{_VALIDATED_LINES}, records AS (
    SELECT line_id, list_transform(
        regexp_extract_all(try(decode(line)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
    ) AS fields
    FROM catalogue_lines WHERE file_name = 'posters.csv'
), header AS (
    SELECT list_position(arg_min(fields, line_id), 'movie_id') AS id_at,
           list_position(arg_min(fields, line_id), 'poster_url') AS url_at
    FROM records
), posters AS (
    SELECT TRY_CAST(fields[id_at] AS BIGINT) AS movie_id, min(fields[url_at]) AS url
    FROM records, header
    WHERE regexp_full_match(fields[id_at], '-?[0-9]{{1,18}}')
        AND length(fields[url_at]) BETWEEN 1 AND 500
    GROUP BY ALL
)
SELECT f[1]::BIGINT AS id, f[2] AS title, f[3] AS genres,
    CASE WHEN (SELECT id_at + url_at FROM header) IS NULL THEN ''
        ELSE coalesce(url, {DEFAULT_POSTER}) END AS poster_url
FROM checked LEFT JOIN posters ON movie_id = TRY_CAST(f[1] AS BIGINT)
WHERE file_name = 'movies.dat' AND reason IS NULL
"""

IMPORT_RATINGS = f"""{_VALIDATED_LINES}
SELECT row_number() OVER (ORDER BY line_id) AS id, f[1]::BIGINT AS user_id,
    f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating, f[4]::BIGINT AS timestamp
FROM checked WHERE file_name = 'ratings.dat' AND reason IS NULL
"""

IMPORT_REJECTS = f"""{_VALIDATED_LINES}
SELECT file_name, line_id, line_text, reason FROM checked WHERE reason IS NOT NULL
"""

DATASET_COUNTS = f"""
SELECT 'users' AS measure, count(*) AS amount FROM users
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'user_events', count(*) FROM user_events
UNION ALL SELECT 'movies_with_poster', count(*) FROM movies
    WHERE poster_url NOT IN ('', {DEFAULT_POSTER})
UNION ALL SELECT 'rated_users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'rated_movies', count(DISTINCT movie_id) FROM ratings
"""


def _violation_counts_sql(
    table: str, required: str, unique: str, **max_lengths: int
) -> str:
    checks = {f"{name}:missing": f"{name} IS NULL" for name in required.split()}
    checks |= {
        f"{n}:too_long": f"length({n}) > {limit}" for n, limit in max_lengths.items()
    }
    checks |= {
        f"{name}:duplicate": f"{name} IS NOT NULL AND count(*) OVER (PARTITION BY {name}) > 1"
        for name in unique.split()
    }
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations "
        f"FROM (SELECT {condition} AS broken FROM {table}) WHERE broken"
        for rule, condition in checks.items()
    )


CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    [
        _violation_counts_sql(
            "users", "id", "id username", gender=10, zip=20, email=150, username=150
        ),
        _violation_counts_sql(
            "movies", "id", "id", title=255, genres=255, poster_url=500, release_date=20
        ),
        _violation_counts_sql("ratings", "id", "id"),
        _violation_counts_sql(
            "user_events",
            "id user_id movie_id event_type event_timestamp processed_at",
            "id",
            event_type=50,
        ),
    ]
)

ORPHAN_REFERENCES = """
WITH mentions(table_name, column_name, missing_id) AS (
    SELECT 'ratings', 'user_id', user_id FROM ratings
    UNION ALL SELECT 'ratings', 'movie_id', movie_id FROM ratings
    UNION ALL SELECT 'user_events', 'user_id', user_id FROM user_events
    UNION ALL SELECT 'user_events', 'movie_id', movie_id FROM user_events
    UNION ALL SELECT 'user_embeddings', 'user_id', user_id FROM user_embeddings
    UNION ALL SELECT 'movie_embeddings', 'movie_id', movie_id FROM movie_embeddings
), known(column_name, missing_id) AS (
    SELECT 'movie_id', id FROM movies
    UNION SELECT 'user_id', id FROM users
    UNION SELECT 'user_id', dataset_user_id FROM users WHERE dataset_user_id <> 0
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM mentions ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""
