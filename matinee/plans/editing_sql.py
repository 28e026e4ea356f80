"""DuckDB reference queries for the plans in :mod:`matinee.plans.editing`."""

_MOVIE_FIELDS = (
    "title",
    "genres",
    "poster_url",
    "overview",
    "release_date",
    "rating_avg",
)
_ACCOUNT_FIELDS = (
    "gender",
    "age",
    "occupation",
    "zip",
    "email",
    "username",
    "dataset_user_id",
)
_NUMERIC_FIELDS = {
    "rating_avg": ("DOUBLE", r"-?[0-9]+(\.[0-9]+)?"),
    "age": ("INT", "-?[0-9]+"),
    "occupation": ("INT", "-?[0-9]+"),
    "dataset_user_id": ("BIGINT", "-?[0-9]+"),
}
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def _typed_field_sql(field: str, trim: bool = False) -> str:
    """Return SQL that casts a form field to its column type, or null if it cannot be parsed."""
    value_sql = f"form['{field}']"
    if trim:
        value_sql = f"nullif(regexp_replace({value_sql}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')"
    if field not in _NUMERIC_FIELDS:
        return value_sql
    sql_type, pattern = _NUMERIC_FIELDS[field]
    return f"CASE WHEN regexp_full_match({value_sql}, '{pattern}') THEN TRY_CAST({value_sql} AS {sql_type}) END"


def _typed_fields_sql(fields: tuple[str, ...], trim: bool = False) -> str:
    return ", ".join(f"{_typed_field_sql(field, trim)} AS {field}" for field in fields)


def _valid_form_predicate(fields: tuple[str, ...], **max_lengths: int) -> str:
    checks = [
        f"coalesce(length(form['{field}']), 0) <= {limit}"
        for field, limit in max_lengths.items()
    ]
    checks += [
        f"(form['{field}'] IS NULL OR {_typed_field_sql(field)} IS NOT NULL)"
        for field in fields
        if field in _NUMERIC_FIELDS
    ]
    return f"({' AND '.join(checks)})"


def _apply_updates_sql(table: str, fields: tuple[str, ...], updates_sql: str) -> str:
    """Return a query for ``table`` with the accepted updates applied.

    ``updates_sql`` must select ``id``, ``seq`` and ``form``.
    """
    update_aggs = ", ".join(
        f"list({_typed_field_sql(field)} ORDER BY seq) FILTER (map_contains(form, '{field}')) AS new_{field}"
        for field in fields
    )
    merged_columns = ", ".join(
        f"if(len(new_{field}) > 0, new_{field}[-1], {field}) AS {field}"
        for field in fields
    )
    return f"""
    SELECT id, {merged_columns}
    FROM {table} LEFT JOIN (SELECT id, {update_aggs} FROM ({updates_sql}) GROUP BY id) USING (id)
    """


def _new_accounts_sql(kind: str, valid_predicate: str) -> str:
    return f"""
    WITH checked AS (
        SELECT seq, form['username'] AS username, form['email'] AS email, CASE
            WHEN NOT {valid_predicate} THEN 'invalid'
            WHEN form['username'] IN (SELECT username FROM users)
                OR form['email'] IN (SELECT email FROM users) THEN 'taken'
        END AS refusal
        FROM edit_requests WHERE kind = '{kind}'
    ), decided AS (
        SELECT *, coalesce(refusal, CASE
            WHEN username IS NOT NULL AND seq > min(seq) OVER (PARTITION BY refusal, username)
                OR email IS NOT NULL AND seq > min(seq) OVER (PARTITION BY refusal, email)
            THEN 'clash' ELSE 'inserted'
        END) AS status
        FROM checked
    )
    SELECT seq, status,
        CASE WHEN status = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM users)
            + row_number() OVER (PARTITION BY status ORDER BY seq) END AS id,
        username, email
    FROM decided
    """


_VALID_MOVIE_FORM = _valid_form_predicate(
    _MOVIE_FIELDS, title=255, genres=255, poster_url=500, release_date=20
)
_VALID_ACCOUNT_FORM = _valid_form_predicate(
    _ACCOUNT_FIELDS, username=150, email=150, gender=10, zip=20
)

CLEAN_MOVIE_FORMS = f"""
SELECT seq,
    CASE WHEN title IS NULL OR genres IS NULL THEN 'missing_required'
        WHEN rating_avg NOT BETWEEN 0 AND 5 THEN 'rating_range' ELSE 'ok' END AS status,
    title, genres, poster_url, overview, release_date, coalesce(rating_avg, 0) AS rating_avg
FROM (
    SELECT seq, {_typed_fields_sql(_MOVIE_FIELDS, trim=True)} FROM edit_requests WHERE kind = 'movie_create'
)
"""

CLEAN_ACCOUNT_FORMS = f"""
SELECT seq,
    CASE WHEN username IS NULL OR email IS NULL THEN 'missing_required'
        WHEN age NOT BETWEEN 1 AND 120 THEN 'age_range'
        WHEN gender NOT IN ('M', 'F') THEN 'bad_gender' ELSE 'ok' END AS status,
    username, email, gender, age, occupation, zip, nullif(dataset_user_id, 0) AS dataset_user_id
FROM (
    SELECT seq, {_typed_fields_sql(_ACCOUNT_FIELDS, trim=True)}
    FROM edit_requests WHERE kind = 'account_create'
)
"""

ACCOUNT_CONFLICTS = """
SELECT *, email_holder IS NOT NULL OR (kind <> 'signup' AND username_holder IS NOT NULL) AS taken
FROM (
    SELECT seq, kind,
        (SELECT min(id) FROM users WHERE username = form['username']) AS username_holder,
        (SELECT min(id) FROM users WHERE email = form['email']) AS email_holder
    FROM edit_requests WHERE kind IN ('account_create', 'signup')
)
"""

INSERT_MOVIES = f"""
SELECT seq, (SELECT coalesce(max(id), 0) FROM movies) + row_number() OVER (ORDER BY seq) AS id,
    {_typed_fields_sql(_MOVIE_FIELDS[:-1])},
    if(map_contains(form, 'rating_avg'), {_typed_field_sql("rating_avg")}, 0) AS rating_avg
FROM edit_requests WHERE kind = 'movie_create' AND {_VALID_MOVIE_FORM}
"""

PATCH_MOVIES = _apply_updates_sql(
    "movies",
    _MOVIE_FIELDS,
    f"""
    SELECT movie_id AS id, seq, form FROM edit_requests
    WHERE kind = 'movie_update' AND {_VALID_MOVIE_FORM}
    """,
)

DELETE_MOVIES = """
SELECT seq, movie_id, if(deletes, 'deleted', 'not_found') AS status,
    if(deletes, (SELECT count(*) FROM user_events WHERE movie_id = asked.movie_id), NULL)
        AS events_left,
    if(deletes, (SELECT count(*) FROM ratings WHERE movie_id = asked.movie_id), NULL)
        AS ratings_left
FROM (
    SELECT seq, movie_id, movie_id IN (SELECT id FROM movies)
        AND seq = min(seq) OVER (PARTITION BY movie_id) AS deletes
    FROM edit_requests WHERE kind = 'movie_delete'
) asked
"""

APPLY_MOVIE_EDITS = f"""
SELECT * FROM ({PATCH_MOVIES})
ANTI JOIN (SELECT movie_id AS id FROM edit_requests WHERE kind = 'movie_delete') USING (id)
UNION ALL SELECT * EXCLUDE (seq) FROM ({INSERT_MOVIES})
"""

INSERT_ACCOUNTS = _new_accounts_sql("account_create", _VALID_ACCOUNT_FORM)

# The result of register_signups without the randomly assigned dataset_user_id.
ACCEPTED_SIGNUPS = f"""
SELECT seq, id, username, email
FROM ({_new_accounts_sql("signup", _valid_form_predicate((), username=150, email=150))})
WHERE status = 'inserted'
"""

PATCH_ACCOUNTS = _apply_updates_sql(
    "users",
    _ACCOUNT_FIELDS,
    f"""
    SELECT account_id AS id, seq, form FROM edit_requests
    WHERE kind = 'account_update' AND account_id IN (SELECT id FROM users) AND {_VALID_ACCOUNT_FORM}
        AND NOT EXISTS (FROM users WHERE username = form['username'] AND users.id <> account_id)
    QUALIFY form['username'] IS NULL
        OR account_id = first(account_id) OVER (PARTITION BY form['username'] ORDER BY seq)
    """,
)

DELETE_ACCOUNTS = """
SELECT * FROM users
ANTI JOIN (SELECT account_id AS id FROM edit_requests WHERE kind = 'account_delete') USING (id)
"""
