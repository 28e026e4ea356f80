"""Brute-force DuckDB reference queries for the plans in :mod:`matinee.plans.recommending`."""

from matinee.plans.common_sql import (
    CARD_COLUMNS,
    OVERVIEW,
    POSTER,
    PREDICTION,
    SQUARED_DISTANCE,
    TRAINABLE_RATINGS,
    usable_vectors,
)

_ALL_PAIRS = f"""(
    SELECT user_id, movie_id, {SQUARED_DISTANCE} AS squared_distance, {PREDICTION} AS prediction
    FROM {usable_vectors("user")}, {usable_vectors("movie")}
) pairs"""
_PAIR_JOIN_CONDITION = "user_id = pairs.user_id AND movie_id = pairs.movie_id"
_DISTANCE_RANK = (
    "row_number() OVER (PARTITION BY user_id ORDER BY squared_distance, movie_id)::INT"
)

NEAREST_MOVIES = f"""
SELECT user_id, {_DISTANCE_RANK} AS rank, movie_id, squared_distance
FROM {_ALL_PAIRS} QUALIFY rank <= 20
"""

BEST_PREDICTED_MOVIES = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank,
    movie_id, prediction, {_DISTANCE_RANK} <= 20 AS also_nearest
FROM {_ALL_PAIRS} QUALIFY rank <= 20
"""

GATEWAY_RECOMMENDATIONS = f"""
SELECT user_id, rank, movie_id, title, genres, poster_url
FROM ({NEAREST_MOVIES}) JOIN movies ON id = movie_id
"""

UNSEEN_RECOMMENDATIONS = f"""
SELECT user_id, {_DISTANCE_RANK} AS rank, movie_id, squared_distance
FROM {_ALL_PAIRS}
WHERE movie_id IN (SELECT id FROM movies)
    AND NOT EXISTS (FROM ratings WHERE {_PAIR_JOIN_CONDITION})
    AND NOT EXISTS (FROM user_events WHERE {_PAIR_JOIN_CONDITION} AND event_type = 'watch')
QUALIFY rank <= 20
"""

# Expected output of recommend_for_accounts, excluding the random fallback rows.
PERSONAL_CARDS = f"""
SELECT users.id AS account_id,
    row_number() OVER (PARTITION BY users.id ORDER BY rank)::INT AS position,
    'model' AS source, movie_id, squared_distance, {CARD_COLUMNS}
FROM users
JOIN ({NEAREST_MOVIES}) ON user_id = nullif(dataset_user_id, 0)
JOIN movies ON movies.id = movie_id
"""

REFRESH_RECOMMENDATION_CARDS = f"""
SELECT user_id, rank, movie_id, gone, title, genres,
    if(gone, poster_url, {POSTER}) AS poster_url,
    if(gone, 'Recommended for you based on your viewing history.', {OVERVIEW}) AS overview,
    if(gone, NULL, release_date) AS release_date, if(gone, 0, rating_avg) AS rating_avg
FROM ({NEAREST_MOVIES})
JOIN (
    SELECT *, EXISTS (FROM edit_requests WHERE kind = 'movie_delete' AND movie_id = id) AS gone
    FROM movies
) ON id = movie_id
"""

RECOMMENDATION_HIT_RATE = f"""
SELECT rank, count(*) AS recommended, count(*) FILTER (has_click) AS clicked,
    count(*) FILTER (has_watch) AS watched, clicked / recommended AS click_rate,
    watched / recommended AS watch_rate
FROM (
    SELECT rank, EXISTS (FROM user_events WHERE {_PAIR_JOIN_CONDITION} AND event_type = 'click') AS has_click,
        EXISTS (FROM user_events WHERE {_PAIR_JOIN_CONDITION} AND event_type = 'watch') AS has_watch
    FROM ({NEAREST_MOVIES}) pairs
)
GROUP BY rank
"""

PERSONALISATION_COVERAGE = f"""
SELECT account_id,
    CASE WHEN identity IS NULL THEN 'unmapped'
        WHEN identity IN (SELECT user_id FROM {usable_vectors("user")}) THEN 'personalised'
        WHEN rating_rows > 0 THEN 'awaiting_training' ELSE 'no_history' END AS status,
    rating_rows, sharing_accounts
FROM (
    SELECT *, (SELECT count(*) FROM {TRAINABLE_RATINGS} WHERE user_id = identity) AS rating_rows,
        count(identity) OVER (PARTITION BY identity) AS sharing_accounts
    FROM (SELECT id AS account_id, nullif(dataset_user_id, 0) AS identity FROM users)
)
"""

COLLABORATIVE_RECOMMENDATIONS = f"""
WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM (
        SELECT DISTINCT user_id, movie_id FROM {TRAINABLE_RATINGS}
        WHERE rating >= 4 AND movie_id IN (SELECT id FROM movies)
    )
), similarities AS (
    SELECT a.movie_id, b.movie_id AS other_id,
        count(*) * 1000000 // (a.fans + b.fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
), neighbours AS (
    FROM similarities WHERE similarity > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) <= 20
), scores AS (
    SELECT user_id, other_id AS movie_id, sum(similarity)::BIGINT AS score
    FROM likes JOIN neighbours USING (movie_id) GROUP BY user_id, other_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
    movie_id, title, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) JOIN movies ON movies.id = movie_id
QUALIFY rank <= 20
"""
