"""DuckDB reference queries for the plans in :mod:`matinee.plans.modelling`."""

from matinee.plans.common_sql import (
    IMPLICIT_RATING,
    PREDICTION,
    TRAINABLE_RATINGS,
    sum_over_dimensions,
    usable_vectors,
)
from matinee.plans.messaging_sql import DECODED_MESSAGES

DENSE_RATING_INDEX = f"""
SELECT id, user_id, movie_id, dense_rank() OVER (ORDER BY user_first) - 1 AS user_index,
    dense_rank() OVER (ORDER BY movie_first) - 1 AS movie_index
FROM (
    SELECT *, min(id) OVER (PARTITION BY user_id) AS user_first,
        min(id) OVER (PARTITION BY movie_id) AS movie_first
    FROM {TRAINABLE_RATINGS}
)
"""

PREDICT_RATINGS = f"""
SELECT id, user_id, movie_id, rating, {PREDICTION} AS prediction
FROM ratings
JOIN {usable_vectors("user")} USING (user_id)
JOIN {usable_vectors("movie")} USING (movie_id)
"""

MODEL_LOSS = f"""
SELECT count(*) AS scored_rows,
    (SELECT count(*) FROM {TRAINABLE_RATINGS}) - count(*) AS unscored_rows,
    avg(pow(prediction - rating, 2)) AS mse, var_pop(rating) AS rating_variance
FROM ({PREDICT_RATINGS}) WHERE isfinite(rating)
"""

PUBLISH_EMBEDDINGS = f"""
SELECT side, id,
    CASE WHEN len(vector) <> 32 THEN 'bad_width'
        WHEN len(list_filter(vector, lambda x: isfinite(x))) < 32 THEN 'not_finite'
        ELSE 'published' END AS status,
    CASE WHEN status = 'published' THEN {sum_over_dimensions("vector[#] * vector[#]")} END AS squared_norm
FROM (
    SELECT 'user' AS side, user_id AS id, embedding::DOUBLE[] AS vector FROM user_embeddings
    UNION ALL SELECT 'movie', movie_id, embedding::DOUBLE[] FROM movie_embeddings
)
"""

# Expected output of evaluate_holdout, excluding the predictions.
HELD_OUT_RATINGS = f"""
SELECT id, rating, count(*) FILTER (id % 5 <> 0) OVER (PARTITION BY user_id) AS user_rows,
    count(*) FILTER (id % 5 <> 0) OVER (PARTITION BY movie_id) AS movie_rows
FROM {TRAINABLE_RATINGS} QUALIFY id % 5 = 0
"""

# Training data for retrain_with_feedback.
RATINGS_WITH_FEEDBACK = f"""
SELECT user_id, movie_id, rating, false AS streamed FROM {TRAINABLE_RATINGS}
UNION ALL
SELECT user_id, movie_id, {IMPLICIT_RATING}, true FROM {DECODED_MESSAGES}
WHERE event_type IN ('click', 'watch') AND user_id IS NOT NULL AND movie_id IS NOT NULL
"""
