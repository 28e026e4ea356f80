"""Derive implicit ratings, normalize their timestamps and build rating matrix indices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, timestamp_seconds, when

from matinee.functions.times import MAX_EPOCH_SECOND, is_epoch_second
from matinee.functions.vectors import is_finite
from matinee.operators.ordering import number_rows

# Implicit star rating for each event type.
IMPLICIT_SCORES = {"click": 4.0, "watch": 5.0}


def implicit_ratings(
    events: DataFrame, scores: Mapping[str, float] = IMPLICIT_SCORES
) -> DataFrame:
    """Replace ``event_type`` with its score as ``rating``, dropping events that have no score."""
    event_type = col("event_type")
    rating = coalesce(
        *(when(event_type == name, score) for name, score in scores.items())
    )
    return (
        events.filter(event_type.isin(*scores))
        .withColumn("rating", rating)
        .drop("event_type")
    )


def message_ratings(messages: DataFrame) -> DataFrame:
    """Derive implicit ratings from decoded messages. Out-of-range timestamps become null."""
    epoch = col("timestamp")
    return implicit_ratings(
        messages.withColumn("timestamp", when(is_epoch_second(epoch), epoch))
    )


def filter_trainable(ratings: DataFrame) -> DataFrame:
    """Keep ratings usable for training: non-null user and movie ids and a finite value."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return ratings.filter(has_ids & is_finite(col("rating")))


def normalize_times(ratings: DataFrame) -> DataFrame:
    """Infer the epoch unit by magnitude and convert to seconds, milliseconds and a timestamp."""
    epoch = col("timestamp")
    in_seconds = is_epoch_second(epoch)
    in_millis = epoch.between(MAX_EPOCH_SECOND + 1, MAX_EPOCH_SECOND * 1000 + 999)
    unit = (
        when(in_seconds, "seconds").when(in_millis, "milliseconds").otherwise("unknown")
    )
    seconds = when(in_seconds, epoch).when(in_millis, expr("`timestamp` DIV 1000"))
    return ratings.select(
        "id",
        unit.alias("unit"),
        seconds.alias("epoch_seconds"),
        timestamp_seconds(seconds).alias("rated_at"),
        (seconds * 1000).alias("epoch_millis"),
    )


def build_dense_index(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign a dense 0-based index to each distinct ``key``, ordered by its first rating ``id``."""
    first_ids = ratings.groupBy(key).agg(F.min("id").alias("first_id"))
    return number_rows(first_ids, ["first_id"], index_col, start=0).rows.select(
        key, index_col
    )
