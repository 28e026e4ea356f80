"""User-facing catalogue views: movie cards, listings and random samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    nanvl,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    xxhash64,
)

from matinee.functions.text import default_if_empty
from matinee.operators.joins import skew_aware_join
from matinee.operators.ordering import number_rows, top_rows
from matinee.tables import MOVIES

# Display defaults for missing values.
DEFAULT_POSTER = "https://img.example/w500/default.jpg"
DEFAULT_OVERVIEW = "No overview available."
NOT_AVAILABLE = "N/A"

GENRES_SHOWN = 3


def select_keyed_by_movie_id(movies: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` along with ``id`` aliased to ``movie_id``, the other tables' join key."""
    return movies.select(col("id").alias("movie_id"), *columns)


def movie_cards(movies: DataFrame, default_poster: str = DEFAULT_POSTER) -> DataFrame:
    """Fill null or empty posters and overviews with defaults."""
    return movies.withColumns(
        {
            "poster_url": default_if_empty(col("poster_url"), default_poster),
            "overview": default_if_empty(col("overview"), DEFAULT_OVERVIEW),
        }
    )


def with_cards(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add movie card columns by joining on ``movie_id``. Unmatched rows are dropped."""
    cards = select_keyed_by_movie_id(movie_cards(movies), *MOVIES.attributes)
    return skew_aware_join(df, cards, "movie_id").select(
        *df.columns, *MOVIES.attributes
    )


def catalogue_listing(movies: DataFrame) -> DataFrame:
    """Return each movie's display fields: first genres, release date, rounded rating and posters."""
    genres = default_if_empty(col("genres"), NOT_AVAILABLE)
    rating = nanvl(coalesce("rating_avg", lit(0.0)), lit(0.0))
    return movie_cards(movies).select(
        "id",
        "title",
        substring_index(genres, "|", GENRES_SHOWN).alias("genres_shown"),
        default_if_empty(col("release_date"), NOT_AVAILABLE).alias("release_shown"),
        F.round(rating, 1).alias("rating_shown"),
        "poster_url",
        regexp_replace("poster_url", r"(?s)\A(.*?)w500", "$1original").alias(
            "large_poster_url"
        ),
    )


def sample_movies(movies: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample cards uniformly without replacement. The sample depends only on the ids and ``seed``."""
    return top_rows(
        movie_cards(movies), [xxhash64(lit(seed), "id"), "id"], sample_size, "position"
    )


def sample_movies_per_key(
    df: DataFrame, key: str, movies: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct movies per row, as ``key``, ``position`` and ``movie_id``.

    Uses stratified sampling over a randomly ordered, circular index of the catalogue. Each key
    splits the index into ``sample_size`` strata, starting at its own offset, and samples one movie
    from each. Every movie is equally likely, and the cost scales with the number of sampled rows
    rather than with keys times movies.
    """
    random_order = [xxhash64(lit(seed), "movie_id"), "movie_id"]
    indexed_movies, num_movies = number_rows(
        select_keyed_by_movie_id(movies), random_order, "slot", start=0
    )
    num_slots = max(num_movies, 1)
    num_strata = min(sample_size, num_slots)

    position = col("position").cast("bigint")
    stratum_start, stratum_end = (
        floor(i * num_slots / num_strata) for i in (position - 1, position)
    )
    key_offset = pmod(xxhash64(lit(seed), key), lit(num_slots))
    offset_in_stratum = pmod(
        xxhash64(lit(seed), key, position), stratum_end - stratum_start
    )
    return (
        df.select(key, explode(sequence(lit(1), lit(num_strata))).alias("position"))
        .withColumn(
            "slot", (key_offset + stratum_start + offset_in_stratum) % num_slots
        )
        .join(indexed_movies, "slot")
        .drop("slot")
    )
