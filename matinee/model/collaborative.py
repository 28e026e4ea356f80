"""Item-based collaborative filtering from co-occurring likes, without embeddings.

The similarity of two movies is the Jaccard index of the users who liked them, in integer
millionths. A user's likes are never exploded into pairs: each block of users counts co-occurrences
locally, so only one count per block and movie pair is shuffled, however many likes a user has.

Movie pairs and per-user candidates produce far more rows than Spark estimates from the input size.
Both are therefore aggregated and ranked in enough tasks to keep each roughly within ``_TASK_ROWS``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, explode, size

from matinee.execution import materialize
from matinee.kernels.co_occurrence import CO_OCCURRENCE_SCHEMA, count_shared_fans
from matinee.operators.blocks import compute_block_count, hash_block_id
from matinee.operators.catalogue import select_keyed_by_movie_id
from matinee.operators.joins import skew_aware_join
from matinee.operators.ordering import top_rows_per_key
from matinee.operators.ratings import filter_trainable

LIKED_FROM = 4.0
NEIGHBOURS = 20
PICKS = 20

_BLOCK_LIKES = (200_000, 4_000_000)
_TASK_ROWS = (50_000, 1_000_000)
_PAIR = ["user_id", "movie_id"]


def liked_together(
    ratings: DataFrame, movies: DataFrame, top_k: int = PICKS
) -> DataFrame:
    """Recommend the ``top_k`` highest-scoring unrated movies for each user.

    Returns ``user_id``, ``rank``, ``movie_id``, ``title`` and ``score``. A movie's score is the sum
    of its similarities to the user's liked movies, counting only those that have it among their
    ``NEIGHBOURS`` nearest neighbours. All ties are broken by the smaller movie id.
    """
    high_ratings = filter_trainable(ratings).filter(col("rating") >= LIKED_FROM)
    likes = materialize(_get_catalogue_pairs(high_ratings, movies))
    neighbours = materialize(find_similar_movies(likes))
    estimated_rows = likes.count() * NEIGHBOURS + ratings.count()
    num_blocks = compute_block_count(likes.sparkSession, estimated_rows, _TASK_ROWS)
    scores = _score_unrated_movies(
        likes, neighbours, _get_catalogue_pairs(ratings, movies), num_blocks
    )
    top_movies = top_rows_per_key(
        scores, "user_id", [desc("score"), "movie_id"], top_k, "rank"
    )
    with_titles = top_movies.join(select_keyed_by_movie_id(movies, "title"), "movie_id")
    return with_titles.select("user_id", "rank", "movie_id", "title", "score")


def find_similar_movies(
    likes: DataFrame, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the nearest neighbours of each ``movie_id`` as ``other_id`` and ``similarity``.

    ``likes`` must already be deduplicated.
    """
    like_counts = materialize(likes.groupBy("movie_id").agg(count("*").alias("fans")))
    num_blocks = compute_block_count(likes.sparkSession, likes.count(), _BLOCK_LIKES)
    num_tasks = compute_block_count(
        likes.sparkSession, _estimate_max_pairs(likes, like_counts.count()), _TASK_ROWS
    )
    co_occurrences = (
        likes.repartitionById(num_blocks, hash_block_id("user_id", num_blocks))
        .mapInArrow(count_shared_fans, CO_OCCURRENCE_SCHEMA)
        # Pairs are unique within a block, so map-side aggregation would only buffer them all.
        .repartition(num_tasks, "movie_id")
        .selectExpr(
            "movie_id", "inline(arrays_zip(other_ids, fans)) AS (other_id, shared)"
        )
        .groupBy("movie_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
    )
    swapped_pairs = co_occurrences.join(like_counts, "movie_id").selectExpr(
        "other_id AS movie_id", "movie_id AS other_id", "shared", "fans AS other_fans"
    )
    symmetric_pairs = "stack(2, movie_id, other_id, other_id, movie_id)"
    similarities = (
        swapped_pairs.join(like_counts, "movie_id")
        .selectExpr(
            "shared * 1000000 DIV (fans + other_fans - shared) AS similarity",
            symmetric_pairs,
        )
        .toDF("similarity", "movie_id", "other_id")
        .filter("similarity > 0")
    )
    sort_order = [desc("similarity"), "other_id"]
    return top_rows_per_key(
        similarities, "movie_id", sort_order, num_neighbours, "rank"
    ).drop("rank")


def _estimate_max_pairs(likes: DataFrame, movie_count: int) -> int:
    """Return an upper bound on the number of ordered movie pairs liked by the same user."""
    likes_per_user = likes.groupBy("user_id").agg(count("*").alias("liked"))
    [num_pairs] = likes_per_user.agg(F.sum(col("liked") * col("liked"))).first()
    return min(num_pairs or 0, movie_count**2)


def _get_catalogue_pairs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``movie_id``) pairs whose movie is in the catalogue."""
    return skew_aware_join(
        ratings.select(_PAIR).distinct(), select_keyed_by_movie_id(movies), "movie_id"
    )


def _score_unrated_movies(
    likes: DataFrame, neighbours: DataFrame, rated_pairs: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute a ``score`` per ``user_id`` for each unrated neighbour of the user's liked movies.

    Each block of users receives the neighbours of the movies liked in that block. All later join
    and grouping keys include the block, so candidates are generated, aggregated and filtered
    without another shuffle.
    """

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block")

    block = hash_block_id("user_id", num_blocks).alias("block")
    block_neighbours = repartition_by_block(
        _neighbours_by_block(likes.select(block, "movie_id"), neighbours)
    )
    already_rated = repartition_by_block(rated_pairs.select(block, *_PAIR))
    # The block size bounds both hash join build sides; a sort-merge join would sort all candidates.
    return (
        repartition_by_block(likes.select(block, *_PAIR))
        .join(block_neighbours.hint("shuffle_hash"), ["block", "movie_id"])
        .groupBy("block", "user_id", col("other_id").alias("movie_id"))
        .agg(F.sum("similarity").alias("score"))
        .join(already_rated.hint("shuffle_hash"), ["block", *_PAIR], "left_anti")
        .drop("block")
    )


def _neighbours_by_block(likes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Replicate each movie's ``neighbours`` to every ``block`` in which the movie is liked."""
    movie_blocks = materialize(
        likes.groupBy("movie_id").agg(collect_set("block").alias("blocks"))
    )
    [num_replicas] = movie_blocks.agg(F.sum(size("blocks"))).first()
    num_tasks = compute_block_count(
        likes.sparkSession, (num_replicas or 0) * NEIGHBOURS, _TASK_ROWS
    )
    joined = skew_aware_join(movie_blocks, neighbours, "movie_id").repartition(
        num_tasks, "movie_id"
    )
    return joined.select(explode("blocks").alias("block"), *neighbours.columns)
