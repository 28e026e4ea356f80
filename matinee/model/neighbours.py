"""Top-k movie search for each user, either exact or approximate using the cell index.

The movie vectors are counted first. If there are at most ``shard_rows``, they are broadcast.
Otherwise they are sharded, each user block searches each shard, and the results are merged. In both
cases a task emits only the top k per user, so the user-movie cross join is never materialized.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    lit,
    struct,
    transform,
    try_divide,
)

from matinee.kernels.nearest import HITS_SCHEMA, search_movies
from matinee.model.cells import NUM_CELLS, NUM_PROBES, with_nearest_cells
from matinee.operators.blocks import (
    compute_block_count,
    hash_block_id,
    explode_block_ids,
)
from matinee.operators.ordering import top_rows_per_key

NUM_NEIGHBOURS = 20
# 100,000 vectors of 32 floats take 13 MB.
SHARD_ROWS = 100_000
PROBE_CHOICES = (1, 5, 10, 20, NUM_CELLS)

_BLOCK_USERS = (250, 100_000)
_HITS_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"
_SCORE_COLUMNS = {"l2": "squared_distance", "dot": "prediction"}


def find_nearest_movies(
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    *,
    metric: str = "l2",
    seen: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each user's exact top ``k`` movies as ``user_id``, ``rank``, ``movie_id`` and a score.

    The score column is ``squared_distance`` for the ``l2`` metric and ``prediction`` for ``dot``.
    Ties go to the smaller movie id. The (``user_id``, ``movie_id``) pairs in ``seen`` are excluded
    before the top ``k`` are selected.
    """
    if metric not in _SCORE_COLUMNS:
        raise ValueError(f"metric must be one of {', '.join(_SCORE_COLUMNS)}")
    users = user_vectors.select("user_id", "embedding")
    movies = movie_vectors.select("movie_id", "embedding")
    return _search(
        users, _count_user_blocks(users), movies, shard_rows, k, metric, seen
    )


def find_nearest_in_cells(
    user_vectors: DataFrame,
    indexed_movies: DataFrame,
    centroids: np.ndarray,
    k: int = NUM_NEIGHBOURS,
    *,
    probes: int = NUM_PROBES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Approximate :func:`find_nearest_movies` by searching each user's ``probes`` nearest cells."""
    users = user_vectors.select("user_id", "embedding")
    users_with_cells = with_nearest_cells(users, centroids, probes).drop(
        "squared_distance"
    )
    movies = indexed_movies.select("movie_id", "embedding", "cell")
    return _search(users_with_cells, _count_user_blocks(users), movies, shard_rows, k)


def compute_recall_by_probes(
    user_vectors: DataFrame,
    indexed_movies: DataFrame,
    centroids: np.ndarray,
    probe_counts: Sequence[int] = PROBE_CHOICES,
) -> DataFrame:
    """Compute recall per probe count: the share of all users' true neighbours in the probed cells."""
    true_cells = (
        find_nearest_movies(user_vectors, indexed_movies)
        .join(indexed_movies.select("movie_id", "cell"), "movie_id")
        .groupBy("user_id")
        .agg(collect_list("cell").alias("true_cells"))
    )
    # Probing every cell gives full recall, so cells only need ranking for smaller probe counts.
    max_probes = max(
        (probes for probes in probe_counts if probes < len(centroids)), default=1
    )
    users = with_nearest_cells(
        user_vectors.select("user_id", "embedding"), centroids, max_probes
    )

    def sum_array_sizes(array_col: Column | str) -> Column:
        return coalesce(F.sum(array_size(array_col)), lit(0))

    def build_probe_stats(probes: int) -> Column:
        found = col("probes_needed")
        if probes < len(centroids):
            found = F.filter(found, lambda cell_rank: cell_rank.between(1, probes))
        return struct(
            lit(probes).alias("probes"), sum_array_sizes(found).alias("found_pairs")
        )

    probes_needed = transform("true_cells", lambda cell: array_position("cells", cell))
    return (
        users.join(true_cells, "user_id", "left")
        .select(probes_needed.alias("probes_needed"))
        .agg(
            count("*").alias("users"),
            sum_array_sizes("probes_needed").alias("true_pairs"),
            array(*map(build_probe_stats, probe_counts)).alias("outcomes"),
        )
        .select("users", "true_pairs", inline("outcomes"))
        .select("probes", "users", "true_pairs", "found_pairs")
        .withColumn("recall", try_divide("found_pairs", "true_pairs"))
    )


def _count_user_blocks(users: DataFrame) -> int:
    return compute_block_count(users.sparkSession, users.count(), _BLOCK_USERS)


def _search(
    users: DataFrame,
    num_blocks: int,
    movies: DataFrame,
    shard_rows: int,
    k: int,
    metric: str = "l2",
    seen: DataFrame | None = None,
) -> DataFrame:
    num_shards = max(math.ceil(movies.count() / shard_rows), 1)
    movies = movies.withColumn("shard", hash_block_id("movie_id", num_shards))
    users = users.withColumn("shard", explode_block_ids(num_shards))
    if seen is not None:
        users = users.join(
            _group_seen_by_shard(seen, movies, num_shards), ["user_id", "shard"], "left"
        )

    if num_shards == 1:
        hits = _search_broadcast(
            users.repartition(num_blocks, "user_id"), movies, k, metric
        )
    else:
        hits = _search_shards(users, movies, k, metric, num_blocks, num_shards)
    return hits.withColumnRenamed("score", _SCORE_COLUMNS[metric])


def _group_seen_by_shard(
    seen: DataFrame, movies: DataFrame, num_shards: int
) -> DataFrame:
    """Collect seen movies per user and shard, so the shard size bounds even a heavy user's arrays."""
    seen_pairs = seen.select("user_id", "movie_id")
    movie_shards = movies.select("movie_id", "shard")
    if num_shards == 1:
        seen_with_shard = seen_pairs.join(broadcast(movie_shards), "movie_id")
    else:
        seen_with_shard = seen_pairs.distinct().join(movie_shards, "movie_id")
    return seen_with_shard.groupBy("user_id", "shard").agg(
        collect_set("movie_id").alias("seen")
    )


def _search_broadcast(
    users: DataFrame, movies: DataFrame, k: int, metric: str
) -> DataFrame:
    movies_bc = users.sparkSession.sparkContext.broadcast(movies.toArrow())
    return users.mapInArrow(
        lambda batches: search_movies(batches, movies_bc.value, k, metric), _HITS_SCHEMA
    )


def _search_shards(
    users: DataFrame,
    movies: DataFrame,
    k: int,
    metric: str,
    num_blocks: int,
    num_shards: int,
) -> DataFrame:
    def search_shard(user_block: pa.Table, movie_shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_movies(user_block.to_batches(), movie_shard, k, metric), HITS_SCHEMA
        )

    def group_by_block_and_shard(df: DataFrame, block_id: Column) -> GroupedData:
        partitioned = df.withColumn("block", block_id).repartition(
            num_blocks * num_shards, "block", "shard"
        )
        return partitioned.groupBy("block", "shard")

    shard_hits = (
        group_by_block_and_shard(users, hash_block_id("user_id", num_blocks))
        .cogroup(group_by_block_and_shard(movies, explode_block_ids(num_blocks)))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    score_order = asc("score") if metric == "l2" else desc("score")
    return top_rows_per_key(shard_hits, "user_id", [score_order, "movie_id"], k, "rank")
