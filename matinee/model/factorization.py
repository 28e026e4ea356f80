"""Matrix factorisation by alternating least squares (ALS).

A rating is approximated by the dot product of a user vector and a movie vector.

Ratings are aggregated per user and movie, then partitioned once into blocks of users. In each pass,
a block solves for its user vectors given the current movie vectors, and compresses its ratings of
each movie into a few equations, which are shuffled by movie and solved. The ratings are never
shuffled again, and a movie rated by every user costs no more to shuffle than one with a few dozen
ratings per block.

MLlib's ALS is not used because it gathers all ratings of a movie in one task, cannot weight merged
duplicates, supports only 32-bit ids and cannot report metrics between passes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    var_pop,
    xxhash64,
)

from matinee.execution import cached, materialize
from matinee.functions.vectors import VECTOR_DIM
from matinee.kernels.least_squares import (
    Prior,
    fit_movies,
    fit_users,
    list_per_user,
    merge_equations,
    build_movie_equations,
)
from matinee.operators.blocks import compute_block_count, hash_block_id
from matinee.operators.joins import join_summary
from matinee.operators.ratings import filter_trainable
from matinee.tables import MOVIE_EMBEDDINGS, USER_EMBEDDINGS

# Ratings per block: enough to amortise task overhead, few enough to fit in a Python worker.
BLOCK_RATINGS = (25_000, 1_000_000)
# Each task processes several blocks sequentially, which avoids many small shuffle fetches.
TASK_BLOCKS = (1, 16)
# Maximum number of blocks whose equations for one movie are merged in a single group.
FAN_IN = 256
# A user or movie with this many ratings is regularised twice as strongly as one with none.
DOUBLING_RATINGS = 40

_RATINGS_SCHEMA = "block int, user_id bigint, movie_id array<bigint>, rating array<float>, weight array<bigint>"
_EQUATIONS_SCHEMA = "movie_id bigint, ratings double, equations array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """ALS hyperparameters.

    ``penalty`` regularises every vector towards a shared prior that predicts the mean rating. This
    replaces bias terms: a user or movie with few ratings shrinks towards the average, not zero.
    The penalty grows with the user's or movie's own rating count (Zhou et al., ALS-WR), as it would
    otherwise be negligible for popular movies. It does not depend on the size of the tables.
    """

    width: int = VECTOR_DIM
    passes: int = 5
    penalty: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.width, self.passes) < 1 or self.penalty <= 0:
            raise ValueError("width, passes and penalty must be positive")


@dataclass(frozen=True)
class FactorizationModel:
    """Fitted vectors, with training set statistics and ``mse`` per ``epoch`` in ``losses``."""

    users: DataFrame
    movies: DataFrame
    losses: DataFrame


@dataclass(frozen=True)
class TrainingSet:
    """Ratings partitioned into blocks for training. Can be reused across fits."""

    rated: DataFrame  # block, user_id, and arrays of movie_id, mean rating and weight (row count)
    routes: DataFrame  # block and movie_id: which block needs which movie vector
    blocks: int
    rows: int
    users: int
    movies: int
    mean: float
    variance: float


@contextmanager
def training_set(
    ratings: DataFrame, block_ratings: tuple[int, int] = BLOCK_RATINGS
) -> Iterator[TrainingSet]:
    """Partition the trainable ``ratings`` into blocks and cache them until the context exits."""
    trainable = filter_trainable(ratings)
    stats = trainable.agg(F.count("*"), avg("rating"), var_pop("rating")).first()
    num_rows, mean, variance = (stat or 0 for stat in stats)

    num_blocks = compute_block_count(ratings.sparkSession, num_rows, block_ratings)
    pairs = (
        trainable.groupBy("user_id", "movie_id")
        .agg(avg("rating").cast("float").alias("rating"), F.count("*").alias("weight"))
        .withColumn("block", hash_block_id("user_id", num_blocks))
    )
    # Every pass sends the ratings to Python, and arrays transfer much faster than individual rows.
    per_user = (
        _repartition_by_block(pairs, num_blocks)
        .groupBy("block")
        .applyInArrow(list_per_user, _RATINGS_SCHEMA)
    )
    with cached(_repartition_by_block(per_user, num_blocks)) as user_ratings:
        routes = materialize(
            user_ratings.selectExpr("block", "explode(movie_id) AS movie_id").distinct()
        )
        num_users = user_ratings.count()
        num_movies = routes.select("movie_id").distinct().count()
        yield TrainingSet(
            user_ratings,
            routes,
            num_blocks,
            num_rows,
            num_users,
            num_movies,
            mean,
            variance,
        )


def fit(
    data: TrainingSet, config: TrainingConfig = TrainingConfig(), fan_in: int = FAN_IN
) -> FactorizationModel:
    """Fit user and movie vectors. Each pass is materialized, so a failure reruns at most one."""
    dim, penalty = config.width, config.penalty
    movie_prior = Prior(
        math.sqrt(abs(data.mean) / dim), penalty, penalty / DOUBLING_RATINGS
    )
    user_prior = movie_prior._replace(value=math.copysign(movie_prior.value, data.mean))

    def solve_users(user_ratings: pa.Table, movies: pa.Table) -> pa.Table:
        return fit_users(user_ratings, movies, user_prior)

    def build_equations(user_ratings: pa.Table, movies: pa.Table) -> pa.Table:
        return build_movie_equations(user_ratings, solve_users(user_ratings, movies))

    def solve_movies(equations: pa.Table) -> pa.Table:
        return fit_movies(equations, dim, movie_prior)

    history = [_init_movie_vectors(data.routes, movie_prior.value, config)]
    for _ in range(config.passes):
        equations = _apply_per_block(
            data, history[-1], build_equations, _EQUATIONS_SCHEMA
        )
        grouped = _group_equations_by_movie(equations, data, dim, fan_in)
        movie_vectors = grouped.applyInArrow(
            solve_movies, f"{MOVIE_EMBEDDINGS.ddl}, explained double"
        )
        history.append(materialize(movie_vectors))

    # User vectors are local to each block during a pass, so the final ones must be recomputed.
    users = materialize(
        _apply_per_block(data, history[-2], solve_users, USER_EMBEDDINGS.ddl)
    )
    return FactorizationModel(
        users, history[-1].drop("explained"), _compute_losses(data, history[1:])
    )


def train(
    ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationModel:
    """Fit a model to all trainable ``ratings``."""
    with training_set(ratings) as data:
        return fit(data, config)


def _init_movie_vectors(
    routes: DataFrame, prior: float, config: TrainingConfig
) -> DataFrame:
    """Initialise movie vectors to the prior plus small noise derived from the seed and movie id."""

    def init_component(index: Column) -> Column:
        noise = xxhash64(lit(config.seed), "movie_id", index) / 2.0**64
        return (prior + noise / math.sqrt(config.width)).cast("float")

    vector = transform(sequence(lit(1), lit(config.width)), init_component)
    return routes.select("movie_id").distinct().withColumn("embedding", vector)


def _apply_per_block(
    data: TrainingSet, movies: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each block's ratings, cogrouped with the movie vectors they reference."""
    block_vectors = join_summary(
        data.routes, movies.select("movie_id", "embedding"), "movie_id"
    )
    grouped_vectors = _repartition_by_block(block_vectors, data.blocks).groupBy("block")
    return (
        data.rated.groupBy("block").cogroup(grouped_vectors).applyInArrow(func, schema)
    )


def _group_equations_by_movie(
    partial_equations: DataFrame, data: TrainingSet, dim: int, fan_in: int
) -> GroupedData:
    """Group the per-block equations into buckets of movies, using tree aggregation if needed.

    Each level has fewer branches and more buckets, so a group holds about one block's equations.
    """

    def merge(equations: pa.Table) -> pa.Table:
        return merge_equations(equations, dim)

    def group_by_bucket(equations: DataFrame, num_branches: int) -> GroupedData:
        num_buckets = min(math.ceil(data.blocks / num_branches), max(data.movies, 1))
        branch = pmod(xxhash64(spark_partition_id()), lit(num_branches)).cast("int")
        bucketed = equations.withColumn(
            "block", branch * num_buckets + hash_block_id("movie_id", num_buckets)
        )
        return _repartition_by_block(bucketed, num_branches * num_buckets).groupBy(
            "block"
        )

    num_branches = data.blocks
    while num_branches > fan_in:
        num_branches = math.ceil(num_branches / fan_in)
        partial_equations = group_by_bucket(
            partial_equations, num_branches
        ).applyInArrow(merge, _EQUATIONS_SCHEMA)
    return group_by_bucket(partial_equations, 1)


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Assign blocks to partitions round-robin. Hashing so few keys would leave tasks idle."""
    return df.repartitionById(
        compute_block_count(df.sparkSession, num_blocks, TASK_BLOCKS), "block"
    )


def _compute_losses(data: TrainingSet, history: list[DataFrame]) -> DataFrame:
    """Compute the MSE per epoch from the residual sum of squares, including duplicate ratings."""
    all_epochs = reduce(
        DataFrame.union,
        (
            movies.withColumn("epoch", lit(epoch))
            for epoch, movies in enumerate(history, 1)
        ),
    )
    counts = {"training_rows": data.rows, "users": data.users, "movies": data.movies}
    mse = data.variance + data.mean**2 - F.sum("explained") / max(data.rows, 1)
    return all_epochs.groupBy("epoch").agg(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        lit(float(data.variance)).alias("rating_variance"),
        greatest(mse, lit(0.0)).alias("mse"),
    )
