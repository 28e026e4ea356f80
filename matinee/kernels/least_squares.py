"""Batched ridge regression, with one small problem per user or movie in a block.

An *equation* is a row ``[x, y]`` representing ``dot(x, vector) = y``, with its weight applied. Keys
with the same number of equations are stacked and solved in one vectorised NumPy call.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    to_list_array,
    list_array_to_matrix,
    explode_list_array,
)

# Maximum number of equations, or normal matrix rows, per batch.
_EQUATION_BATCH_ROWS = 2**12
# Diagonal jitter that keeps singular matrices factorable; far below the stored vectors' precision.
_JITTER = 1e-12

# Batches of (ids, rating counts, array indexed by [id, equation, term]).
EquationBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Prior(NamedTuple):
    """L2 regularisation towards ``value``, with strength ``penalty + per_rating * num_ratings``."""

    value: float
    penalty: float
    per_rating: float


def list_per_user(ratings: pa.Table) -> pa.Table:
    """Collect ``movie_id``, ``rating`` and ``weight`` into lists, one row per block and user."""
    renames = {f"{name}_list": name for name in ("movie_id", "rating", "weight")}
    grouped = ratings.group_by(["block", "user_id"], use_threads=False)
    return grouped.aggregate(
        [(name, "list") for name in renames.values()]
    ).rename_columns(renames)


def fit_users(
    user_ratings: pa.Table, movie_factors: pa.Table, prior: Prior
) -> pa.Table:
    """Solve for the embedding of each user in ``user_ratings``, holding ``movie_factors`` fixed."""
    batches = _build_rating_equations(
        user_ratings, "user_id", movie_factors, "movie_id"
    )
    ids, vectors = _concat_parts(
        (ids, _solve_ridge(equations, counts, prior))
        for ids, counts, equations in batches
    )
    return pa.table({"user_id": ids, "embedding": to_list_array(vectors)})


def build_movie_equations(user_ratings: pa.Table, user_factors: pa.Table) -> pa.Table:
    """Build each movie's compressed least-squares equations, holding ``user_factors`` fixed."""
    return _compress_equations(
        _build_rating_equations(user_ratings, "movie_id", user_factors, "user_id")
    )


def merge_equations(partials: pa.Table, rank: int) -> pa.Table:
    """Merge the partial equations from multiple blocks by movie."""
    return _compress_equations(_unpack_equations(partials, rank))


def fit_movies(partials: pa.Table, rank: int, prior: Prior) -> pa.Table:
    """Solve for each movie's embedding and compute its ``explained`` sum of squared ratings."""

    def fit_batch(ids: np.ndarray, counts: np.ndarray, equations: np.ndarray) -> tuple:
        vectors = _solve_ridge(equations, counts, prior)
        targets = equations[:, :, -1:]
        residuals = equations[:, :, :-1] @ vectors[:, :, None] - targets
        return (
            ids,
            vectors,
            (np.square(targets) - np.square(residuals)).sum(axis=(1, 2)),
        )

    ids, vectors, explained = _concat_parts(
        fit_batch(*batch) for batch in _unpack_equations(partials, rank)
    )
    return pa.table(
        {"movie_id": ids, "embedding": to_list_array(vectors), "explained": explained}
    )


def _build_rating_equations(
    user_ratings: pa.Table, key: str, fixed_factors: pa.Table, fixed_key: str
) -> EquationBatches:
    """Yield one equation per rating, grouped by ``key``, with ``fixed_factors`` as coefficients."""
    user_indices, movie_ids = explode_list_array(user_ratings["movie_id"])
    keys = {
        "user_id": user_ratings["user_id"].to_numpy()[user_indices],
        "movie_id": movie_ids,
    }
    ratings, weights = (
        pc.list_flatten(user_ratings[name]).to_numpy() for name in ("rating", "weight")
    )
    factor_indices = pc.index_in(
        keys[fixed_key], fixed_factors[fixed_key].combine_chunks()
    ).to_numpy()
    padded = np.pad(
        list_array_to_matrix(fixed_factors["embedding"]), ((0, 0), (0, 1))
    ).astype(np.float32)
    sqrt_weights = np.sqrt(weights).astype(np.float32)
    for ids, indices in _group_indices_by_key(keys[key], padded.shape[1]):
        equations = padded.take(factor_indices[indices], axis=0)
        equations[:, :, -1] = ratings[indices]
        equations *= sqrt_weights[indices][:, :, None]
        yield ids, weights[indices].sum(axis=1), equations.astype(np.float64)


def _unpack_equations(partials: pa.Table, rank: int) -> EquationBatches:
    counts = pc.list_value_length(partials["equations"]).to_numpy() // (rank + 1)
    equations = pc.list_flatten(partials["equations"]).to_numpy().reshape(-1, rank + 1)
    ratings_per_equation = (partials["ratings"].to_numpy() / counts).repeat(counts)
    for ids, indices in _group_indices_by_key(
        partials["movie_id"].to_numpy().repeat(counts), rank + 1
    ):
        yield ids, ratings_per_equation[indices].sum(axis=1), equations[indices].astype(
            np.float64
        )


def _group_indices_by_key(
    keys: np.ndarray, num_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equally frequent keys, each key with a row of its indices in ``keys``."""
    order = np.argsort(keys)
    ids, starts, sizes = np.unique(keys[order], return_index=True, return_counts=True)
    for size in np.unique(sizes):
        same_size_groups = np.flatnonzero(sizes == size)
        batch_size = max(1, _EQUATION_BATCH_ROWS // max(size, num_terms))
        for batch in np.split(
            same_size_groups, range(batch_size, len(same_size_groups), batch_size)
        ):
            yield ids[batch], order[starts[batch, None] + np.arange(size)]


def _solve_ridge(equations: np.ndarray, counts: np.ndarray, prior: Prior) -> np.ndarray:
    """Return, per key, the vector minimising squared error plus ``penalty * |vector - prior|^2``."""
    design = equations[:, :, :-1]
    penalty = prior.penalty + prior.per_rating * counts[:, None, None]
    targets = equations[:, :, -1:] - prior.value * design.sum(axis=2, keepdims=True)
    _, num_equations, rank = design.shape
    # The dual and primal forms give the same offset from the prior; solve the smaller system.
    if num_equations < rank:
        offset = design.mT @ np.linalg.solve(
            design @ design.mT + penalty * np.eye(num_equations), targets
        )
    else:
        offset = np.linalg.solve(
            design.mT @ design + penalty * np.eye(rank), design.mT @ targets
        )
    return (prior.value + offset[:, :, 0]).astype(np.float32)


def _compress_equations(batches: EquationBatches) -> pa.Table:
    """Compress each movie's equations to at most ``rank + 1`` rows with the same squared error.

    The compressed rows are the Cholesky factor of the movie's normal matrix.
    """

    def compress_batch(
        ids: np.ndarray, counts: np.ndarray, equations: np.ndarray
    ) -> tuple:
        _, num_equations, num_terms = equations.shape
        if num_equations > num_terms:
            normal_matrix = equations.mT @ equations
            jitter = (
                _JITTER
                * (1 + np.linalg.trace(normal_matrix))[:, None, None]
                * np.eye(num_terms)
            )
            equations = np.linalg.cholesky(normal_matrix + jitter, upper=True)
        lengths = np.full(len(ids), equations[0].size)
        return ids, counts.astype(float), equations.astype(np.float32).ravel(), lengths

    ids, counts, values, lengths = _concat_parts(
        compress_batch(*batch) for batch in batches
    )
    return pa.table(
        {
            "movie_id": ids,
            "ratings": counts,
            "equations": to_list_array(values, lengths),
        }
    )


def _concat_parts(parts: Iterator[tuple]) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*parts))
