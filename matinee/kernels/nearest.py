"""Exact top-k search for a batch of query vectors against a block of target vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    to_list_array,
    list_array_to_matrix,
    explode_list_array,
)

HITS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "rank": pa.int32(),
        "movie_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Number of query-target scores per tile, sized to roughly fit one core's cache.
_TILE_SCORES = 2**19
# Well above the relative rounding error of a double-precision matrix product.
_SCORE_TOLERANCE = 1e-12


class FlatVectorIndex:
    """Vector index that ranks by ascending distance (``l2``) or descending dot product (``dot``).

    A matrix product selects every possible top-k candidate. Only those are then rescored one
    dimension at a time, so results and ties do not depend on partitioning or batching.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, metric: str = "l2", cells=None
    ):
        cells = np.zeros(len(ids), dtype=int) if cells is None else cells
        order = np.argsort(cells, kind="stable")
        cell_ids, starts = np.unique(cells[order], return_index=True)
        self._cells = list(zip(cell_ids, starts, [*starts[1:], len(ids)]))
        self._ids = ids[order]
        self._id_order = np.argsort(self._ids)
        self._terms = np.ascontiguousarray(vectors[order].T)
        self._by_distance = metric == "l2"
        squared_norms = np.square(self._terms).sum(axis=0)
        self._greatest_norm = squared_norms.max()
        # [query, 1] @ weights gives costs that rank targets as the metric does; lower is better.
        self._weights = np.vstack([-2 * self._terms, squared_norms * self._by_distance])
        # Cells are scored sequentially, so more cells allow more queries per tile.
        self.tile_rows = max(1, _TILE_SCORES * min(len(cell_ids), 16) // len(ids))

    def best(self, queries: np.ndarray, k: int, probes=None, exclusions=None) -> tuple:
        """Return each query's top ``k`` targets as arrays of query row, rank, id and score.

        ``probes`` has one row of cells to search per query. ``exclusions`` pairs query rows with
        target ids to exclude from their results.
        """
        rows, columns = self._shortlist(queries, k, probes, exclusions)
        scores = np.zeros(len(rows))
        for query_terms, target_terms in zip(queries.T, self._terms):
            left = query_terms[rows]
            right = target_terms[columns]
            scores += np.square(left - right) if self._by_distance else left * right
        ids = self._ids[columns]
        order = np.lexsort((ids, scores if self._by_distance else -scores, rows))
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks <= k]
        return (
            rows[top_k],
            ranks[ranks <= k].astype(np.int32),
            ids[top_k],
            scores[top_k],
        )

    def _shortlist(self, queries: np.ndarray, k: int, probes, exclusions) -> tuple:
        augmented = np.hstack([queries, np.ones((len(queries), 1))])
        probes = np.zeros((len(queries), 1)) if probes is None else probes
        is_excluded = (
            None if exclusions is None else self._mask(len(queries), *exclusions)
        )
        lowest_costs = np.full((len(queries), k), np.finfo(float).max / 2)
        scored_cells = []
        for cell, start, stop in self._cells:
            rows = np.flatnonzero(probes == cell) // probes.shape[1]
            costs = augmented[rows] @ self._weights[:, start:stop]
            if is_excluded is not None:
                costs[is_excluded[rows, start:stop]] = np.inf
            candidate_costs = np.hstack(
                [lowest_costs[rows], _min_cost_per_group(costs, 8 * k)]
            )
            candidate_costs.partition(k - 1, axis=1)
            lowest_costs[rows] = candidate_costs[:, :k]
            scored_cells.append((rows, start, costs))

        tolerance = _SCORE_TOLERANCE * (
            np.square(queries).sum(axis=1) + self._greatest_norm
        )
        thresholds = lowest_costs.max(axis=1) + tolerance
        candidates = []
        for rows, start, costs in scored_cells:
            row, column = np.divmod(
                np.flatnonzero(costs <= thresholds[rows, None]), costs.shape[1]
            )
            candidates.append((rows[row], start + column))
        return tuple(map(np.concatenate, zip(*candidates)))

    def _mask(self, num_queries: int, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._ids, ids, sorter=self._id_order)
        columns = self._id_order[np.minimum(positions, len(self._ids) - 1)]
        is_present = self._ids[columns] == ids
        mask = np.zeros((num_queries, len(self._ids)), dtype=bool)
        mask[rows[is_present], columns[is_present]] = True
        return mask


def search_movies(
    users: Iterable[pa.RecordBatch], movies: pa.Table, k: int, metric: str
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``k`` movies, probing ``cells`` and excluding ``seen`` ids if given."""
    if not movies.num_rows:
        return
    cells = movies["cell"].to_numpy() if "cell" in movies.column_names else None
    index = FlatVectorIndex(
        movies["movie_id"].to_numpy(),
        list_array_to_matrix(movies["embedding"]),
        metric,
        cells,
    )
    for tile in _split_batches(users, index.tile_rows):
        probes = None if cells is None else list_array_to_matrix(tile["cells"])
        seen = explode_list_array(tile["seen"]) if "seen" in tile.column_names else None
        rows, *hits = index.best(
            list_array_to_matrix(tile["embedding"]), k, probes, seen
        )
        yield pa.record_batch([tile["user_id"].take(rows), *hits], schema=HITS_SCHEMA)


def search_centroids(
    vectors: Iterable[pa.RecordBatch], centroids: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Append each vector's ``k`` nearest ``cells`` and its squared distance to the nearest one."""
    index = FlatVectorIndex(np.arange(len(centroids), dtype=np.int32), centroids)
    for tile in _split_batches(vectors, index.tile_rows):
        _, ranks, cells, distances = index.best(
            list_array_to_matrix(tile["embedding"]), k
        )
        tile = tile.append_column(
            "cells", to_list_array(cells.reshape(tile.num_rows, -1))
        )
        yield tile.append_column("squared_distance", pa.array(distances[ranks == 1]))


def _min_cost_per_group(costs: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the minimum cost in each group of columns, per row.

    The k-th smallest minimum is a tight upper bound on the row's k-th smallest, and much cheaper.
    """
    group_size = costs.shape[1] // num_groups
    if group_size < 2:
        return costs
    return (
        costs[:, : group_size * num_groups]
        .reshape(len(costs), group_size, num_groups)
        .min(axis=1)
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
