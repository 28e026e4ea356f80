"""Movie co-occurrence counts: how many users in a block like each pair of movies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CO_OCCURRENCE_SCHEMA = "movie_id bigint, other_ids array<bigint>, fans array<bigint>"

_PAIRS_PER_BATCH = 2**19


def count_shared_fans(likes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, for each movie, the co-liked movies with higher ids and their shared user counts.

    ``likes`` must contain distinct ``(user_id, movie_id)`` pairs and every like of each of its users.
    Movies are processed one at a time, so memory scales with the block size, not the pair count.
    """
    if not (batches := list(likes)):
        return
    sort_keys = [("user_id", "ascending"), ("movie_id", "ascending")]
    block = pa.Table.from_batches(batches).sort_by(sort_keys)
    user_ids = block["user_id"].to_numpy()
    movie_ids = block["movie_id"].to_numpy()
    num_later_likes = (
        user_ids.searchsorted(user_ids, "right") - np.arange(len(user_ids)) - 1
    )
    movie_order = np.argsort(movie_ids, kind="stable")
    unique_ids, group_starts = np.unique(movie_ids[movie_order], return_index=True)

    rows, num_pairs = [], 0
    for movie_id, like_indices in zip(
        unique_ids, np.split(movie_order, group_starts[1:])
    ):
        counts = num_later_likes[like_indices]
        other_indices = np.repeat(
            like_indices + 1 + counts - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        rows.append(
            (movie_id, *np.unique(movie_ids[other_indices], return_counts=True))
        )
        num_pairs += len(rows[-1][1])
        if num_pairs >= _PAIRS_PER_BATCH or movie_id == unique_ids[-1]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["movie_id", "other_ids", "fans"]
            )
            rows, num_pairs = [], 0
