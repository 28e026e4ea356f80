import numpy as np
import pytest

from matinee.model import cells, neighbours
from matinee.tables import MOVIE_EMBEDDINGS, RATINGS, USER_EMBEDDINGS
from tests.brute_force import rank_targets
from tests.rows import create_df, values

# Small integers keep the scores exact in floating point and produce many ties.
_rng = np.random.default_rng(2)
USERS = {2**40 + n: _rng.integers(-2, 3, 6).astype(float) for n in range(40)} | {
    0: np.zeros(6)
}
MOVIES = {int(n): _rng.integers(-2, 3, 6).astype(float) for n in _rng.permutation(900)}

BROADCAST_AND_SHARDED = pytest.mark.parametrize(
    "shard_rows", [neighbours.SHARD_ROWS, 250]
)


@pytest.fixture
def users(spark):
    return create_df(
        spark, USER_EMBEDDINGS, [(id, list(vector)) for id, vector in USERS.items()]
    )


@pytest.fixture
def movies(spark):
    return create_df(
        spark, MOVIE_EMBEDDINGS, [(id, list(vector)) for id, vector in MOVIES.items()]
    )


def expected_neighbours(is_candidate, metric="l2"):
    hits = []
    for user_id, vector in sorted(USERS.items()):
        ranked = [
            hit
            for hit in rank_targets(vector, MOVIES, metric)
            if is_candidate(user_id, hit[0])
        ]
        hits += [(user_id, rank, *hit) for rank, hit in enumerate(ranked[:20], 1)]
    return hits


@BROADCAST_AND_SHARDED
@pytest.mark.parametrize("metric", ["l2", "dot"])
def test_exact_search(users, movies, metric, shard_rows):
    hits = neighbours.find_nearest_movies(
        users, movies, metric=metric, shard_rows=shard_rows
    )
    assert values(hits) == expected_neighbours(lambda *_: True, metric)


@BROADCAST_AND_SHARDED
def test_excludes_seen_movies_before_top_k(spark, users, movies, shard_rows):
    seen = {
        (user, movie) for n, user in enumerate(USERS) for movie in range(-5, n * 24 - 3)
    }
    ratings = create_df(spark, RATINGS, [(0, *pair) for pair in 2 * list(seen)])
    hits = neighbours.find_nearest_movies(
        users, movies, seen=ratings, shard_rows=shard_rows
    )
    assert values(hits) == expected_neighbours(lambda *pair: pair not in seen)


@BROADCAST_AND_SHARDED
def test_indexed_search_is_exact_within_probed_cells(users, movies, shard_rows):
    centroids = np.array(list(MOVIES.values())[:100])

    def find_nearest_cells(vector, k):
        return [
            cell for cell, _ in rank_targets(vector, dict(enumerate(centroids)))[:k]
        ]

    probed_cells = {id: find_nearest_cells(vector, 2) for id, vector in USERS.items()}
    cell_by_movie = {
        id: find_nearest_cells(vector, 1)[0] for id, vector in MOVIES.items()
    }
    indexed_movies = cells.assign_cells(movies, centroids)
    hits = neighbours.find_nearest_in_cells(
        users, indexed_movies, centroids, probes=2, shard_rows=shard_rows
    )
    assert values(hits) == expected_neighbours(
        lambda user, movie: cell_by_movie[movie] in probed_cells[user]
    )


def test_distinguishes_close_vectors_with_large_norms(spark):
    user = create_df(spark, USER_EMBEDDINGS, [(1, [1e10, 0.0])])
    movies = create_df(
        spark, MOVIE_EMBEDDINGS, [(id, [1e10, 50.0 - id]) for id in range(50)]
    )
    assert values(neighbours.find_nearest_movies(user, movies, 2)) == [
        (1, 1, 49, 1.0),
        (1, 2, 48, 4.0),
    ]


def test_rejects_unknown_metric(users, movies):
    with pytest.raises(ValueError, match="l2, dot"):
        neighbours.find_nearest_movies(users, movies, metric="cosine")


@pytest.mark.parametrize(("distinct", "centres"), [(40, 40), (256, 128), (257, 128)])
def test_centroid_count_uses_same_rule_for_all_input_sizes(spark, distinct, centres):
    vectors = np.random.default_rng(distinct).normal(size=(distinct, 6)).tolist()
    assert (
        len(
            cells.fit_centroids(
                create_df(spark, MOVIE_EMBEDDINGS, enumerate(2 * vectors))
            )
        )
        == centres
    )
