import random

import pytest

from matinee.operators import matching, search
from matinee.tables import MOVIES, WEB_REQUESTS
from tests.brute_force import matches_search
from tests.rows import create_df, values


def random_text(rng, alphabet, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


@pytest.fixture(scope="module")
def movies():
    rng = random.Random(5)
    return [
        (7 * n, random_text(rng, "aaabB_%\\É\n", 14), rng.choice([None, "ab", "bé"]))
        for n in range(150)
    ]


@pytest.fixture(scope="module")
def requests(movies):
    rng = random.Random(6)
    texts = [random_text(rng, "aAb_%\\é\n", 5) for _ in range(120)] + [
        m[1] for m in movies[:30]
    ]
    return [
        {
            "request_id": n,
            "search_text": text,
            "page": rng.randint(1, 4),
            "per_page": rng.choice([1, 4, 9, 40]),
        }
        for n, text in enumerate(2 * texts)
    ]


def matching_ids(text, movies):
    return [
        id
        for id, *fields in movies
        if any(matches_search(text, field) for field in fields)
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_paginates_across_chunks_and_slices(
    spark, monkeypatch, movies, requests, broadcast_bytes
):
    monkeypatch.setattr(matching, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(search, "_SLICE_ROWS", (50, 50))
    requests_df = create_df(spark, WEB_REQUESTS, requests)
    movies_df = create_df(spark, MOVIES, movies)
    pages_df = search.paged_matches(
        requests_df, movies_df, search.MOVIE_FIELDS, chunk_rows=5
    )

    expected = []
    for request_id, text, page, per_page in map(dict.values, requests):
        ids = matching_ids(text, movies)
        entries = list(enumerate(ids[(page - 1) * per_page :][:per_page], 1)) or [
            (0, None)
        ]
        expected += [
            (request_id, *entry, len(ids), -(-len(ids) // per_page))
            for entry in entries
        ]
    assert (
        values(pages_df, "request_id", "position", "id", "total", "pages") == expected
    )


def test_first_matches_limits_results_per_request(spark, movies, requests):
    requests_df = create_df(spark, WEB_REQUESTS, requests)
    movies_df = create_df(spark, MOVIES, movies)
    matches_df = search.first_matches(
        requests_df, movies_df, search.MOVIE_FIELDS, limit=3
    )
    assert values(matches_df, "request_id", "position", "id") == [
        (request["request_id"], *entry)
        for request in requests
        if request["search_text"]
        for entry in enumerate(matching_ids(request["search_text"], movies)[:3], 1)
    ]


@pytest.mark.parametrize("text", ["", "AB", "é_a", "\\%", "a\\"])
def test_filter_by_text_matches_brute_force(spark, movies, text):
    matches_df = search.filter_by_text(
        create_df(spark, MOVIES, movies), search.MOVIE_FIELDS, text
    )
    assert values(matches_df, "id") == matching_ids(text, movies)


@pytest.mark.parametrize(
    ("page", "per_page", "ids", "pages"),
    [
        (2, 20, range(20, 25), 2),
        (0, 0, range(20), 2),
        (3, 5, range(10, 15), 5),
        (9, 20, [], 2),
    ],
)
def test_paginate_returns_page_rows_and_totals(spark, page, per_page, ids, pages):
    result = search.paginate(spark.range(25), page, per_page)
    assert (values(result.rows, "id"), result.total, result.pages) == (
        list(ids),
        25,
        pages,
    )
