"""Small edge-case tables. All names, addresses and malformed strings are synthetic test data."""

import random
from datetime import UTC, datetime
from math import inf, nan

from matinee import tables
from tests.rows import NOW, ago, make_edit_request, event, message, vector

LARGE_ID = 2**40
MAX_INT = 2**31 - 1

_rng = random.Random(7)

USERS = [
    (-3, "F", 25, 0, "00123", "neg@example.com", "negative", -3),
    (0, None, None, None, None, None, None, None),
    (1, "M", 35, 4, "10001", "shared@example.com", "ann", 1),
    (2, "F", 18, 20, "", "shared@example.com", "Ann", 1),
    (3, "M", 1, 7, "x", "Shared@example.com", " ann ", 0),
    (4, None, 56, 1, None, "", "", 999),
    (5, "F", 45, 2, "9", "жанна@example.com", "ЖАННА_100%", 5),
    (6, "F", 45, 2, "9", None, "twin", 6),
    (8, "M", 50, 3, "9", "back\\slash@example.com", "twin", 7),
    *(
        (n, "M", 25, 1, "1", f"user{n}@example.com", f"user{n}", n)
        for n in range(20, 53)
    ),
    (LARGE_ID, "F", 25, 1, "1", "big@example.com", "line\nbreak", LARGE_ID),
]

MOVIES = [
    (-1, "Below Zero", "Drama", None, None, None, None),
    (
        1,
        "x" * 30,
        "Action|Sci-Fi|War|Western",
        "http://p/w500/w500.jpg",
        "Plot",
        "1999",
        4.35,
    ),
    (2, "🎬" * 31, "|| |Film-Noir", "", "", "", nan),
    (3, None, None, " ", " ", " ", -0.25),
    (4, "", "", "http://p/W500.jpg", "o" * 12_000, "soon", inf),
    (
        5,
        "100% Été_d'or\\",
        "Comedy",
        "https://img.example/w500/default.jpg",
        None,
        None,
        0.05,
    ),
    (6, 'Two\nLines, "quoted"', "Comedy|Drama", None, None, None, 1e300),
    (7, "Ends in 100%", "drama", None, None, None, 2.449),
    *(
        (n, f"Same Title {n % 3}", "Drama|Comedy", None, None, None, 3.0)
        for n in range(10, 40)
    ),
    (LARGE_ID, "Big", "Documentary", None, None, None, 5.0),
]

RATINGS = [
    (-5, 1, 1, 5.0, 0),
    (1, None, 1, 3.0, None),
    (2, 1, None, 3.0, -1),
    (3, 1, 2, None, 253402300799),
    (4, 2, 2, nan, 253402300800),
    (6, 2, 3, inf, 253402300799999),
    (7, LARGE_ID, LARGE_ID, 2.0, 253402300800000),
    (8, 1, 1, 4.0, 1740000000999),
    (9, 1, 1, 4.0, 1740000000),
    (10, 777, 888, 1.0, 5),
    (11, 0, 0, 1.0, 5),
    *(
        (
            100 + 40 * user + movie,
            user,
            movie,
            float(1 + user % 3 * (movie % 3)),
            1_700_000_000,
        )
        for user in range(20, 40)
        for movie in range(10, 40)
        if _rng.random() < 0.8
    ),
]

_EVENT_TYPES = [
    "",
    " ",
    "Click",
    "watch ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#",
    "é",
    "🎬",
]

USER_EVENTS = [
    event(1, at=ago(hours=1)),
    event(2, at=ago(hours=1, microseconds=-1), processed=ago(hours=1)),
    event(3, at=ago(hours=24)),
    event(4, at=ago(hours=24, microseconds=1)),
    event(5, at=ago(days=30), processed=NOW),
    event(6, at=ago(days=30, microseconds=1), processed=NOW),
    event(7, at=ago(minutes=-10), processed=ago(milliseconds=120)),
    event(8, LARGE_ID, 404, "watch", ago(minutes=-20)),
    event(9, 0, 0, "watch", datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC), NOW),
    event(-10, 20, 10, "watch", ago(hours=3)),
    *(
        event(20 + n, 5, 2 + n % 2, event_type, ago(hours=n))
        for n, event_type in enumerate(_EVENT_TYPES)
    ),
    *(event(100 + n, 7, 404, "click", ago(minutes=n // 2), NOW) for n in range(130)),
    *(
        event(300 + n, 20 + n % 15, 10 + n % 15, "click", ago(minutes=50 * n))
        for n in range(30)
    ),
]


def _embeddings(ids) -> list[tuple]:
    return [
        (1, vector(1, 0)),
        (2, vector(1, 0)),
        (3, []),
        (4, vector(1)[:31]),
        (5, vector()),
        (6, vector(nan)),
        (7, vector(5, 0)),
        (8, vector(-inf)),
        (9, [None, *vector()[1:]]),
        (0, vector(0, 1)),
        (404, vector(1, 0.5)),
        (405, [*vector(), 0.0]),
        (LARGE_ID, vector(1e15, -1e15)),
        *((n, [_rng.gauss(0, 1) for _ in range(32)]) for n in ids),
    ]


_JSON_FIELDS = '"user_id": 1, "movie_id": 2, "event_type": "watch"'
JSON_TEXTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    f'[{{{_JSON_FIELDS}, "timestamp": 5}}]',
    f'{{{_JSON_FIELDS}, "timestamp": 5',
    f'{{{_JSON_FIELDS}, "timestamp": 5}} tail',
    f'{{{_JSON_FIELDS}, "timestamp": 5}},{{"user_id": 9}}',
    f'{{{_JSON_FIELDS}, "timestamp": 5}}]',
    f"{{{_JSON_FIELDS}}}",
    f' \n{{"timestamp" :\t5 , {_JSON_FIELDS}\r\n}} ',
    f'{{{_JSON_FIELDS}, "timestamp": 1740000000000}}',
    f'{{{_JSON_FIELDS}, "timestamp": 253402300799}}',
    f'{{{_JSON_FIELDS}, "timestamp": -1}}',
    f'{{{_JSON_FIELDS}, "timestamp": null}}',
    f'{{{_JSON_FIELDS}, "timestamp": 05}}',
    f'{{{_JSON_FIELDS}, "timestamp": {{"a": [1, "}},"]}}, "x": 1.10, "n": {"9" * 45}}}',
    f'{{{_JSON_FIELDS}, "🎬": {{"timestamp": 1}}, "time\\u0073tamp": 5, "q": "\\",\\\\"}}',
    f'{{"outer": {{{_JSON_FIELDS}}}, "timestamp": 5}}',
    '{"USER_ID": 1, "movie_id": 2, "event_type": "click", "timestamp": 5}',
    '{"user_id": null, "movie_id": null, "event_type": null}',
    '{"user_id": "1", "movie_id": 2.0, "event_type": "click", "timestamp": 1e3}',
    '{"user_id": [1], "movie_id": {"a": 2}, "event_type": 5, "timestamp": true}',
    '{"user_id": "", "movie_id": 2, "event_type": ["click"], "timestamp": 5}',
    f'{{"user_id": {2**63 - 1}, "movie_id": {2**63}, "event_type": "click", "timestamp": 5}}',
    '{"user_id":-4,"movie_id":0,"event_type":"","timestamp":0}',
    '{"user_id": 1, "movie_id": 2, "event_type": "cl\\u0069ck", "timestamp": 5}',
    f'{{"user_id": 1, "movie_id": 2, "event_type": "{"🎬" * 50}", "timestamp": 5}}',
    f'{{"user_id": 1, "movie_id": 2, "event_type": "{"y" * 51}", "timestamp": 5}}',
    "{'user_id': 1, 'movie_id': 2}",
]

EVENT_MESSAGES = [
    *(
        (
            LARGE_ID + n,
            n % 3,
            ago(seconds=n // 4),
            None if text is None else text.encode(),
        )
        for n, text in enumerate(JSON_TEXTS)
    ),
    (0, 0, NOW, b'{"user_id": 1, "movie_id": 2, "event_type": "\xff", "timestamp": 5}'),
    *(message(1, 20, 10, partition=partition) for partition in range(3)),
]

_BODIES = [
    *JSON_TEXTS,
    '{"user_id": {"a": 1, "a": 2}, "movie_id": 1}',
    '{"user_id": 1, "movie_id": 2, "timestamp": {"a": 1, "a": 2}}',
]
GATEWAY_REQUESTS = 2 * [
    (n, ago(milliseconds=300 * n), text) for n, text in enumerate(_BODIES)
]

SEARCH_TEXTS = [
    *(
        None,
        "",
        " ",
        "%",
        "%%_",
        "_" * 31,
        "\\",
        "\\\\",
        "100\\",
        "100\\%",
        "\\_",
        "\\a",
        "a\nd",
    ),
    *(
        "ANN",
        "жан",
        "ÉTÉ",
        "ete",
        "🎬_🎬",
        "o_l",
        "e_b",
        "s%t%1",
        "user2%com",
        "noir",
        "a|c",
        ".",
    ),
    *("drama", "same title 1", "example.com", "x" * 30, "x" * 500, "[", "(?i)"),
]
_PAGES = [
    (None, None),
    (0, 0),
    (2, 7),
    (-1, 1),
    (99, 20),
    (MAX_INT, MAX_INT),
    (1, MAX_INT),
]
_ACCOUNTS = [None, -3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 20, LARGE_ID]
_EMAILS = [
    None,
    "",
    "shared@example.com",
    "SHARED@example.com",
    "%",
    "жанна@example.com",
]
_REQUEST_PARAMS = [
    *(
        (account, route, movie)
        for route in ("click", "watch", "Click", "detail")
        for account in _ACCOUNTS
        for movie in (None, 0, 2, 404)
    ),
    *((account, "recommend") for account in 2 * _ACCOUNTS),
    *((None, "login", None, email) for email in _EMAILS),
    *(
        (None, route, None, text, *page)
        for route in ("title_search", "genre_browse", "movie_search", "account_search")
        for text in SEARCH_TEXTS
        for page in _PAGES
    ),
]
_DISTINCT_REQUESTS = [
    (n, ago(milliseconds=700 * n), *params) for n, params in enumerate(_REQUEST_PARAMS)
]
WEB_REQUESTS = _DISTINCT_REQUESTS + _DISTINCT_REQUESTS[::3]

_NUMBERS = [
    *(None, "", "0", "-0", "007", "121", "4.5"),
    *(" 7\u00a0", "7\n", "+7", "5.", "1e1", "NaN", "\u0663"),
]

EDIT_REQUESTS = [
    make_edit_request(-1, "movie_create"),
    make_edit_request(
        2,
        "movie_create",
        1,
        title="\t Spaced \u3000",
        genres="Drama",
        id="1",
        extra="x",
    ),
    make_edit_request(
        3, "movie_create", title="🎬" * 255, genres=" ", release_date="d" * 20
    ),
    make_edit_request(4, "movie_create", title="t" * 256, genres="Drama"),
    make_edit_request(9, "movie_update", 1, title="Newest", overview=None),
    make_edit_request(5, "movie_update", 1, title="Older", genres="Kept", id="77"),
    make_edit_request(10, "movie_update", 1, title="Refused whole", rating_avg="high"),
    make_edit_request(11, "movie_update", 1),
    make_edit_request(12, "movie_update", None, title="No target"),
    make_edit_request(13, "movie_update", LARGE_ID + 1, title="Created by this batch"),
    make_edit_request(15, "movie_delete", 2),
    make_edit_request(14, "movie_delete", 2),
    make_edit_request(16, "movie_update", 2, title="After its deletion"),
    make_edit_request(17, "movie_delete", None),
    make_edit_request(18, "movie_delete", 404),
    make_edit_request(19, "movie_delete", 6, title="t" * 256),
    make_edit_request(20, "account_create"),
    make_edit_request(21, "account_create", username="ann", email="fresh@example.com"),
    make_edit_request(22, "account_update", 1, username="renamed", age=None),
    make_edit_request(
        23,
        "account_create",
        username="ann",
        email="fresh@example.com",
        dataset_user_id="0",
    ),
    make_edit_request(
        24, "account_create", username="a", email="b@example.com", gender="m"
    ),
    make_edit_request(25, "account_create", username="c", email="b@example.com"),
    make_edit_request(
        26, "account_create", username="c", email="d@example.com", occupation="0"
    ),
    make_edit_request(27, "account_create", username="u" * 151, email="e@example.com"),
    make_edit_request(
        28, "account_create", username="e", email="e@example.com", age=str(MAX_INT + 1)
    ),
    make_edit_request(29, "account_update", 6, username="twin", zip="refused"),
    make_edit_request(30, "account_update", 2, username="Ann", email="neg@example.com"),
    make_edit_request(31, "account_update", 3, username="renamed"),
    make_edit_request(
        32, "account_update", 4, username=None, dataset_user_id=str(LARGE_ID)
    ),
    make_edit_request(33, "account_update", 9, username="nobody"),
    make_edit_request(34, "account_delete", 8),
    make_edit_request(35, "account_delete", 8),
    make_edit_request(36, "account_delete", None),
    make_edit_request(37, "account_update", 6, username="twin", zip="granted"),
    make_edit_request(38, "account_update", 8, username="after its deletion"),
    make_edit_request(40, "signup"),
    make_edit_request(41, "signup", username="ann", email="new@example.com"),
    make_edit_request(
        42, "signup", username="new", email="new@example.com", age="ignored"
    ),
    make_edit_request(43, "signup", username="newer", email="new@example.com"),
    make_edit_request(44, "signup", username="newest", email="shared@example.com"),
    make_edit_request(45, "Movie_Delete", 1),
    *(
        make_edit_request(
            100 + n, "movie_create", title="T", genres="G", rating_avg=number
        )
        for n, number in enumerate(_NUMBERS)
    ),
    *(
        make_edit_request(
            200 + n,
            "account_create",
            username=f"n{n}",
            email=f"n{n}@example.com",
            age=number,
        )
        for n, number in enumerate(_NUMBERS)
    ),
]

INPUT_FILES = {
    "users.dat": [
        b"1::F::25::0::01234",
        b"2::::::::",
        b"",
        b"3::M::18::1::x",
        b"003::F::18::1::x",
        b"4::M::18::1",
        b"5::M::1234567890::1::x",
        b"::M::18::1::x",
        b"6::" + b"g" * 11 + b"::18::1::x",
        b"6::\xe9::-1::1:::",
        b"-7::M:: 18::1::x",
        b" ",
    ],
    "ratings.dat": [
        b"1::1::5::970000000",
        b"1::1::5::970000000",
        b"1::2::3.5::970000000",
        b"::::::",
        b"1::2::3",
        b"1::2::3::4::5",
        b"2::404::-9::" + b"9" * 18,
        b"2::2::1::" + b"9" * 19,
        b"2::2::1::5",
    ],
    "movies.dat": [
        b"1::Caf\xe9: Part II, The (1999)::Drama|War",
        b'2::"Unmatched (2001)::',
        b"3::Colon:::Comedy",
        b"4::Twice::A",
        b"4::Twice::A",
        b"5::" + b"t" * 256 + b"::A",
        b"x::No id::A",
        b"6::Next\x85line::A",
        b"7::Too::many::fields",
    ],
    "posters.csv": [
        b"title,poster_url,movie_id",
        '"Café, ""The""",http://p/b.jpg,1'.encode(),
        b'Again,"http://p/a,""1"".jpg",1',
        b"Empty,,2",
        b"Long,http://" + b"u" * 500 + b",3",
        b"Padded,http://p/3.jpg, 3",
        b"Blank, ,6",
        b"Short",
        b"",
        b"Unknown,http://p/9.jpg,9",
    ],
}


def _make_line_rows(*file_names: str) -> list[tuple]:
    lines = [
        (file_name, line) for file_name in file_names for line in INPUT_FILES[file_name]
    ]
    return [(10 * index, *line) for index, line in enumerate(lines)][::-1]


EDGE_CASE_TABLES = [
    (tables.USERS, USERS),
    (tables.MOVIES, MOVIES),
    (tables.RATINGS, RATINGS),
    (tables.USER_EVENTS, USER_EVENTS),
    (tables.USER_EMBEDDINGS, _embeddings(range(20, 30))),
    (tables.MOVIE_EMBEDDINGS, _embeddings(range(10, 45))),
    (tables.EVENT_MESSAGES, EVENT_MESSAGES),
    (tables.GATEWAY_REQUESTS, GATEWAY_REQUESTS),
    (tables.WEB_REQUESTS, WEB_REQUESTS),
    (tables.EDIT_REQUESTS, EDIT_REQUESTS),
    (tables.AUDIENCE_LINES, _make_line_rows("users.dat", "ratings.dat")),
    (tables.CATALOGUE_LINES, _make_line_rows("movies.dat", "posters.csv")),
]
