from datetime import UTC, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import lit, regexp_like, sequence

from matinee.functions import patterns, times
from matinee.functions.text import parse_as, trim_to_null
from matinee.functions.vectors import dot, get_vector_error
from tests.rows import values, vector


@pytest.fixture
def value_of(spark):
    return lambda column: values(spark.range(1).select(column.alias("value")), "value")[
        0
    ]


@pytest.mark.parametrize(
    ("text", "kind", "number"),
    [
        ("007", "int", 7),
        ("-2147483648", "int", -(2**31)),
        ("2147483648", "int", None),
        ("2147483648", "bigint", 2**31),
        (" 7", "int", None),
        ("7\n", "int", None),
        ("+7", "int", None),
        ("-4.50", "double", -4.5),
        ("1e3", "double", None),
        ("NaN", "double", None),
        (".5", "double", None),
    ],
)
def test_parse_as_accepts_only_plain_decimal_notation(value_of, text, kind, number):
    assert value_of(parse_as(lit(text), kind)) == number


def test_trim_to_null_strips_unicode_whitespace(value_of):
    assert value_of(trim_to_null(lit("\t\u00a0a \u2003b\u3000\n"))) == "a \u2003b"
    assert value_of(trim_to_null(lit("\u00a0 "))) is None


def test_timestamps_are_truncated_and_formatted_in_utc(value_of):
    ts = times.timestamp_literal(datetime(1969, 12, 31, 23, 59, 58, 120_000))
    assert value_of(times.truncate_timestamp(ts, times.HOUR)) == datetime(
        1969, 12, 31, 23, tzinfo=UTC
    )
    assert value_of(times.format_iso_timestamp(ts)) == "1969-12-31T23:59:58.120000"
    assert (
        value_of(times.format_iso_timestamp(times.truncate_timestamp(ts, times.SECOND)))
        == "1969-12-31T23:59:58"
    )
    assert value_of(times.format_hour_minute(ts)) == "23:59"
    assert value_of(times.format_date(ts)) == "1969-12-31"


@pytest.mark.parametrize(
    ("embedding", "fault"),
    [
        (vector(), None),
        (None, "bad_width"),
        ([nan], "bad_width"),
        (vector(nan), "not_finite"),
        (vector(1.0, -inf), "not_finite"),
        (vector(None), "not_finite"),
    ],
)
def test_vector_validation_errors(value_of, embedding, fault):
    assert value_of(get_vector_error(lit(embedding).cast("array<float>"))) == fault


@pytest.mark.parametrize("width", [3, 32, 40])
def test_dot_product_supports_any_dimension(spark, width):
    vectors_df = spark.range(1).select(sequence(lit(1), lit(width)).alias("v"))
    assert vectors_df.select(dot("v", "v")).first()[0] == sum(
        n * n for n in range(width + 1)
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(value_of):
    assert not value_of(
        regexp_like(lit("a" * 500), patterns.to_regex(lit("a%" * 40 + "b")))
    )
