"""Parse and validate the ``form`` column, a map from column names to raw user input.

A missing key differs from a null value: in an update, a missing key keeps the stored value and a
null clears it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    map_contains_key,
    nullif,
    when,
)

from matinee.functions.text import concat_matching_names, parse_as, trim_to_null
from matinee.tables import MOVIES, USERS, Table

# Values accepted by the admin pages.
RATING_RANGE = (0, 5)
AGE_RANGE = (1, 120)
GENDERS = ("M", "F")


def raw_value(field: str) -> Column:
    """Return the untrimmed form value for ``field``."""
    return col("form")[field]


def has_field(field: str) -> Column:
    """Check whether the form contains the key ``field``, even if its value is null."""
    return coalesce(map_contains_key("form", field), lit(False))


def typed_values(table: Table) -> dict[str, Column]:
    """Parse the form values into the column types of ``table``."""
    return {
        name: parse_as(raw_value(name), table.types[name]) for name in table.attributes
    }


def invalid_fields(table: Table) -> Column:
    """List fields that are too long for ``table`` or fail numeric parsing; null if all pass."""
    violations = {
        name: raw_value(name).isNotNull() & value.isNull()
        for name, value in typed_values(table).items()
        if table.types[name] != "string"
    }
    violations |= {
        name: length(raw_value(name)) > limit
        for name, limit in table.max_lengths.items()
    }
    return concat_matching_names(violations)


def clean_movie_forms(requests: DataFrame) -> DataFrame:
    """Trim and validate new-movie forms. A missing or non-numeric rating defaults to 0."""
    status = (
        when(col("title").isNull() | col("genres").isNull(), "missing_required")
        .when(~col("rating_avg").between(*RATING_RANGE), "rating_range")
        .otherwise("ok")
    )
    cleaned = _trim_and_parse(requests, MOVIES).fillna({"rating_avg": 0.0})
    return cleaned.select("seq", status.alias("status"), *MOVIES.attributes)


def clean_account_forms(requests: DataFrame) -> DataFrame:
    """Trim and validate new-account forms. Optional integers that fail to parse become null."""
    status = (
        when(col("username").isNull() | col("email").isNull(), "missing_required")
        .when(~col("age").between(*AGE_RANGE), "age_range")
        .when(~col("gender").isin(*GENDERS), "bad_gender")
        .otherwise("ok")
    )
    return _trim_and_parse(requests, USERS).select(
        "seq",
        status.alias("status"),
        "username",
        "email",
        "gender",
        "age",
        "occupation",
        "zip",
        nullif("dataset_user_id", lit(0)).alias("dataset_user_id"),
    )


def _trim_and_parse(requests: DataFrame, table: Table) -> DataFrame:
    fields = table.attributes
    trimmed = requests.select(
        "seq", *(trim_to_null(raw_value(name)).alias(name) for name in fields)
    )
    return trimmed.withColumns(
        {name: parse_as(col(name), table.types[name]) for name in fields}
    )
