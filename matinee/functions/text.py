"""Strict parsing and normalization of strings from user input and files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, regexp_replace, when

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null and empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return null_if_empty(regexp_replace(text, _OUTER_SPACE, ""))


def is_integer(text: Column, max_digits: int | None = None) -> Column:
    """Return whether ``text`` consists only of an optional minus sign followed by ASCII digits."""
    return text.rlike(rf"\A-?[0-9]{{1,{max_digits or ''}}}\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the SQL ``data_type``, returning null if it is malformed or out of range.

    A plain cast is too lenient: it accepts padding, a plus sign, exponents and ``NaN``.
    """
    if data_type == "string":
        return text
    is_well_formed = (
        text.rlike(_PLAIN_DECIMAL) if data_type == "double" else is_integer(text)
    )
    return when(is_well_formed, text.try_cast(data_type))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none match."""
    return null_if_empty(
        concat_ws(",", *(when(cond, name) for name, cond in conditions.items()))
    )
