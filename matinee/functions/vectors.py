"""Expressions on embedding columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, forall, lit, size, when, zip_with

VECTOR_DIM = 32


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def get_vector_error(vector: Column, dim: int = VECTOR_DIM) -> Column:
    """Return the vector's validation error, ``bad_width`` or ``not_finite``, or null if valid."""
    return when(~size(vector).eqNullSafe(dim), "bad_width").when(
        ~forall(vector, is_finite).eqNullSafe(True), "not_finite"
    )


def dot(left: str, right: str, dim: int = VECTOR_DIM) -> Column:
    """Compute the dot product of two vector columns in double precision.

    Spark interprets lambdas, so the sum is unrolled for the expected ``dim`` to enable codegen.
    """
    terms = (
        f"DOUBLE(get({left}, {i})) * DOUBLE(get({right}, {i}))" for i in range(dim)
    )
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return when(size(left) == dim, expr(" + ".join(terms))).otherwise(
        aggregate(products, lit(0.0), lambda acc, x: acc + x)
    )
