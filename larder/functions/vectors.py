"""Arithmetic on small vectors stored in array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)

from larder.functions.numbers import coalesce_zero


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two dense vectors of equal size."""
    return _sum(zip_with(left, right, lambda a, b: a * b))


def sparse_dot(
    indices: Column | str, values: Column | str, other: Column | str
) -> Column:
    """Return the dot product of a vector stored as parallel arrays and one stored as a map, or 0 if either is null."""
    return coalesce_zero(
        _sum(
            zip_with(
                indices,
                values,
                lambda i, x: x * coalesce_zero(try_element_at(other, i)),
            )
        )
    )


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply a vector by a scalar."""
    return transform(vector, lambda x: x * factor)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. A zero vector stays zero."""

    def divide_by_norm(norm: Column) -> Column:
        return transform(vector, lambda x: coalesce_zero(try_divide(x, norm)))

    # Wrap the norm in a single-element array so Spark evaluates it once instead of once per element.
    return transform(array(l2_norm(vector)), divide_by_norm)[0]
