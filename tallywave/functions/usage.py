"""Expressions over the ``usage`` column, which can contain null, NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def has_finite_usage() -> Column:
    """Check whether ``usage`` is finite; nulls propagate. Spark orders NaN above infinity, so the range excludes it."""
    return (F.col("usage") > -INFINITY) & (F.col("usage") < INFINITY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite_usage() -> Column:
    """Return ``usage`` with non-finite values replaced by null, so that aggregations ignore them."""
    return F.when(has_finite_usage(), F.col("usage"))
