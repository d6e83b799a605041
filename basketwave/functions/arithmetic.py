"""Null-safe arithmetic: a null operand or division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``."""
    return F.try_divide(numerator, denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return F.try_divide(part, total) * 100


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in column_names]
