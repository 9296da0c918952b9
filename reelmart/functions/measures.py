"""Aggregates and ratios shared by marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimal places of a mean that are unaffected by summation order.
STABLE_DECIMALS = 9


def stabilize_float(column: Column | str) -> Column:
    """Round off floating-point noise so that a mean can safely be compared with a threshold."""
    return F.round(column, STABLE_DECIMALS)


def round_stable(column: Column | str, decimals: int = 2) -> Column:
    """Round a mean half away from zero, resolving exact ties the same way regardless of partitioning."""
    return F.round(stabilize_float(column), decimals)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``; null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def percentage(numerator: str, denominator: str, decimals: int) -> Column:
    """Return one count as a rounded percentage of another; null if the denominator is 0."""
    return F.round(safe_ratio(F.col(numerator) * 100, denominator), decimals)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def concat_sorted_distinct(column: Column | str, separator: str) -> Column:
    """Concatenate a group's distinct non-null values in code point order; null if there are none.

    Values are deduplicated before the shuffle, so a group's memory use is bounded by the size of its output.
    """
    values = F.collect_set(column)
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))
