"""Aggregates that handle constant columns safely, and the sort order used by all rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Values that agree to fourteen digits differ only by floating-point error.
_EQUALITY_TOLERANCE = 1e-14
RANKING_DECIMALS = 9


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group's non-null values differ.

    Uses the range because floating-point variance is rarely exactly 0, even for constant values.
    """
    return F.max(column) - F.min(column) > F.abs(F.max(column)) * _EQUALITY_TOLERANCE


def sample_stddev(column: Column | str) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return when(is_non_constant(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if ``corr`` would raise."""
    scale = stddev_pop(left) * stddev_pop(right)
    return when(
        is_non_constant(left) & is_non_constant(right),
        try_divide(covar_pop(left, right), scale),
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))


def descending_sort_keys(score: Column) -> list[Column]:
    """Return feature sort keys: score descending, ignoring floating-point noise, then name."""
    return [F.round(score, RANKING_DECIMALS).desc_nulls_last(), col("feature").asc()]
