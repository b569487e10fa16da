"""Tests and sums on hours, which may be null, negative, NaN or infinite in any input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

HOURS_PER_DAY = 24.0
DECIMALS = 6


def is_finite(hours: Column) -> Column:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity."""
    return (hours > float("-inf")) & (hours < float("inf"))


def finite_or_null(hours: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(hours), hours)


def is_positive(hours: Column) -> Column:
    """Check whether the value is positive and finite."""
    return (hours > 0) & (hours < float("inf"))


def is_plausible_duration(hours: Column) -> Column:
    """Check whether a single flight's duration is positive and at most 24 hours."""
    return (hours > 0) & (hours <= HOURS_PER_DAY)


def zero_if_null(hours: Column) -> Column:
    return coalesce(hours, lit(0.0))


def add_hours(initial_hours: Column, flight_hours: Column) -> Column:
    """Add flight hours to an initial total. Null flight hours count as zero; a null total stays null."""
    return initial_hours + zero_if_null(flight_hours)


def round_hours(hours: Column) -> Column:
    """Round hours to remove floating-point noise caused by summation order."""
    return F.round(hours, DECIMALS)


def rounded_sum(hours: Column) -> Column:
    """Aggregate hours into a rounded sum, returning 0 for empty or all-null input."""
    return round_hours(zero_if_null(F.sum(hours)))
