"""Arithmetic that behaves the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer arithmetic, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer arithmetic, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(value_col))))


def as_percent(fraction_col: str) -> Column:
    """Convert a fraction to the nearest integer percentage."""
    return F.round(F.col(fraction_col) * 100).cast("int")
