"""Numeric helpers that treat NaN as missing and never raise on division by zero."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    format_number,
    format_string,
    lit,
    nanvl,
    try_divide,
    when,
)

# Doubles of this magnitude and above have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Use before comparing or aggregating, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def zero_filled(value: Column | str) -> Column:
    """Return the value as a double, replacing null and NaN with 0."""
    zero = lit(0.0)
    return nanvl(coalesce(value, zero), zero)


def truncate(value: Column | str) -> Column:
    """Truncate a double toward zero, so -7.9 becomes -7 and -0.4 becomes 0. Missing values are preserved."""
    number = as_column(value)
    return when(
        F.abs(number) < _MIN_INTEGRAL_DOUBLE, number.try_cast("bigint").cast("double")
    ).otherwise(number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def format_percent(percent: Column | str, decimals: int) -> Column:
    """Format a percentage as a string, like ``7.50%``, using half-even rounding."""
    rounded = bround(percent, decimals)
    return when(rounded.isNotNull(), format_string(f"%.{decimals}f%%", rounded))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, like ``12,345``."""
    return format_number(count, 0)
