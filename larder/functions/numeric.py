"""Numeric expressions that handle missing values, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    isnan,
    lit,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for infinities and NaN (ordered above infinity in Spark), null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_missing(field: StructField) -> Column:
    """Check whether a column is null or NaN. Empty strings do not count as missing."""
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Compute the ``ratio`` of two counts in decimal arithmetic, rounding half to even."""
    decimal_ratio = try_divide(
        numerator.cast("decimal(19, 0)"), denominator.cast("decimal(19, 0)")
    )
    return coalesce(bround(decimal_ratio, scale).cast("double"), lit(0.0))


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double half to even, matching NumPy and pandas: 0.125 becomes 0.12."""
    return rint(value * 10**scale) / 10**scale


def row_count(weight_col: str | None = None) -> Column:
    """Return a row count aggregate, weighted by ``weight_col`` if given."""
    return coalesce(F.sum(weight_col), lit(0)) if weight_col else count("*")
