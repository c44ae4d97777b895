"""String expressions for normalizing header names and for parsing and formatting numbers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    btrim,
    coalesce,
    collate,
    concat,
    format_number,
    java_method,
    lit,
    lower,
    replace,
    translate,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from larder.functions.numeric import finite_or_null

# CSV field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
PADDING = " \t"


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(PADDING))


def clean_name(name: Column) -> Column:
    """Trim and lowercase a header name, replacing each remaining space with an underscore.

    Lowercasing under the root collation keeps the result independent of the system locale.
    """
    lowercase_name = collate(
        lower(collate(trim_padding(name), "UNICODE")), "UTF8_BINARY"
    )
    return translate(lowercase_name, " ", "_")


def is_null_token(text: Column) -> Column:
    """Check whether a CSV field represents a missing value."""
    return text.isin(*NULL_TOKENS)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal string as ``data_type``, returning null if it is malformed or out of range.

    This is stricter than a cast, which would also accept ``+1``, ``1e3`` and ``Infinity``.
    """
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type)))


def format_decimal(value: Column, scale: int) -> Column:
    """Format a double like Python's ``f"{value:.{scale}f}"``, returning null if it is not finite.

    Unlike ``format_string``, ``format_number`` rounds the exact binary value half to even. It is limited to
    17 significant digits, so large values are first converted to their exact decimal expansion. Values that
    overflow the decimal type are whole numbers and need no rounding.
    """
    value = finite_or_null(value.cast("double"))
    exact_str = java_method(lit("scala.math.BigDecimal"), lit("exact"), value)
    rounded_str = bround(exact_str.try_cast("decimal(36, 13)"), scale).cast("string")
    large_value_str = coalesce(
        rounded_str, concat(exact_str, lit(f"{0:.{scale}f}"[1:]))
    )
    return when(F.abs(value) >= 1e12, large_value_str).otherwise(
        replace(format_number(value, scale), lit(","))
    )


def format_percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal, such as ``9.3%``. Adding 0.0 normalizes negative zero."""
    return concat(format_decimal(fraction * 100 + 0.0, 1), lit("%"))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true.

    Uses ``array_remove`` because, unlike ``array_compact``, it supports whole-stage code generation.
    """
    name_exprs = [
        when(conditions[name], name).otherwise("") for name in sorted(conditions)
    ]
    return array_remove(array(*name_exprs), "")
