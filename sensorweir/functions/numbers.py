"""Exact integer arithmetic and strict number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

from sensorweir.functions.columns import (
    ColumnOrName,
    as_column,
    is_full_match,
    strip_whitespace,
)

_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"[+-]?[0-9]+"


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    return -floor_div(-as_column(dividend), divisor)


def decimal_ratio(
    numerator: ColumnOrName, denominator: Column | int, scale: int
) -> Column:
    """Divide two integers using decimal arithmetic, rounding half up to `scale` decimal places."""
    quotient = as_column(numerator).cast("decimal(19,0)") / lit(denominator).cast(
        "decimal(19,0)"
    )
    return quotient.cast(f"decimal(18,{scale})")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal, or return null. Unlike a cast, rejects `5f`, `nan` and `0x1p3`."""
    number = when(
        is_full_match(strip_whitespace(text), _DECIMAL_PATTERN),
        strip_whitespace(text).try_cast("double"),
    )
    return when(is_finite(number), number)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, or return null if invalid."""
    return when(
        is_full_match(strip_whitespace(text), _INTEGER_PATTERN),
        strip_whitespace(text).try_cast("int"),
    )
