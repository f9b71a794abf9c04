"""Strict numeric parsing and division with exact rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept exponents, 'NaN' and tabs, so strings are validated before casting.
# `\d` is ASCII only in Java, and `\z` is used because `$` would allow a trailing newline.
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"


def is_integer(value: Column) -> Column:
    """Check whether the string is ASCII digits, optionally signed and padded with spaces."""
    return value.rlike(INTEGER_PATTERN)


def is_number(value: Column) -> Column:
    """Check whether the string is an integer, optionally followed by a decimal point and digits."""
    return value.rlike(DECIMAL_PATTERN)


def parse_whole(value: Column, data_type: str = "int") -> Column:
    """Parse a string as an integer. Returns null on invalid input or overflow."""
    return F.when(is_integer(value), value.try_cast(data_type))


def parse_number(value: Column, data_type: str) -> Column:
    """Parse a string as a decimal (rounded half away from zero) or a double. Returns null on invalid input."""
    return F.when(is_number(value), value.try_cast(data_type))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide integers or decimals, rounding the exact quotient half away from zero. Returns null for a zero divisor.

    Spark's `avg` and `/` round implicitly, and double rounding can change the last digit. Truncating
    the quotient to `scale + 1` decimal places before rounding avoids this.
    """
    scaled = numerator * F.lit(Decimal(10 ** (scale + 1)))
    truncated = F.call_function("div", scaled, F.when(denominator != 0, denominator))
    return F.round(truncated * F.lit(Decimal(1).scaleb(-scale - 1)), scale)


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate non-null integers or decimals to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)
