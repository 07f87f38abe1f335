"""Lenient numeric parsing: invalid or non-finite values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

# Spark's cast also accepts "NaN", "1d" and hexadecimal, so strings are validated against this pattern first.
DECIMAL_TEXT = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Integer type for sums and products that may overflow 64 bits.
WIDE_INTEGER = "decimal(38,0)"

_LEAST_LONG = -(2.0**63)
_GREATEST_LONG = math.nextafter(2.0**63, 0)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(number, F.lit(None))


def truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact floor division by a positive integer."""
    return truncating_divide(dividend - F.pmod(dividend, divisor), divisor)


def is_decimal_text(text: Column) -> Column:
    """Check whether a string is a decimal number, with optional surrounding spaces, sign and exponent."""
    return text.rlike(DECIMAL_TEXT)


def number_from_text(text: Column) -> Column:
    """Parse a decimal string as a double. Strings with thousands separators or currency symbols become null."""
    return F.when(is_decimal_text(text), finite_or_null(text.cast("double")))


def scrub_number(text: Column) -> Column:
    """Parse a number after stripping all characters except digits, decimal points and minus signs."""
    return number_from_text(F.regexp_replace(text, "[^0-9.-]", ""))


def safe_double(value: Column, stored_as: DataType) -> Column:
    """Cast a column of any type to a finite double, or null if invalid."""
    if isinstance(stored_as, NumericType):
        return finite_or_null(value.cast("double"))
    return number_from_text(value.cast("string"))


def safe_count(value: Column, stored_as: DataType) -> Column:
    """Cast a column of any type to a 64-bit count, rounding half away from zero."""
    if isinstance(stored_as, (DoubleType, FloatType)):
        return _count_from_double(value)
    return _count_from_text(value.cast("string"))


def _count_from_double(number: Column) -> Column:
    # Twice the fractional part truncates to -1, 0 or 1. This is exact and avoids the BigDecimal used by F.round.
    int_part = number.cast("long")
    return F.when(
        number.between(_LEAST_LONG, _GREATEST_LONG),
        int_part + ((number - int_part) * 2).cast("long"),
    )


def _count_from_text(text: Column) -> Column:
    # Cast via decimal to preserve precision. The magnitude checks avoid decimal arithmetic on extreme exponents.
    magnitude = F.abs(number_from_text(text))
    return F.when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast(WIDE_INTEGER).try_cast("long")
    )
