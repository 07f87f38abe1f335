"""Integer ratios rounded to two decimal places without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epilake.functions.numbers import WIDE_INTEGER, truncating_divide

# For dividends below this threshold, double division is precise enough to distinguish rounding ties from near ties.
_EXACT_IN_DOUBLES = 2.0**49


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Round ``numerator * scale / denominator`` to two decimals, half away from zero; null for a zero denominator.

    Ties such as 1.005 are not representable as doubles, so the ratio is computed in hundredths, where ties are exact.
    Very large numerators fall back to slower decimal arithmetic, unless the ratio is too large to have a fraction.
    """

    def round_with_decimals(num: Column, denom: Column) -> Column:
        thousandths = truncating_divide(
            F.try_multiply(num.cast(WIDE_INTEGER), F.lit(1_000 * scale)), denom
        )
        return F.round(thousandths, -1) / 10

    dividend = numerator * (100.0 * scale)
    hundredths = F.try_divide(dividend, denominator)
    # A lambda stops codegen from inlining the fallback. Inlined, six ratios exceed the JVM's method compilation limit.
    decimal_fallback = F.zip_with(
        F.array(numerator), F.array(denominator), round_with_decimals
    )[0]
    rounded = (
        F.when(
            F.abs(dividend) < _EXACT_IN_DOUBLES,
            (hundredths * 2).cast("long") - hundredths.cast("long"),
        )
        .when(F.abs(hundredths) < _EXACT_IN_DOUBLES, decimal_fallback)
        .otherwise(hundredths)
    )
    return rounded / 100


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage, which may exceed 100."""
    return rounded_ratio(numerator, denominator, 100)


def per_100k(count: Column, population: Column) -> Column:
    """Compute a rate per 100,000 people."""
    return rounded_ratio(count, population, 100_000)


def capped(share: Column, ceiling: float = 100.0) -> Column:
    """Cap a percentage at ``ceiling``. Unlike ``least``, this preserves nulls."""
    return F.when(share > ceiling, ceiling).otherwise(share)
