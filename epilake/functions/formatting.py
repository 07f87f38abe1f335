"""Number formatting for reports: dots as thousands separators and a decimal comma, regardless of system locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epilake.functions.numbers import WIDE_INTEGER, finite_or_null


def format_count(number: Column) -> Column:
    """Truncate toward zero and add thousands separators: 1234567.9 becomes ``1.234.567`` and null becomes ``0``."""
    value = F.coalesce(finite_or_null(number), F.lit(0))
    return F.translate(
        F.format_number((value - value % 1).cast(WIDE_INTEGER), 0), ",", "."
    )


def format_percent(share: Column) -> Column:
    """Format a percentage to two decimal places: 1.5 becomes ``1,50%`` and null becomes ``0,00%``."""
    return F.translate(
        F.format_string("%.2f%%", F.coalesce(finite_or_null(share), F.lit(0.0))),
        ".",
        ",",
    )
