"""String cleaning and matching for codes and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefix for pre-aggregated pseudo-countries, such as continents and income groups.
AGGREGATE_PREFIX = "OWID"


def clean_text(text: Column) -> Column:
    """Trim surrounding spaces (but not other whitespace) and convert to upper case."""
    return F.upper(F.trim(text))


def is_aggregate_code(code: Column, prefix: str = AGGREGATE_PREFIX) -> Column:
    """Check whether the upper-cased, untrimmed code is ``prefix`` followed by at least one character."""
    upper_code = F.upper(code)
    return upper_code.startswith(prefix) & (upper_code != prefix)


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring case."""
    return F.upper(text).startswith(prefix.upper())


def is_in_ignore_case(text: Column, labels: Sequence[str]) -> Column:
    """Check whether the text is one of ``labels``, ignoring case."""
    return F.upper(text).isin([label.upper() for label in labels])
