"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(measure: Column | str) -> Column:
    """Sum a measure, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(measure), F.lit(0))


def varies(measure: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Avoids variance, which rounding error can make nonzero."""
    return F.min(measure) < F.max(measure)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null measures, or null if one is constant (``corr`` would fail)."""
    return F.when(
        varies(x) & varies(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
