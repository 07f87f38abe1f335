"""A Spark warehouse of daily epidemic data by country, from landing files to dashboard metrics."""

__version__ = "0.1.0"
