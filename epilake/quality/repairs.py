"""Compare raw and cleaned values so that cleaning rules can be reviewed before use."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions import dates
from epilake.functions.numbers import scrub_number
from epilake.operators.reshape import union_with_label


def repair_panel_dates(
    panel: DataFrame,
    min_date: date = dates.FIRST_PLAUSIBLE_DAY,
    max_date: date = dates.LAST_PLAUSIBLE_DAY,
) -> DataFrame:
    """Return each row's ``raw_date`` and the repaired ``date`` that ingestion produces within the given bounds."""
    raw_date = F.col("date")
    return panel.select(
        "iso_code",
        raw_date.alias("raw_date"),
        dates.repair_date(raw_date, min_date, max_date).alias("date"),
    )


def detect_date_formats(
    panels: Mapping[str, DataFrame], formats: Sequence[str] = dates.DATE_FORMATS
) -> DataFrame:
    """Return each panel's distinct date strings with their first matching format and row count."""
    raw_dates = union_with_label(
        {
            name: df.select(F.col("date").alias("raw_date"))
            for name, df in panels.items()
        }
    )
    date_counts = raw_dates.groupBy("table_name", "raw_date").agg(
        F.count("*").alias("n_rows")
    )
    parsed = date_counts.withColumn(
        "parsed", dates.first_matching_format(F.col("raw_date"), formats)
    )
    return parsed.select("table_name", "raw_date", "parsed.*", "n_rows")


def clean_numeric_strings(countries: DataFrame) -> DataFrame:
    """Return raw and cleaned population density and GDP per capita, which the demographics file stores as strings."""
    raw_aliases = {"population_density": "raw_density", "gdp_per_capita": "raw_gdp"}
    raw_columns = [F.col(column).alias(name) for column, name in raw_aliases.items()]
    return countries.select(
        "iso_code",
        *raw_columns,
        *(scrub_number(F.col(column)).alias(column) for column in raw_aliases)
    )
