"""Lenient build: an earlier, single-step alternative to silver and gold that repairs rows instead of dropping them.

It parses dates in any supported format and extracts numbers from malformed strings. Panel rows are not filtered, so
aggregate rows and rows with null keys are retained. Two data quality views report the remaining issues.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from epilake.functions.dates import first_matching_format, is_plausible_date
from epilake.functions.numbers import safe_double, scrub_number
from epilake.operators.joins import left_join_panels
from epilake.plans.fact import DAY_KEY, dedupe_countries
from epilake.plans.silver import POLICIES, SilverTable, label, verbatim
from epilake.quality.checks import duplicate_keys_query, null_keys_query
from epilake.session import map_concurrently
from epilake.sources.tables import TableSource
from epilake.storage.layers import Layer

# Dates outside this range are treated as data entry errors.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2100, 12, 31)

FACT_TABLE = "integrated_daily"
DUPLICATE_VIEW = "duplicate_case_days"
NULL_KEY_VIEW = "null_keys"


def lenient_day(value: Column, stored_as: DataType) -> Column:
    """Parse a date using the first matching format, returning null if it is invalid or out of range."""
    parsed_date = first_matching_format(verbatim(value, stored_as))["date"]
    return F.when(is_plausible_date(parsed_date, FIRST_DAY, LAST_DAY), parsed_date)


def scrubbed(value: Column, stored_as: DataType) -> Column:
    """Parse a number, stripping non-numeric characters from string input."""
    return (
        scrub_number(value)
        if isinstance(stored_as, StringType)
        else safe_double(value, stored_as)
    )


def _panel(name: str, source: str, *measures: str) -> SilverTable:
    columns = {
        "iso_code": label,
        "date": lenient_day,
        **dict.fromkeys(measures, safe_double),
    }
    return SilverTable(name, source, columns, checks=())


CASES = _panel(
    "cases_clean",
    "cases_dataset",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
)
SIDE_PANELS = (
    _panel(
        "vaccination_clean",
        "vaccination_dataset",
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_boosters",
    ),
    _panel(
        "hospital_clean",
        "hospital_dataset",
        "icu_patients",
        "hosp_patients",
        "weekly_icu_admissions",
    ),
    _panel(
        "tests_clean",
        "tests_dataset",
        "total_tests",
        "new_tests",
        "new_tests_smoothed",
        "positive_rate",
    ),
)
COUNTRIES = SilverTable(
    "country_dim",
    "country_dataset",
    {"iso_code": label}
    | dict.fromkeys(
        (
            "population",
            "population_density",
            "median_age",
            "gdp_per_capita",
            "life_expectancy",
        ),
        scrubbed,
    ),
    checks=("null_code",),
)


def build_lenient_layer(bronze: TableSource, layer: Layer) -> DataFrame:
    """Overwrite six cleaned tables and the daily fact table, publish the quality views, and return the fact table.

    The fact table joins each case row to the other panels' rows for the same country and date, the maximum stringency
    index on that date, and the country's demographics.
    """

    def write_table(table: SilverTable) -> DataFrame:
        df = table.derive(bronze)
        return layer.replace(
            table.name, dedupe_countries(df) if table is COUNTRIES else df
        )

    cases_df, countries_df, policies_df, *panel_dfs = map_concurrently(
        layer.spark, write_table, (CASES, COUNTRIES, POLICIES, *SIDE_PANELS)
    )
    max_stringency_df = policies_df.groupBy(*DAY_KEY).agg(
        F.max("stringency_index").alias("stringency_index")
    )
    spine_df = (
        cases_df.select(*DAY_KEY).distinct().join(countries_df, "iso_code", "left")
    )
    fact_df = layer.replace(
        FACT_TABLE,
        left_join_panels(cases_df, spine_df, [*panel_dfs, max_stringency_df], DAY_KEY),
    )

    layer.publish(
        DUPLICATE_VIEW, duplicate_keys_query({CASES.name: layer.qualified(CASES.name)})
    )
    layer.publish(
        NULL_KEY_VIEW, null_keys_query({FACT_TABLE: layer.qualified(FACT_TABLE)})
    )
    return fact_df
