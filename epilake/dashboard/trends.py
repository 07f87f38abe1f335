"""Time series for countries selected by name. Each name resolves case-insensitively to its minimum country code."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.dashboard.model import GoldModel
from epilake.dashboard.selectors import resolve_country_codes
from epilake.functions.ratios import capped
from epilake.operators.reshape import pivot_means

# Countries featured in the report.
FEATURED_COUNTRIES = ("Brazil", "Chile", "United States")
FEATURED_CAMPAIGN = "Cuba"


def default_names(gold: GoldModel) -> list[str]:
    """Return the default selection for the comparison: the first country name in sort order, if any."""
    first_country = gold.labels.agg(F.min("country")).first()[0]
    return [] if first_country is None else [first_country]


def compare_trends(gold: GoldModel, names: Sequence[str]) -> DataFrame:
    """Return rolling sums of cases, deaths and doses for the given countries, ordered by date."""
    series = gold.series(list(resolve_country_codes(gold.labels, names).values()))
    return series.select(
        "country", "date", "new_cases_7d", "new_deaths_7d", "new_vaccinations_7d"
    ).orderBy("date")


def featured_trends(gold: GoldModel) -> DataFrame:
    """Compare trends for the default and featured countries."""
    return compare_trends(gold, [*default_names(gold), *FEATURED_COUNTRIES])


def wide_trends(
    gold: GoldModel,
    names: Sequence[str] = FEATURED_COUNTRIES,
    within: DataFrame | None = None,
) -> DataFrame:
    """Pivot rolling case sums to one row per date and one column per country, such as ``united_states``.

    Name lookup is restricted to the codes in ``within``, if given. Multiple values for the same date are averaged.
    """
    codes = resolve_country_codes(gold.labels, names, within)
    code_by_name = F.map_from_arrays(
        *(F.lit(list(items)).cast("array<string>") for items in (codes, codes.values()))
    )
    series = gold.series(list(codes.values())).filter(
        F.col("iso_code") == code_by_name[F.col("country")]
    )
    labels = list(dict.fromkeys(name.upper() for name in names))
    pivoted = pivot_means(series, "date", "country", "new_cases_7d", labels)
    return pivoted.toDF(
        "date", *(re.sub(r"\W+", "_", label.lower()) for label in labels)
    )


def coverage_curve(
    gold: GoldModel, name: str = FEATURED_CAMPAIGN, within: DataFrame | None = None
) -> DataFrame:
    """Return a country's fully vaccinated percentage by date, capped at 100. Unreported days remain null."""
    series = gold.rates(
        list(resolve_country_codes(gold.labels, [name], within).values())
    )
    return series.select(
        "date", capped(F.col("fully_vaccinated_coverage_pct")).alias("fully_vax_pct")
    ).orderBy("date")
