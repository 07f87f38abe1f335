"""Daily country fact table: four panel datasets joined with population, plus rolling sums and rates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import total
from epilake.functions.ratios import per_100k, percent
from epilake.operators.joins import (
    left_join_panels,
    broadcast_if_small,
    find_panel_hot_keys,
    join_salted,
    join_skewed,
    prefilter,
)
from epilake.operators.ranking import deduplicate_by_completeness
from epilake.operators.reshape import union_all
from epilake.operators.windows import compute_slice_boundaries, with_rolling_sums
from epilake.plans.silver import COUNTRY, PANELS, derive_tables
from epilake.session import (
    estimate_size_bytes,
    fits_one_task,
    run_concurrently,
    map_concurrently,
)
from epilake.sources.tables import TableSource
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize

DAY_KEY = ("iso_code", "date")

# Columns passed through from silver. Their order also breaks ties between rows with the same ISO code and date.
PASSTHROUGH_COLUMNS = (
    *DAY_KEY,
    "country",
    "continent",
    "population",
    "new_cases",
    "total_cases",
    "new_deaths",
    "total_deaths",
    "new_tests",
    "new_tests_per_thousand",
    "new_tests_smoothed",
    "positive_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_hosp_admissions",
    "new_vaccinations",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
)

DAILY_MEASURES = ("new_cases", "new_deaths", "new_vaccinations")

# Derived columns mapped to their source measures. Rolling windows are measured in rows, not calendar days.
ROLLING_ROWS = 7
ROLLING_SUMS = {
    f"{measure}_7d": measure
    for measure in ("new_cases", "new_deaths", "new_tests", "new_vaccinations")
}
DAILY_RATES = {f"{measure}_per_100k": measure for measure in DAILY_MEASURES}
COVERAGES = {
    "vaccinated_coverage_pct": "people_vaccinated",
    "fully_vaccinated_coverage_pct": "people_fully_vaccinated",
    "booster_coverage_pct": "total_boosters",
}

FACT_COLUMNS = (*PASSTHROUGH_COLUMNS, *ROLLING_SUMS, *DAILY_RATES, *COVERAGES)

_SIDE_PANELS = ("tests", "hospital", "vaccination")

# Minimum size of stored case data, in bytes, that justifies a separate task.
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class FactInputs:
    """The fact table's five silver inputs. If ``countries`` has duplicate ISO codes, the most complete row is used."""

    cases: DataFrame
    tests: DataFrame
    hospital: DataFrame
    vaccination: DataFrame
    countries: DataFrame

    @classmethod
    def stored(cls, silver: Layer) -> "FactInputs":
        """Read the inputs from the silver layer."""
        return cls(*(table.stored(silver) for table in (*PANELS, COUNTRY)))

    @classmethod
    def derived(cls, bronze: TableSource) -> "FactInputs":
        """Derive the cleaned inputs from bronze without writing silver."""
        return cls(*derive_tables(bronze, (*PANELS, COUNTRY)).values())

    def of_codes(self, iso_codes: Sequence[str]) -> "FactInputs":
        """Filter all inputs to the given ISO codes. A country's fact rows do not depend on other countries.

        Each input is scanned once and the result materialized, so downstream queries are planned for its actual size.
        """
        filtered_dfs = [
            df.filter(F.col("iso_code").isin(list(iso_codes))).hint("rebalance")
            for df in vars(self).values()
        ]
        return FactInputs(
            *map_concurrently(
                self.cases.sparkSession,
                lambda df: materialize(df, "chosen"),
                filtered_dfs,
            )
        )


def dedupe_countries(countries_df: DataFrame) -> DataFrame:
    """Keep the most complete row per ISO code in a country dimension to prevent join fan-out."""
    return deduplicate_by_completeness(countries_df, "iso_code")


def join_panels(inputs: FactInputs, days_df: DataFrame | None = None) -> DataFrame:
    """Left-join cases to the other panels and to country population, returning the passthrough columns.

    ``days_df``, a materialized table of distinct ISO codes and dates, restricts the result to those country-days.
    Any additional columns it has are also passed through.
    """
    cases_df, *panel_dfs = (
        inputs.cases,
        inputs.tests,
        inputs.hospital,
        inputs.vaccination,
    )
    if days_df is None:
        days_df = cases_df.select(*DAY_KEY).distinct()
    else:
        cases_df, *panel_dfs = prefilter(
            [cases_df, *panel_dfs], days_df.select(*DAY_KEY)
        )
    spine_df = days_df.join(
        dedupe_countries(inputs.countries).select("iso_code", "population"),
        "iso_code",
        "left",
    )
    return left_join_panels(cases_df, spine_df, panel_dfs, DAY_KEY).select(
        *PASSTHROUGH_COLUMNS, *days_df.drop(*DAY_KEY).columns
    )


def with_rates(df: DataFrame) -> DataFrame:
    """Add daily rates per 100,000 people and vaccination coverage percentages."""
    population = F.col("population")
    rates = {
        name: per_100k(F.col(measure), population)
        for name, measure in DAILY_RATES.items()
    }
    coverages = {
        name: percent(F.col(measure), population) for name, measure in COVERAGES.items()
    }
    return df.withColumns(rates | coverages)


def build_daily_fact(inputs: FactInputs, days_df: DataFrame | None = None) -> DataFrame:
    """Build the daily fact table, range-partitioned and sorted by ISO code and date."""
    joined_df = join_panels(inputs, days_df)
    is_small = fits_one_task(inputs.cases)
    max_tasks = (
        1 + estimate_size_bytes(inputs.cases) // _SLICE_BYTES if is_small else None
    )
    summed_df = with_rolling_sums(
        joined_df,
        "iso_code",
        PASSTHROUGH_COLUMNS[1:],
        ROLLING_SUMS,
        ROLLING_ROWS,
        is_small,
        max_tasks,
    )
    return with_rates(summed_df).select(
        *FACT_COLUMNS, *joined_df.drop(*PASSTHROUGH_COLUMNS).columns
    )


def build_unsorted_fact(inputs: FactInputs) -> DataFrame:
    """Build the rows of ``build_daily_fact`` unsorted, saving two shuffles when the target handles its own layout.

    The case keys are scanned several times, so ``inputs.cases`` should be materialized. Falls back to the sorted
    build if a single country-day is too large for one task, since only range partitioning can split it.
    """
    cases_df, *panel_dfs = (
        inputs.cases,
        inputs.tests,
        inputs.hospital,
        inputs.vaccination,
    )
    populations_df = (
        dedupe_countries(inputs.countries).select("iso_code", "population").dropna()
    )
    hot_key_dfs, boundaries_df, populations_df = run_concurrently(
        cases_df.sparkSession,
        lambda: find_panel_hot_keys(cases_df, panel_dfs, DAY_KEY),
        lambda: compute_slice_boundaries(cases_df, *DAY_KEY, ROLLING_ROWS),
        lambda: broadcast_if_small(materialize(populations_df, "populations")),
    )
    if any(df is not None for df in hot_key_dfs):
        return build_daily_fact(inputs)
    cases_df = join_skewed(cases_df, populations_df, ["iso_code"], "left")
    joined_df = left_join_panels(
        cases_df, None, panel_dfs, DAY_KEY, hot_keys=hot_key_dfs
    ).select(*PASSTHROUGH_COLUMNS)
    summed_df = with_rolling_sums(
        joined_df,
        "iso_code",
        PASSTHROUGH_COLUMNS[1:],
        ROLLING_SUMS,
        ROLLING_ROWS,
        cuts=boundaries_df,
    )
    return with_rates(summed_df).select(*FACT_COLUMNS)


def totals_by_day(inputs: FactInputs) -> DataFrame:
    """Compute the fact table's ``n_rows`` and total cases, deaths and doses per country-day without building it.

    A join repeats each panel's rows for a day once per combination of the other panels' rows. To reproduce this
    fan-out, the panels are counted and summed in a single aggregation and the sums are multiplied by those counts.
    """
    grouped = union_all(
        [inputs.cases.withColumn("cases", F.lit(1)), _union_side_panels(inputs)]
    ).groupBy(*DAY_KEY)
    case_rows, (test_rows, hospital_rows, vaccination_rows) = (
        F.count("cases"),
        _side_panel_multipliers(),
    )
    totals_df = grouped.agg(
        (case_rows * test_rows * hospital_rows * vaccination_rows).alias("n_rows"),
        (total("new_cases") * test_rows * hospital_rows * vaccination_rows).alias(
            "new_cases"
        ),
        (total("new_deaths") * test_rows * hospital_rows * vaccination_rows).alias(
            "new_deaths"
        ),
        (case_rows * test_rows * hospital_rows * total("new_vaccinations")).alias(
            "new_vaccinations"
        ),
    )
    return totals_df.filter("n_rows > 0")


def totals_by_country(inputs: FactInputs) -> DataFrame:
    """Compute the fact table's total cases and deaths per country name and ISO code without building it.

    Only the few days with duplicate keys in another panel are joined to the cases, to weight them by their fan-out.
    """
    fanout_df = (
        _union_side_panels(inputs)
        .groupBy(*DAY_KEY)
        .agg(math.prod(_side_panel_multipliers()).alias("copies"))
    )
    weighted_df = join_salted(
        inputs.cases, fanout_df.filter("copies > 1"), DAY_KEY, "left"
    ).fillna({"copies": 1})
    weighted_sums = [
        total(F.col(measure) * F.col("copies")).alias(measure)
        for measure in ("new_cases", "new_deaths")
    ]
    return weighted_df.groupBy("country", "iso_code").agg(*weighted_sums)


def _union_side_panels(inputs: FactInputs) -> DataFrame:
    """Union the tests, hospital and vaccination panels, adding an indicator column named after each panel."""
    return union_all(
        getattr(inputs, panel).withColumn(panel, F.lit(1)) for panel in _SIDE_PANELS
    )


def _side_panel_multipliers() -> list[Column]:
    """Return each side panel's join fan-out per day. The minimum is 1 because a left join keeps unmatched days."""
    return [F.greatest(F.count(panel), F.lit(1)) for panel in _SIDE_PANELS]
