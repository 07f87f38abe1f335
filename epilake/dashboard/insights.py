"""Regional drill-down metrics, defaulting to the Americas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.dashboard.model import GoldModel
from epilake.dashboard.overview import mean_daily_totals
from epilake.dashboard.selectors import AMERICAS_PREFIX, in_regions
from epilake.functions.aggregates import correlation, total
from epilake.functions.numbers import WIDE_INTEGER
from epilake.functions.ratios import per_100k, percent, rounded_ratio
from epilake.operators.joins import join_skewed

# Report display labels for a missing sub-region and for the scatter chart columns.
NO_SUBREGION = "Sem sub-região"
CHART_TITLES = {
    "infection_rate_pct": "Infecção (%)",
    "fully_vaccinated_coverage_pct": "Vacinação Completa (%)",
    "population": "População",
}

MIN_CORRELATION_POINTS = 3

_FULL_COVERAGE = "fully_vaccinated_coverage_pct"


def cohort_kpis(gold: GoldModel, cohort: DataFrame) -> DataFrame:
    """Return exactly one row with the four KPIs for the country codes in ``cohort``."""
    return mean_daily_totals(gold.day_totals.join(cohort, "iso_code", "left_semi"))


def vaccination_vs_infection(
    gold: GoldModel, prefix: str = AMERICAS_PREFIX
) -> DataFrame:
    """Return full vaccination coverage and infection rate, excluding snapshot rows with null inputs."""
    valid_rows = gold.snapshot.dropna(
        subset=[_FULL_COVERAGE, "total_cases", "population"]
    )
    infection_rate = percent(F.col("total_cases"), F.col("population")).alias(
        "infection_rate_pct"
    )
    with_subregions = join_skewed(
        valid_rows, _get_subregions(gold, prefix).drop("population"), ["iso_code"]
    )
    return with_subregions.select(
        "country", infection_rate, _FULL_COVERAGE, "subregion", "population"
    )


def with_chart_titles(points: DataFrame) -> DataFrame:
    """Rename columns to their chart display labels."""
    return points.withColumnsRenamed(CHART_TITLES)


def vaccination_infection_correlation(gold: GoldModel) -> DataFrame:
    """Compute each region's correlation and regression slope of infection rate against full vaccination coverage.

    Each country contributes one data point.
    """
    valid_rows = gold.snapshot.dropna(
        subset=["people_fully_vaccinated", "total_cases"]
    ).filter(F.col("population") > 0)
    points = valid_rows.groupBy("iso_code").agg(
        (F.max("people_fully_vaccinated") * 100.0 / F.max("population")).alias("x"),
        (F.sum("total_cases") * 100.0 / F.max("population")).alias("y"),
    )
    corr = F.when(F.count("*") >= MIN_CORRELATION_POINTS, correlation("x", "y"))
    slope = F.when(
        corr.isNotNull(), F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    )
    by_region = points.join(
        gold.enriched.select("iso_code", "region").dropna(), "iso_code"
    ).groupBy("region")
    return by_region.agg(
        F.count("*").alias("n_countries"),
        corr.alias("correlation"),
        slope.alias("slope"),
    )


def subregion_summary(gold: GoldModel, prefix: str = AMERICAS_PREFIX) -> DataFrame:
    """Return mean full vaccination coverage and cases and deaths per 100,000 by sub-region, highest coverage first.

    These are the report's legacy metrics, not true per-capita rates: they aggregate over the fact-to-snapshot join on
    ``iso_code`` and divide by the mean population. See ``weekly_region_rollup`` for true rates.

    To avoid join fan-out, each side is pre-aggregated to one row per country and weighted by the other's row count.
    """
    fact_totals = gold.day_totals.groupBy("iso_code").agg(
        F.sum("n_rows").cast(WIDE_INTEGER).alias("fact_rows"),
        total("new_cases").alias("cases"),
        total("new_deaths").alias("deaths"),
    )
    snapshot_totals = gold.snapshot.groupBy("iso_code").agg(
        F.count("*").cast(WIDE_INTEGER).alias("snapshot_rows"),
        F.count(_FULL_COVERAGE).alias("coverages"),
        F.sum((F.col(_FULL_COVERAGE) * 100).cast(WIDE_INTEGER)).alias(
            "coverage_hundredths"
        ),
    )

    fact_rows, snapshot_rows, population = map(
        F.col, ("fact_rows", "snapshot_rows", "population")
    )
    population_weight = F.sum(F.when(population.isNotNull(), fact_rows * snapshot_rows))
    weighted_population = F.sum(fact_rows * snapshot_rows * population)

    def compute_legacy_rate(measure: str) -> Column:
        weighted_total = F.sum(F.col(measure) * snapshot_rows)
        overflow_fallback = F.round(
            F.try_divide(
                weighted_total * 100_000.0 * population_weight, weighted_population
            ),
            2,
        )
        return F.coalesce(
            per_100k(
                F.try_multiply(weighted_total, population_weight), weighted_population
            ),
            overflow_fallback,
        )

    coverage_weight = F.sum(F.col("coverages") * fact_rows)
    coverage = rounded_ratio(
        F.sum(F.col("coverage_hundredths") * fact_rows), coverage_weight * 100
    )
    return (
        fact_totals.join(snapshot_totals, "iso_code")
        .join(_get_subregions(gold, prefix), "iso_code")
        .groupBy("subregion")
        .agg(
            coverage.alias("vax_full_pct_avg"),
            compute_legacy_rate("cases").alias("cases_per_100k_total"),
            compute_legacy_rate("deaths").alias("deaths_per_100k_total"),
            F.count("*").alias("n_countries"),
        )
        .orderBy(F.desc_nulls_last("vax_full_pct_avg"), "subregion")
    )


def _get_subregions(gold: GoldModel, prefix: str) -> DataFrame:
    countries = gold.enriched.filter(in_regions(prefix)).select(
        "iso_code", "subregion", "population"
    )
    return countries.fillna({"subregion": NO_SUBREGION})
