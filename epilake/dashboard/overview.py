"""All-time KPIs and country rankings.

``region_filter`` is a region, ``ALL_REGIONS`` for no filter, or ``None`` to compute every filter option at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.dashboard.model import GoldModel
from epilake.dashboard.selectors import (
    region_choices,
    resolve_country_codes,
    apply_region_filter,
)
from epilake.functions.aggregates import total
from epilake.functions.formatting import format_count, format_percent
from epilake.functions.numbers import WIDE_INTEGER
from epilake.functions.ratios import per_100k, percent
from epilake.operators.joins import join_skewed
from epilake.operators.ranking import top_k_per_group
from epilake.plans.fact import COVERAGES, DAILY_MEASURES

PROFILE_METADATA = (
    "country_api_name",
    "official_name",
    "region",
    "subregion",
    "capital",
    "area_km2",
    "population_api",
)


def mean_daily_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate country-day rows into mean daily cases, deaths and doses, and the case fatality rate, per group."""
    daily = df.groupBy(*group_cols, "date").agg(
        *(
            total(measure).cast(WIDE_INTEGER).alias(measure)
            for measure in DAILY_MEASURES
        )
    )
    means = [
        (F.sum(measure).cast("double") / F.count(measure)).alias(measure)
        for measure in DAILY_MEASURES
    ]
    return daily.groupBy(*group_cols).agg(
        *means, percent(F.sum("new_deaths"), F.sum("new_cases")).alias("death_rate_pct")
    )


def kpis(gold: GoldModel, region_filter: str | None = None) -> DataFrame:
    """Return the four KPIs per region filter option. All four are null for an option with no matching rows."""
    metrics = mean_daily_totals(
        apply_region_filter(gold.day_totals, gold, region_filter), "region_filter"
    )
    return region_choices(gold, region_filter).join(metrics, "region_filter", "left")


def format_kpi_cards(metrics: DataFrame) -> DataFrame:
    """Replace the numeric KPI columns with formatted display strings."""
    cards = {
        name: format_count(F.col(measure))
        for name, measure in zip(
            ("cases_text", "deaths_text", "doses_text"), DAILY_MEASURES
        )
    }
    cards["death_rate_text"] = format_percent(F.col("death_rate_pct"))
    return metrics.withColumns(cards).drop(*DAILY_MEASURES, "death_rate_pct")


def top_cases(
    gold: GoldModel, region_filter: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` countries by total cases."""
    return _rank_top_k(
        _totals(gold, "new_cases", "cases_total"), gold, region_filter, k
    )


def top_mortality(
    gold: GoldModel,
    region_filter: str | None = None,
    k: int = 10,
    nulls_first: bool = False,
) -> DataFrame:
    """Return the top ``k`` countries by deaths per 100,000. ``nulls_first`` ranks those with no population first."""
    return _rank_top_k(
        _compute_rates_per_100k(gold, "new_deaths", "deaths_per_100k_total"),
        gold,
        region_filter,
        k,
        nulls_first,
    )


def top_incidence(
    gold: GoldModel,
    region_filter: str | None = None,
    k: int = 10,
    nulls_first: bool = False,
) -> DataFrame:
    """Return the top ``k`` countries by cases per 100,000. ``nulls_first`` ranks those with no population first."""
    return _rank_top_k(
        _compute_rates_per_100k(gold, "new_cases", "cases_per_100k_total"),
        gold,
        region_filter,
        k,
        nulls_first,
    )


def snapshot_top(
    gold: GoldModel, region_filter: str | None = None, k: int = 50
) -> DataFrame:
    """Return the top ``k`` snapshot rows by total cases, with case fatality rate and vaccination coverage."""
    metrics = _select_snapshot_metrics(gold)
    order_by = [
        F.desc_nulls_last("total_cases"),
        *map(F.asc_nulls_last, ("iso_code", "country", "total_deaths", *COVERAGES)),
    ]
    ranked = top_k_per_group(
        apply_region_filter(metrics, gold, region_filter), "region_filter", order_by, k
    )
    return ranked.select("region_filter", "rank_no", *metrics.columns)


def country_profiles(gold: GoldModel, name: str | None = None) -> DataFrame:
    """Return snapshot metrics and country metadata for all countries, or for the lowest ISO code matching ``name``."""
    metrics = _select_snapshot_metrics(gold)
    if name is not None:
        metrics = metrics.filter(
            F.col("iso_code").isin(
                list(resolve_country_codes(metrics, [name]).values())
            )
        )
    return join_skewed(
        metrics,
        gold.enriched.select("iso_code", *PROFILE_METADATA),
        ["iso_code"],
        "left",
    )


def _select_snapshot_metrics(gold: GoldModel) -> DataFrame:
    fatality_rate = percent(F.col("total_deaths"), F.col("total_cases")).alias(
        "mortality_rate_pct"
    )
    return gold.snapshot.select(
        "country", "iso_code", "total_cases", "total_deaths", fatality_rate, *COVERAGES
    )


def _totals(gold: GoldModel, measure: str, name: str) -> DataFrame:
    return gold.country_totals.select("country", "iso_code", F.col(measure).alias(name))


def _compute_rates_per_100k(gold: GoldModel, measure: str, name: str) -> DataFrame:
    populations = gold.enriched.select("iso_code", "population")
    with_population = join_skewed(
        _totals(gold, measure, name), populations, ["iso_code"], "left"
    )
    return with_population.select(
        "country", "iso_code", per_100k(F.col(name), F.col("population")).alias(name)
    )


def _rank_top_k(
    scores: DataFrame,
    gold: GoldModel,
    region_filter: str | None,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """Return the top ``k`` countries per region filter option, ranked by the last column of ``scores``."""
    score_desc = (F.desc_nulls_first if nulls_first else F.desc_nulls_last)(
        scores.columns[-1]
    )
    order_by = [score_desc, F.asc("iso_code"), F.asc_nulls_last("country")]
    ranked = top_k_per_group(
        apply_region_filter(scores, gold, region_filter), "region_filter", order_by, k
    )
    return ranked.select("region_filter", "rank_no", *scores.columns)
