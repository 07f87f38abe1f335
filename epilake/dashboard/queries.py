"""Dashboard queries with their default selections, computed from a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from epilake.dashboard import insights, overview, publishing, selectors, trends
from epilake.dashboard.model import DerivedGold
from epilake.plans.refresh import refresh_from_bronze
from epilake.plans.reports import summarize_columns
from epilake.sources.tables import TableFolder
from epilake.storage.layers import Warehouse


def latest_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available date for the dashboard header."""
    return selectors.latest_date(_load_gold(spark, data_dir))


def list_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country codes that have a time series."""
    return selectors.country_codes(_load_gold(spark, data_dir))


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions available in the region filter."""
    return selectors.regions(_load_gold(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable countries and the code that each name resolves to."""
    return selectors.countries(_load_gold(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily cases, deaths and doses and the fatality rate for each region filter option."""
    return overview.kpis(_load_gold(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the overview KPIs for display."""
    return overview.format_kpi_cards(overview_kpis(spark, data_dir))


def snapshot_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 snapshot rows by cases for each region filter option."""
    return overview.snapshot_top(_load_gold(spark, data_dir))


def top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by cases for each region filter option."""
    return overview.top_cases(_load_gold(spark, data_dir))


def top_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by deaths per 100,000 people for each region filter option."""
    return overview.top_mortality(_load_gold(spark, data_dir))


def top_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by cases per 100,000 people for each region filter option."""
    return overview.top_incidence(_load_gold(spark, data_dir))


def compare_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling time series for the default and featured countries."""
    return trends.featured_trends(_load_gold(spark, data_dir))


def compare_trends_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot rolling case sums to one column per featured country, regardless of region."""
    return trends.wide_trends(_load_gold(spark, data_dir))


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for each country."""
    return overview.country_profiles(_load_gold(spark, data_dir))


def americas_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the countries of the Americas by region, or by continent label if no region matches."""
    return selectors.cohort(_load_gold(spark, data_dir))


def cohort_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the countries of the Americas by continent label only."""
    return selectors.continent_cohort(_load_gold(spark, data_dir))


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the Americas."""
    gold = _load_gold(spark, data_dir)
    return insights.cohort_kpis(gold, selectors.cohort(gold))


def cohort_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the Americas KPIs for display."""
    return overview.format_kpi_cards(cohort_kpis(spark, data_dir))


def cohort_trends_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot rolling case sums to one column per featured country in the Americas."""
    gold = _load_gold(spark, data_dir)
    return trends.wide_trends(gold, within=selectors.cohort(gold))


def vaccination_vs_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full vaccination coverage with the percentage infected in the Americas."""
    return insights.vaccination_vs_infection(_load_gold(spark, data_dir))


def vaccination_infection_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between full vaccination coverage and the percentage infected, per region."""
    return insights.vaccination_infection_correlation(_load_gold(spark, data_dir))


def coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage for the featured vaccination campaign."""
    gold = _load_gold(spark, data_dir)
    return trends.coverage_curve(gold, within=selectors.cohort(gold))


def subregion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the Americas by subregion."""
    return insights.subregion_summary(_load_gold(spark, data_dir))


def publish_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the gold layer, publish all dashboard tables, and return row and null counts per column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_from_bronze(TableFolder(spark, data_dir), warehouse.silver, warehouse.gold)
    tables = publishing.publish_tables(
        warehouse.gold, publishing.dashboard_layer(warehouse.gold)
    )
    return summarize_columns(tables).select(
        "table_name", "column_name", "n_rows", "n_nulls"
    )


def _load_gold(spark: SparkSession, data_dir: str) -> DerivedGold:
    return DerivedGold(TableFolder(spark, data_dir))
