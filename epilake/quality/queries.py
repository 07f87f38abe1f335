"""Profiling and data quality queries over a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.dates import iso_day
from epilake.operators.ranking import preview
from epilake.plans import silver
from epilake.plans.fact import DAY_KEY, dedupe_countries
from epilake.plans.gold import derive_enriched
from epilake.plans.revisions import REVISION_TABLE
from epilake.quality import checks, profile, repairs
from epilake.sources.tables import PANELS, SOURCE_TABLES, TableFolder
from epilake.storage.layers import Warehouse


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and duplicate rows of each source table."""
    return profile.profile_shape(_read_sources(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data type and missing value count of every source column."""
    return profile.profile_columns(_read_sources(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric source column, with exact quartiles."""
    return profile.describe_numeric(_read_sources(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric source column in one scan."""
    return profile.approx_describe_numeric(_read_sources(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every string column in the source tables."""
    return profile.describe_categorical(_read_sources(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every source column in one scan."""
    return profile.approx_distinct_counts(_read_sources(spark, data_dir))


def describe_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid panel dates and the arrival timestamps of policies and revisions."""
    tables = TableFolder(spark, data_dir).read_many(
        [*PANELS, silver.POLICIES.source, REVISION_TABLE]
    )
    panel_dates = {
        name: tables[name].select(iso_day(F.col("date")).alias("date"))
        for name in PANELS
    }
    return profile.describe_temporal(tables | panel_dates)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw case rows, ordered by ISO code and date."""
    return preview(TableFolder(spark, data_dir).read(silver.CASES.source), DAY_KEY)


def profile_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a profile and previews of the source tables to the bronze layer, and return the profile."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return profile.write_profile(_read_sources(spark, data_dir), warehouse.bronze).drop(
        "generated_at"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a temporary view of duplicate country-day keys in the silver panels, which fan out fact rows."""
    panels = silver.derive_tables(TableFolder(spark, data_dir), silver.PANELS)
    return checks.publish_temp_view(
        checks.DUPLICATE_KEYS_VIEW, checks.duplicate_keys_query, panels
    )


def null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a temporary view counting rows with a null ISO code or date in each raw daily table."""
    tables = TableFolder(spark, data_dir).read_many([*PANELS, silver.POLICIES.source])
    return checks.publish_temp_view(
        checks.NULL_KEYS_VIEW, checks.null_keys_query, tables
    )


def fact_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage between cases and each of the other panels, per country."""
    panels = silver.derive_tables(TableFolder(spark, data_dir), silver.PANELS)
    return checks.audit_joins(panels.pop(silver.CASES.name), panels)


def running_total_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the running case total decreases or is inconsistent with the daily count."""
    return checks.find_running_total_breaks(
        silver.CASES.derive(TableFolder(spark, data_dir))
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a country reported no case count."""
    return checks.find_reporting_gaps(silver.CASES.derive(TableFolder(spark, data_dir)))


def population_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries whose population differs by more than 5% between the feed and the demographics file."""
    return checks.find_population_mismatches(
        derive_enriched(TableFolder(spark, data_dir))
    )


def vaccination_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days when a country's vaccination metrics are inconsistent with each other or its population."""
    bronze = TableFolder(spark, data_dir)
    countries = dedupe_countries(silver.COUNTRY.derive(bronze))
    return checks.find_vaccination_conflicts(
        silver.VACCINATION.derive(bronze), countries
    )


def country_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISO codes that are linked through shared or changed country names."""
    bronze = TableFolder(spark, data_dir)
    return checks.find_alias_groups(
        silver.CASES.derive(bronze), silver.COUNTRY_META.derive(bronze)
    )


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw case dates using the same rules as ingestion."""
    return repairs.repair_panel_dates(
        TableFolder(spark, data_dir).read(silver.CASES.source)
    )


def parse_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected format and row count of each distinct date string in the panels."""
    return repairs.detect_date_formats(TableFolder(spark, data_dir).read_many(PANELS))


def scrub_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers from malformed strings in the demographics file."""
    return repairs.clean_numeric_strings(
        TableFolder(spark, data_dir).read(silver.COUNTRY.source)
    )


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return TableFolder(spark, data_dir).read_many(SOURCE_TABLES)
