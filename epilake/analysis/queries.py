"""Time series and aggregate queries over a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from epilake.analysis import burden, outbreaks, series, timeliness
from epilake.plans.gold import derive_enriched
from epilake.plans.queries import dedupe_country_dim
from epilake.plans.silver import (
    CASES,
    HOSPITAL,
    PANELS,
    POLICIES,
    VACCINATION,
    derive_tables,
)
from epilake.sources.tables import TableFolder


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of cases over seven calendar days, with week-over-week growth."""
    return series.compute_moving_average(CASES.derive(TableFolder(spark, data_dir)))


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest non-null value for each main measure, with its staleness in days."""
    return series.get_latest_values(derive_tables(TableFolder(spark, data_dir), PANELS))


def coverage_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each country's daily full vaccination coverage."""
    return series.forward_fill_coverage(
        VACCINATION.derive(TableFolder(spark, data_dir)),
        dedupe_country_dim(spark, data_dir),
    )


def cases_with_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's daily cases to the latest government policy as of that date."""
    bronze = TableFolder(spark, data_dir)
    return series.join_policies_asof(CASES.derive(bronze), POLICIES.derive(bronze))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's waves of high weekly incidence, with their duration, peak and total cases."""
    return outbreaks.detect_waves(
        CASES.derive(TableFolder(spark, data_dir)), dedupe_country_dim(spark, data_dir)
    )


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's daily cases with its deaths up to four weeks later."""
    return outbreaks.death_lag_correlations(CASES.derive(TableFolder(spark, data_dir)))


def weekly_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly cases and deaths by sub-region, region and world, with rates per 100,000 people."""
    bronze = TableFolder(spark, data_dir)
    return burden.weekly_rollup(CASES.derive(bronze), derive_enriched(bronze))


def hospital_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly peak in hospital patients with its bed capacity."""
    hospital = HOSPITAL.derive(TableFolder(spark, data_dir))
    return burden.monthly_hospital_peaks(hospital, dedupe_country_dim(spark, data_dir))


def first_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between a case record's date and its first delivery, per country."""
    reports = TableFolder(spark, data_dir).read(timeliness.FIRST_REPORT_TABLE)
    return timeliness.compute_delivery_delay_stats(
        CASES.clean(reports, carry=["received_at"])
    )
