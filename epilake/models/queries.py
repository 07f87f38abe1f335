"""Queries that run the models with default settings on a directory of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from epilake.models import coverage, forecast, mortality, nowcast, peers
from epilake.plans.queries import dedupe_country_dim
from epilake.plans.revisions import REVISION_TABLE, clean_revisions
from epilake.plans.silver import CASES, VACCINATION
from epilake.sources.tables import TableFolder
from epilake.storage.layers import Warehouse


def similar_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, find the five others with the most similar weekly case curves."""
    return peers.similar_outbreaks(CASES.derive(TableFolder(spark, data_dir)))


def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four peer groups by demographics and health resources."""
    return peers.peer_groups(dedupe_country_dim(spark, data_dir))


def fit_coverage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ceiling, growth rate and midpoint of each country's vaccination coverage curve."""
    vaccination = VACCINATION.derive(TableFolder(spark, data_dir))
    return coverage.fit_coverage_curves(
        vaccination, dedupe_country_dim(spark, data_dir)
    )


def mortality_regression(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each country's mortality with its demographic baseline and write the coefficients to the gold layer."""
    gold = (warehouse or Warehouse.scratch(spark)).gold
    cases = CASES.derive(TableFolder(spark, data_dir))
    return mortality.expected_mortality(
        cases, dedupe_country_dim(spark, data_dir), gold
    )


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's cases one week ahead over the holdout period."""
    return forecast.forecast_weeks(CASES.derive(TableFolder(spark, data_dir)))


def nowcast_revised_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the settled daily case counts for the last six weeks, with prediction intervals."""
    bronze = TableFolder(spark, data_dir)
    return nowcast.nowcast(
        CASES.derive(bronze), clean_revisions(bronze.read(REVISION_TABLE))
    )


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of the nowcast from six weeks ago against the settled counts."""
    bronze = TableFolder(spark, data_dir)
    return nowcast.backtest(
        CASES.derive(bronze), clean_revisions(bronze.read(REVISION_TABLE))
    )
