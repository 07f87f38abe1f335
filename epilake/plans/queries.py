"""Layer builds exposed as self-contained queries over a directory of source tables.

Each query writes the tables it builds. Pass a ``warehouse`` to retain them; by default they go to scratch storage.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions.aggregates import total
from epilake.plans import appends, bronze, gold, revisions, silver
from epilake.plans.fact import (
    ROLLING_SUMS,
    FactInputs,
    dedupe_countries,
    build_unsorted_fact,
)
from epilake.plans.lenient import build_lenient_layer
from epilake.plans.reconciliation import RECONCILIATION_TABLE, reconcile
from epilake.plans.refresh import refresh_from_bronze, refresh_from_landing
from epilake.plans.reports import summarize_columns
from epilake.session import run_concurrently, map_concurrently
from epilake.sources.feed import PAYLOAD_TABLE
from epilake.sources.landing import read_landing
from epilake.sources.tables import SOURCE_TABLES, TableFolder
from epilake.storage.layers import IncompleteTableError, Warehouse

logger = logging.getLogger(__name__)


def ingest_files_to_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all landed text files and workbooks into bronze, and report each column's type and null count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze_dfs = bronze.ingest_files(
        read_landing(spark, data_dir), warehouse.staging, warehouse.bronze
    )
    return summarize_columns(bronze_dfs).drop("column_no")


def ingest_case_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the case files from all file drops as a single table with the declared schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_df = read_landing(spark, data_dir)
    return bronze.stage_with_schema(
        landing_df, silver.CASES.source, bronze.CASE_COLUMNS, warehouse.staging
    )


def reconcile_landed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile each file's record counts from landing to silver, and write the reconciliation table."""
    metadata_layer = bronze.get_metadata_layer(
        (warehouse or Warehouse.scratch(spark)).bronze
    )
    return metadata_layer.replace(
        RECONCILIATION_TABLE, reconcile(read_landing(spark, data_dir))
    )


def load_staged_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the source and policy tables into bronze as staged Parquet, and return a column summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table_names = (*SOURCE_TABLES, silver.POLICIES.source)
    return summarize_columns(
        bronze.load_staged(TableFolder(spark, data_dir), warehouse.bronze, table_names)
    )


def ingest_country_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the feed responses into the bronze metadata table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return bronze.ingest_feed(
        TableFolder(spark, data_dir).read(PAYLOAD_TABLE),
        warehouse.staging,
        warehouse.bronze,
    )


def silver_cases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver cases table, dropping aggregate rows and rows with a null ISO code or an invalid date."""
    return _rebuild(silver.CASES, spark, data_dir, warehouse)


def silver_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver testing panel."""
    return _rebuild(silver.TESTS, spark, data_dir, warehouse)


def silver_hospital(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver hospital panel."""
    return _rebuild(silver.HOSPITAL, spark, data_dir, warehouse)


def silver_vaccination(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver vaccination panel."""
    return _rebuild(silver.VACCINATION, spark, data_dir, warehouse)


def silver_dim_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver demographics table without deduplicating countries."""
    return _rebuild(silver.COUNTRY, spark, data_dir, warehouse)


def silver_dim_country_meta(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver country metadata table."""
    return _rebuild(silver.COUNTRY_META, spark, data_dir, warehouse)


def silver_policies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the silver government policies table, parsing dates from epoch values in mixed units."""
    return _rebuild(silver.POLICIES, spark, data_dir, warehouse)


def silver_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine panel rows that fail silver validation, and return their keys and rejection reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return silver.quarantine_rejects(TableFolder(spark, data_dir), warehouse.silver)


def dedupe_country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the country dimension, keeping the most complete row per country."""
    return dedupe_countries(silver.COUNTRY.derive(TableFolder(spark, data_dir)))


def build_silver_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all six silver tables and return a summary of each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    silver.build_silver(source, warehouse.silver)
    return silver.silver_report(source, warehouse.silver)


def lenient_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the single-step lenient build in the silver layer, and return its integrated daily fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_lenient_layer(TableFolder(spark, data_dir), warehouse.silver)


def gold_fact_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the daily country fact table directly from bronze."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return gold.write_fact(
        FactInputs.derived(TableFolder(spark, data_dir)), warehouse.gold
    )


def gold_latest_by_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of the fact rows for each country's latest date."""
    return _publish_over_fact(gold.LATEST_BY_DATE, spark, data_dir, warehouse)


def gold_latest_vaccinated(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of the fact rows for each country's latest date with vaccination data."""
    return _publish_over_fact(gold.LATEST_VACCINATED, spark, data_dir, warehouse)


def gold_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the time series of cases, deaths and doses."""
    return _publish_over_fact(gold.TREND, spark, data_dir, warehouse)


def gold_country_enriched(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the country view enriched with names and geography from the feed; return it without ``created_at``."""
    warehouse, source = warehouse or Warehouse.scratch(spark), TableFolder(
        spark, data_dir
    )
    map_concurrently(
        spark,
        lambda table: table.rebuild(source, warehouse.silver),
        (silver.COUNTRY, silver.COUNTRY_META),
    )
    return gold.publish_enriched(warehouse.silver, warehouse.gold).drop("created_at")


def build_gold_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver, rebuild gold from it, and summarize the fact table and its views."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_from_bronze(TableFolder(spark, data_dir), warehouse.silver, warehouse.gold)
    return gold.gold_report(warehouse.gold)


def refresh_all(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all layers from landed files and feed responses, and return the main fact metrics with their region."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_from_landing(
        read_landing(spark, data_dir),
        TableFolder(spark, data_dir).read(PAYLOAD_TABLE),
        warehouse,
    )
    return gold.get_metrics_with_region(warehouse.gold)


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Simulate a refresh interrupted between silver tables, resume it, and aggregate the fact table by ISO code."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    try:
        refresh_from_bronze(
            source, warehouse.silver, warehouse.gold, stop_after=stop_after
        )
    except IncompleteTableError as error:
        logger.info("Resuming the refresh: %s", error)
        refresh_from_bronze(source, warehouse.silver, warehouse.gold, resume=True)

    metrics = {
        "n_rows": F.count("*"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
        "cases_total": total("new_cases"),
        "doses_total": total("new_vaccinations"),
    }
    grouped_by_code = warehouse.gold.read(gold.FACT_TABLE).groupBy("iso_code")
    totals_df = grouped_by_code.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return totals_df.join(
        gold.get_country_regions(warehouse.gold), "iso_code", "left"
    ).select("iso_code", "region", *metrics)


def merge_case_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver cases table, merge all revisions into it, and return it with each row's ``revision_id``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    cases_table = revisions.get_cases_table(warehouse.silver)
    cases_table.replace(
        revisions.with_null_revision(
            silver.with_audit_timestamp(silver.CASES.derive(source))
        )
    )
    revisions.merge_revisions(source.read(revisions.REVISION_TABLE), warehouse.silver)
    return cases_table.read().select(*silver.CASES.columns, "revision_id")


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the cases and fact tables, apply all revisions to both, and return the updated fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    inputs = FactInputs.derived(source)
    fact_table = revisions.get_fact_table(warehouse.gold)
    revisions.write_partitioned_tables(inputs, warehouse.silver, warehouse.gold)
    revisions.apply_revisions(
        source.read(revisions.REVISION_TABLE), warehouse.silver, warehouse.gold, inputs
    )
    return fact_table.read().select(
        "iso_code",
        "date",
        "country",
        "population",
        "new_cases",
        "total_cases",
        "new_deaths",
        "total_deaths",
        "new_cases_7d",
        "new_deaths_7d",
        "new_tests_7d",
        "new_vaccinations_7d",
        "new_cases_per_100k",
        "new_deaths_per_100k",
    )


def append_landed_drops(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the historical silver and fact tables, append the landed files, and return the updated fact table."""
    warehouse, history = warehouse or Warehouse.scratch(spark), FactInputs.derived(
        TableFolder(spark, data_dir)
    )
    fact_table = revisions.get_fact_table(warehouse.gold)
    tables = zip(appends.APPENDED_TABLES, vars(history).values())
    run_concurrently(
        spark,
        *(
            partial(
                appends.get_appendable_table(table, warehouse.silver).replace,
                silver.with_audit_timestamp(df),
            )
            for table, df in tables
        ),
    )
    layout = revisions.get_cases_table(warehouse.silver).layout
    fact_table.replace(
        build_unsorted_fact(FactInputs.stored(warehouse.silver)), sized_like=layout
    )
    appends.append_files(
        read_landing(spark, data_dir), warehouse.silver, warehouse.gold
    )
    return fact_table.read().select(
        "iso_code",
        "date",
        "country",
        "population",
        "new_cases",
        "new_deaths",
        "new_tests",
        "hosp_patients",
        "people_vaccinated",
        *ROLLING_SUMS,
        "new_cases_per_100k",
        "vaccinated_coverage_pct",
    )


def upsert_country_meta(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one metadata row per country, upsert the feed responses, and return each row with its ``change_kind``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = TableFolder(spark, data_dir)
    table = revisions.get_current_meta_table(warehouse.silver)
    revisions.initialize_current_meta(silver.COUNTRY_META.derive(source), table)
    return revisions.upsert_meta(source.read(PAYLOAD_TABLE), table)


def _rebuild(
    table: silver.SilverTable,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
) -> DataFrame:
    return table.rebuild(
        TableFolder(spark, data_dir), (warehouse or Warehouse.scratch(spark)).silver
    )


def _publish_over_fact(
    view: gold.GoldView, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    gold_fact_daily(spark, data_dir, warehouse)
    return view.publish(warehouse.gold, fact=warehouse.gold.qualified(gold.FACT_TABLE))
