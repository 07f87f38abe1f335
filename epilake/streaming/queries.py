"""Backfill each streaming job from a folder of source tables, in several batches with a restart after the first.

Pass a ``warehouse`` to persist the output; by default it goes to scratch space. To resume an interrupted backfill,
rerun it with the same warehouse.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from epilake.plans.bronze import ingest_feed
from epilake.plans.fact import FactInputs
from epilake.plans.gold import derive_enriched, get_metrics_with_region
from epilake.plans.refresh import create_placeholder_tables, refresh_from_loaded
from epilake.plans.revisions import (
    REVISION_TABLE,
    get_fact_table,
    write_partitioned_tables,
)
from epilake.plans.silver import CASES
from epilake.sources.feed import PAYLOAD_TABLE
from epilake.sources.landing import ARCHIVE_TABLE, has_archive
from epilake.sources.tables import TableFolder
from epilake.storage.layers import Warehouse
from epilake.streaming import landing, revisions, totals
from epilake.streaming.runner import backfill, run_available_now

# Explicit streaming read schema for each source table.
_SCHEMAS = {
    ARCHIVE_TABLE: landing.FILE_SCHEMA,
    REVISION_TABLE: revisions.MESSAGE_SCHEMA,
    CASES.source: totals.CASE_SCHEMA,
}


def stream_landed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the landed files as a stream, and return the ingestion ledger."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = landing.StreamingBronzeLayer(warehouse.bronze)
    job = partial(landing.ingest_as_landed, bronze=bronze)
    if has_archive(spark, data_dir):
        _backfill(job, data_dir, ARCHIVE_TABLE, warehouse)
    else:
        run_available_now(
            spark, job(landing.arrivals(bronze, f"{data_dir}/*", min_batches=3))
        )
    return bronze.ledger()


def refresh_streamed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the landed files into bronze, rebuild silver and gold, and return the fact table's key metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stream_landed_files(spark, data_dir, warehouse)
    ingest_feed(
        TableFolder(spark, data_dir).read(PAYLOAD_TABLE),
        warehouse.staging,
        warehouse.bronze,
    )
    create_placeholder_tables(warehouse)
    refresh_from_loaded(warehouse)
    return get_metrics_with_region(warehouse.gold)


def stream_fact_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the cases and fact tables if either is missing, merge revisions into both, and return the fact table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = FactInputs.derived(TableFolder(spark, data_dir))
    fact_table = get_fact_table(warehouse.gold)
    if not (
        warehouse.silver.holds(CASES.name) and warehouse.gold.holds(fact_table.name)
    ):
        write_partitioned_tables(inputs, warehouse.silver, warehouse.gold)
    job = partial(
        revisions.revise_warehouse,
        silver=warehouse.silver,
        gold=warehouse.gold,
        inputs=inputs,
    )
    _backfill(job, data_dir, REVISION_TABLE, warehouse)
    return fact_table.read()


def stream_silver_cases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write cleaned, deduplicated revisions to an append-only silver log, and return the log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _backfill(
        partial(revisions.log_revisions, silver=warehouse.silver),
        data_dir,
        REVISION_TABLE,
        warehouse,
    )
    return revisions.read_log(warehouse.silver)


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest revision for each country and date, and return the resulting table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _backfill(
        partial(revisions.track_current, layer=warehouse.silver),
        data_dir,
        REVISION_TABLE,
        warehouse,
    )
    return revisions.current_table(warehouse.silver).read()


def stream_late_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate revision delays by arrival week and country, and return the monitoring table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _backfill(
        partial(revisions.monitor_delays, layer=warehouse.gold),
        data_dir,
        REVISION_TABLE,
        warehouse,
    )
    return revisions.delay_table(warehouse.gold).read()


def stream_region_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate streamed case rows into daily totals per region, and return the totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    regions = totals.snapshot_regions(derive_enriched(TableFolder(spark, data_dir)))
    _backfill(
        partial(totals.maintain_totals, regions=regions, layer=warehouse.gold),
        data_dir,
        CASES.source,
        warehouse,
    )
    return totals.read_totals(warehouse.gold)


def _backfill(
    job: Callable[[DataFrame], DataStreamWriter],
    data_dir: str,
    table: str,
    warehouse: Warehouse,
) -> None:
    spark = warehouse.staging.spark
    staging_dir = f"{warehouse.staging.location}/backfill"
    backfill(
        spark,
        TableFolder(spark, data_dir).path(table),
        _SCHEMAS[table],
        job,
        staging_dir,
    )
