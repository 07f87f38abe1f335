"""On-demand entry points that run the streaming jobs from an input folder into a warehouse.

Each processes the data that has arrived since its last run, stops, and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from epilake.plans.gold import gold_report, publish_enriched, publish_views
from epilake.storage.layers import Warehouse
from epilake.streaming import landing, revisions, totals
from epilake.streaming.runner import run_available_now, read_file_stream


def load_files(spark: SparkSession, drops: str, warehouse: Warehouse) -> DataFrame:
    """Append new files from the drop folders to the bronze tables, ready for the next refresh."""
    bronze = landing.StreamingBronzeLayer(warehouse.bronze)
    run_available_now(
        spark, landing.ingest_as_landed(landing.arrivals(bronze, drops), bronze)
    )
    return bronze.ledger()


def log_revisions(spark: SparkSession, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Append new revision messages to the silver log."""
    run_available_now(
        spark, revisions.log_revisions(_read_messages(spark, inbox), warehouse.silver)
    )
    return revisions.read_log(warehouse.silver)


def track_revisions(spark: SparkSession, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest revision for each country and date."""
    run_available_now(
        spark, revisions.track_current(_read_messages(spark, inbox), warehouse.silver)
    )
    return revisions.current_table(warehouse.silver).read()


def monitor_delays(spark: SparkSession, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Update the weekly reporting delay metrics."""
    run_available_now(
        spark, revisions.monitor_delays(_read_messages(spark, inbox), warehouse.gold)
    )
    return revisions.delay_table(warehouse.gold).read()


def revise_fact(spark: SparkSession, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Merge new revision messages into the silver cases table and the fact table."""
    run_available_now(
        spark,
        revisions.revise_warehouse(
            _read_messages(spark, inbox), warehouse.silver, warehouse.gold
        ),
    )
    publish_views(warehouse.silver, warehouse.gold)
    return gold_report(warehouse.gold)


def total_regions(spark: SparkSession, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Aggregate new raw case rows into the daily totals per region."""
    regions = totals.snapshot_regions(
        publish_enriched(warehouse.silver, warehouse.gold)
    )
    run_available_now(
        spark,
        totals.maintain_totals(
            read_file_stream(spark, inbox, totals.CASE_SCHEMA), regions, warehouse.gold
        ),
    )
    return totals.read_totals(warehouse.gold)


def _read_messages(spark: SparkSession, inbox: str) -> DataFrame:
    return read_file_stream(spark, inbox, revisions.MESSAGE_SCHEMA)
