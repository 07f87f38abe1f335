"""Full refreshes. Each layer is built only after its upstream layer is complete."""

import logging

from pyspark.sql import DataFrame

from epilake.operators.reshape import create_literal_df
from epilake.plans.bronze import ingest_feed, load_tables, read_tables
from epilake.plans.gold import build_gold
from epilake.plans.silver import LAYER_TABLES, build_silver
from epilake.session import run_concurrently
from epilake.sources.tables import TableSource
from epilake.storage import files
from epilake.storage.layers import Layer, IncompleteTableError, Warehouse

logger = logging.getLogger(__name__)

# Marker file recording whether a bronze load is in progress, in which case its tables may come from different loads.
_LOADING_MARKER = "_loading.json"


def refresh_from_bronze(
    bronze: TableSource,
    silver: Layer,
    gold: Layer,
    resume: bool = False,
    stop_after: int | None = None,
) -> None:
    """Rebuild silver and then gold; see ``build_silver`` for ``resume`` and ``stop_after``.

    Raises ``MissingSourceError`` if a bronze table is missing, leaving both layers unchanged. Raises
    ``IncompleteTableError`` if silver is left incomplete, leaving the fact table unchanged.
    """
    build_silver(bronze, silver, resume, stop_after)
    build_gold(silver, gold)


def refresh_from_landing(
    landing_df: DataFrame, payloads_df: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild all three layers from landed files and feed responses. If a file is unreadable, no layer is modified."""
    bronze = warehouse.bronze
    tables = read_tables(landing_df)
    files.write_json(bronze.spark, f"{bronze.location}/{_LOADING_MARKER}", True)
    run_concurrently(
        bronze.spark,
        lambda: load_tables(tables, landing_df, warehouse.staging, bronze),
        lambda: ingest_feed(payloads_df, warehouse.staging, bronze),
    )
    files.write_json(bronze.spark, f"{bronze.location}/{_LOADING_MARKER}", False)
    create_placeholder_tables(warehouse)
    refresh_from_loaded(warehouse)


def create_placeholder_tables(warehouse: Warehouse) -> None:
    """After a load, create an empty bronze table for each source that has not delivered a file yet.

    A source whose silver table already has rows is missing rather than pending, so it gets no placeholder and the
    refresh fails.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    for table in LAYER_TABLES:
        is_missing = not bronze.holds(table.source) and not files.exists(
            bronze.spark, bronze.path(table.source)
        )
        if is_missing and (
            not silver.holds(table.name) or silver.read(table.name).isEmpty()
        ):
            logger.warning(
                "No file has landed for %s yet, so its silver table will be empty",
                table.source,
            )
            bronze.replace(
                table.source, create_literal_df(bronze.spark, [], "ISO_CODE string")
            )


def refresh_from_loaded(warehouse: Warehouse, resume: bool = False) -> None:
    """Rebuild silver and gold from the warehouse's bronze layer, raising if the last bronze load was interrupted."""
    bronze = warehouse.bronze
    if files.read_json(bronze.spark, f"{bronze.location}/{_LOADING_MARKER}"):
        raise IncompleteTableError(
            f"The last load of layer {bronze.name} was cut short; refresh from the landed files"
        )
    refresh_from_bronze(bronze, warehouse.silver, warehouse.gold, resume)
