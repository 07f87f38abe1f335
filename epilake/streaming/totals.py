"""Streaming aggregation of raw case rows into daily totals per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epilake.functions.aggregates import total
from epilake.plans.fact import DAY_KEY
from epilake.plans.silver import CASES
from epilake.storage.layers import Layer
from epilake.storage.partitioned import PartitionedTable
from epilake.storage.scratch import materialize
from epilake.streaming.runner import with_checkpoint, with_batch_cleanup

# Raw case columns required to compute the totals.
CASE_SCHEMA = "iso_code string, date string, new_cases double, new_deaths double"

TOTALS_TABLE = "region_daily_totals"

_LAST_BATCH = "_last_batch"
_METRIC_COLUMNS = ("n_rows", "daily_cases", "daily_deaths")
_TOTALS_SCHEMA = f"region string, date date, n_rows long, daily_cases long, daily_deaths long, {_LAST_BATCH} long"


def snapshot_regions(enriched_df: DataFrame) -> DataFrame:
    """Materialize the current ISO code to region mapping so it stays fixed and is not recomputed per micro-batch."""
    return materialize(enriched_df.select("iso_code", "region"), "regions")


def maintain_totals(
    raw_cases: DataFrame, regions: DataFrame, layer: Layer
) -> DataStreamWriter:
    """Return a stream writer that updates the totals. ISO codes unmapped in ``regions`` roll up to a null region."""
    table = _totals_table(layer)
    table.create(_TOTALS_SCHEMA)
    cases_df = CASES.clean(raw_cases).select(*DAY_KEY, "new_cases", "new_deaths")
    process_batch = with_batch_cleanup(
        layer.spark, lambda df, batch_id: _add_batch(df, batch_id, regions, table)
    )
    return with_checkpoint(cases_df, layer.location, TOTALS_TABLE).foreachBatch(
        process_batch
    )


def read_totals(layer: Layer) -> DataFrame:
    """Return the row, case and death totals per region and date."""
    return _totals_table(layer).read().drop(_LAST_BATCH)


def _totals_table(layer: Layer) -> PartitionedTable:
    return PartitionedTable(
        layer, TOTALS_TABLE, ("region", "date"), code=None, period="year"
    )


def _add_batch(
    batch_df: DataFrame, batch_id: int, regions: DataFrame, table: PartitionedTable
) -> None:
    """Idempotently merge a micro-batch of silver case rows into the totals.

    The batch is pre-aggregated by country and date so that large countries do not skew the join with ``regions``.
    Each total stores the ID of the last batch applied to it, so a replayed batch is not counted twice.
    """
    daily_df = batch_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_rows"),
        total("new_cases").alias("daily_cases"),
        total("new_deaths").alias("daily_deaths"),
    )
    by_region = daily_df.join(regions, "iso_code", "left").groupBy(*table.keys)
    batch_totals_df = by_region.agg(
        *(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS)
    )
    increments_df = materialize(batch_totals_df, "increments", table.layer.spark)

    def merge_metric(metric: str) -> Column:
        stored_total = F.sum(F.when(F.col(_LAST_BATCH).isNotNull(), F.col(metric)))
        return (
            F.when(F.max(_LAST_BATCH) >= batch_id, stored_total)
            .otherwise(F.sum(metric))
            .alias(metric)
        )

    def merge_increments(stored_df: DataFrame) -> DataFrame:
        combined_df = stored_df.unionByName(increments_df, allowMissingColumns=True)
        last_batch = F.greatest(F.max(_LAST_BATCH), F.lit(batch_id)).alias(_LAST_BATCH)
        return combined_df.groupBy(*table.keys).agg(
            *map(merge_metric, _METRIC_COLUMNS), last_batch
        )

    table.rewrite(increments_df, merge_increments)
