"""Streaming jobs for case revisions, which can arrive late, out of order and more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epilake.functions.dates import week_start
from epilake.operators.reshape import create_literal_df
from epilake.plans.fact import FactInputs
from epilake.plans.revisions import (
    CASE_KEY,
    REVISION_ORDER,
    apply_revisions,
    clean_revisions,
)
from epilake.storage import files
from epilake.storage.layers import Layer
from epilake.storage.partitioned import PartitionedTable
from epilake.streaming.runner import with_checkpoint, with_batch_cleanup

MESSAGE_SCHEMA = """
    revision_id long, received_at timestamp_ntz, iso_code string, continent string, location string, date string,
    total_cases double, new_cases double, total_deaths double, new_deaths double,
    total_cases_per_million double, total_deaths_per_million double
"""

LOG_TABLE = "silver_case_revisions"
CURRENT_TABLE = "current_case_revisions"
DELAY_TABLE = "late_case_reports"

LATE_AFTER_DAYS = 7


def deduplicate_revisions(messages: DataFrame) -> DataFrame:
    """Clean and deduplicate messages. The state store holds only revision IDs, spread evenly across executors."""
    return clean_revisions(messages).dropDuplicates(["revision_id"])


def log_revisions(messages: DataFrame, silver: Layer) -> DataStreamWriter:
    """Append each new revision to the silver log, exactly once."""
    writer = with_checkpoint(
        deduplicate_revisions(messages), silver.location, LOG_TABLE
    )
    return writer.format("parquet").option("path", silver.path(LOG_TABLE))


def read_log(silver: Layer) -> DataFrame:
    """Read the committed rows of the silver log."""
    empty_df = clean_revisions(create_literal_df(silver.spark, [], MESSAGE_SCHEMA))
    path = silver.path(LOG_TABLE)
    return (
        silver.spark.read.schema(empty_df.schema).parquet(path)
        if files.exists(silver.spark, path)
        else empty_df
    )


def revise_warehouse(
    messages: DataFrame, silver: Layer, gold: Layer, inputs: FactInputs | None = None
) -> DataStreamWriter:
    """Merge each batch into the silver cases and fact tables. The merge is idempotent, so the query is stateless."""
    writer = with_checkpoint(messages, gold.location, "revised_fact")
    return writer.foreachBatch(
        with_batch_cleanup(
            gold.spark,
            lambda batch_df, _: apply_revisions(batch_df, silver, gold, inputs),
        )
    )


def current_table(layer: Layer) -> PartitionedTable:
    """Return the table that stores the latest revision for each location and date."""
    return PartitionedTable(layer, CURRENT_TABLE, CASE_KEY)


def track_current(messages: DataFrame, layer: Layer) -> DataStreamWriter:
    """Upsert each key's latest revision, revision count and change in new cases since its first revision."""
    revision = F.struct(*REVISION_ORDER, "new_cases", "new_deaths")
    revisions_by_key = deduplicate_revisions(messages).groupBy(
        "iso_code", "country", "date"
    )
    aggregates_df = revisions_by_key.agg(
        F.min(revision).alias("first"),
        F.max(revision).alias("last"),
        F.count("*").alias("n_revisions"),
    )
    latest_df = aggregates_df.selectExpr(
        "iso_code",
        "country",
        "date",
        "last.revision_id",
        "last.received_at",
        "last.new_cases",
        "last.new_deaths",
        "n_revisions",
        "last.new_cases - first.new_cases AS cases_change",
    )
    return _upsert_changes(latest_df, current_table(layer), "n_revisions")


def delay_table(layer: Layer) -> PartitionedTable:
    """Return the table of reporting delay metrics by arrival week and country."""
    return PartitionedTable(
        layer, DELAY_TABLE, ("week_start", "iso_code"), day="week_start"
    )


def monitor_delays(
    messages: DataFrame, layer: Layer, late_after_days: int = LATE_AFTER_DAYS
) -> DataStreamWriter:
    """Upsert the total and late message counts, and the maximum and mean delay, per arrival week and ISO code."""
    received_date = F.col("received_at").cast("date")
    delay_days = F.datediff(received_date, "date")
    weekly_groups = deduplicate_revisions(messages).groupBy(
        week_start(received_date).alias("week_start"), "iso_code"
    )
    delays_df = weekly_groups.agg(
        F.count("*").alias("n_messages"),
        F.count_if(delay_days > late_after_days).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
        F.avg(delay_days).alias("mean_delay_days"),
    )
    return _upsert_changes(delays_df, delay_table(layer), "n_messages")


def _upsert_changes(
    aggregates_df: DataFrame, table: PartitionedTable, count_column: str
) -> DataStreamWriter:
    """Upsert the aggregates updated by each batch. The message count only increases, so it serves as the version."""
    table.create(aggregates_df.schema)
    writer = with_checkpoint(
        aggregates_df, table.layer.location, table.name
    ).outputMode("update")
    return writer.foreachBatch(
        with_batch_cleanup(
            table.layer.spark,
            lambda batch_df, _: table.upsert(batch_df, [count_column]),
        )
    )
