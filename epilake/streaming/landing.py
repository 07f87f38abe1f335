"""Exactly-once streaming ingestion of landed files into the bronze tables that a refresh reads."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epilake.operators.reshape import (
    create_literal_df,
    quote_identifier,
    union_all,
    add_missing_columns,
)
from epilake.plans.bronze import (
    LOADED_FILES_TABLE,
    get_metadata_layer,
    to_storage_name,
    to_typed_table,
)
from epilake.session import map_concurrently
from epilake.sources.landing import classify_files, is_accepted, read_listed_files
from epilake.sources.listing import LISTING_SCHEMA, list_drops
from epilake.sources.records import column_names, read_records
from epilake.storage import files
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize
from epilake.streaming.runner import (
    with_checkpoint,
    read_file_stream,
    with_batch_cleanup,
)

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
LEDGER_SCHEMA = "file_path string, table_name string, n_columns int, n_rows long"

LEDGER_TABLE = "ledger"
BATCH_COLUMN = "_batch"

# Maximum number of source data files per micro-batch.
MAX_FILES_PER_BATCH = 10_000

# Batch ID for rows that were already in a table before streaming ingestion began.
_PRELOADED_BATCH_ID = -1


@dataclass(frozen=True)
class StreamingBronzeLayer:
    """A bronze layer whose tables are partitioned by batch ID, with a ledger of ingested files.

    All values are stored as strings, which silver also accepts, because a later file may not match an inferred type.
    Retries are idempotent: a replayed batch overwrites its own partitions.
    """

    layer: Layer

    @property
    def spark(self) -> SparkSession:
        """The layer's Spark session."""
        return self.layer.spark

    def ledger(self) -> DataFrame:
        """Return the target table, column count and row count of each streamed file."""
        metadata_layer = get_metadata_layer(self.layer)
        if not metadata_layer.holds(LEDGER_TABLE):
            return create_literal_df(self.spark, [], LEDGER_SCHEMA)
        return metadata_layer.read(LEDGER_TABLE).drop(BATCH_COLUMN)

    def load_batch(self, landed: DataFrame, batch_id: int) -> None:
        """Append files to their tables and record the stored counts in the ledger, skipping files from a full load."""
        metadata_layer = get_metadata_layer(self.layer)
        accepted_df = classify_files(landed).filter("accepted")
        if metadata_layer.holds(LOADED_FILES_TABLE):
            accepted_df = accepted_df.join(
                metadata_layer.read(LOADED_FILES_TABLE), "file_path", "left_anti"
            )
        decoded_df = read_records(accepted_df, numbered=False).drop(
            "header", "delimiter"
        )
        records_df = materialize(
            decoded_df, "records", self.spark, partition_by="table_name"
        )
        headers_df = (
            records_df.select("file_path", "table_name", "names")
            .distinct()
            .withColumn("names", column_names())
        )
        headers_df = materialize(headers_df, "layouts")
        columns_df = headers_df.select(
            "table_name", F.explode_outer("names").alias("name")
        )
        columns_by_table = dict(
            columns_df.groupBy("table_name")
            .agg(F.array_sort(F.collect_set("name")))
            .collect()
        )

        def append_to_table(table: str) -> DataFrame:
            table_df = records_df.filter(
                F.col("table_name") == table
            ).withColumnRenamed("file_path", "_file")
            parsed_df = to_typed_table(
                table_df,
                dict.fromkeys(columns_by_table[table], "string"),
                carry=["_file"],
            )
            renamed_df = parsed_df.toDF(
                "file_path",
                *(
                    f"_{name}" if name == "FILE_PATH" else name
                    for name in columns_by_table[table]
                ),
            )
            return _write_batch(
                renamed_df, self.layer, to_storage_name(table), batch_id
            ).select("file_path")

        written_df = union_all(
            [
                headers_df.select("file_path").limit(0),
                *map_concurrently(self.spark, append_to_table, columns_by_table),
            ]
        )
        row_counts_df = written_df.groupBy("file_path").agg(
            F.count("*").alias("n_rows")
        )
        ledger_df = headers_df.groupBy("file_path", "table_name").agg(
            F.max(F.array_size("names")).alias("n_columns")
        )
        _write_batch(
            ledger_df.join(row_counts_df, "file_path", "left").fillna(0),
            metadata_layer,
            LEDGER_TABLE,
            batch_id,
        )


def ingest_as_landed(
    landed: DataFrame, bronze: StreamingBronzeLayer
) -> DataStreamWriter:
    """Return a writer that loads a stream of files, from an archive table or ``arrivals``, into bronze."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.load_batch(
            batch_df if "content" in batch_df.columns else read_listed_files(batch_df),
            batch_id,
        )

    return with_checkpoint(landed, bronze.layer.location, "landed_files").foreachBatch(
        with_batch_cleanup(bronze.spark, process_batch)
    )


def arrivals(
    bronze: StreamingBronzeLayer, drops: str, min_batches: int = 1
) -> DataFrame:
    """Record new accepted files from the drop folders in the arrivals log, and return the log as a stream.

    Streaming the files directly would skip empty and hidden files, and load large files entirely into memory.
    """
    spark = bronze.spark
    log_path = get_metadata_layer(bronze.layer).path("arrivals")
    new_files_df = list_drops(spark, drops).filter(is_accepted())
    if has_log := files.exists(spark, log_path):
        new_files_df = materialize(
            new_files_df.join(
                spark.read.schema(LISTING_SCHEMA).parquet(log_path),
                "file_path",
                "left_anti",
            ),
            "new",
        )
    if (n_new_files := new_files_df.count()) or not has_log:
        n_batches = max(min_batches, math.ceil(n_new_files / MAX_FILES_PER_BATCH))
        new_files_df.repartitionByRange(n_batches, "file_path").write.parquet(
            log_path, mode="append"
        )
    return read_file_stream(spark, log_path, LISTING_SCHEMA, files_per_batch=1)


def _write_batch(df: DataFrame, layer: Layer, table: str, batch_id: int) -> DataFrame:
    """Overwrite the table's ``batch_id`` partition with ``df``, and return the stored partition."""
    batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    if not layer.holds(table):
        layer.replace(table, batch_df, BATCH_COLUMN)
    elif BATCH_COLUMN in (target_df := layer.read(table)).columns:
        layer.widen(table, df.schema)
        layer.replace_partitions(
            table, add_missing_columns(batch_df, dict(target_df.dtypes))
        )
    else:
        preloaded_df = target_df.select(
            *(
                F.col(quote_identifier(name)).cast("string")
                for name in target_df.columns
            )
        )
        layer.replace(
            table,
            union_all(
                [
                    batch_df,
                    preloaded_df.withColumn(BATCH_COLUMN, F.lit(_PRELOADED_BATCH_ID)),
                ]
            ),
            BATCH_COLUMN,
        )
    return layer.read(table).filter(F.col(BATCH_COLUMN) == batch_id)
