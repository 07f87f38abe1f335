"""Run streaming jobs on the currently available data, or backfill them from a stored table."""

import hashlib
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from epilake.session import is_local
from epilake.storage import files
from epilake.storage.scratch import scratch_scope

# State never expires, so use RocksDB to keep it off the heap. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, the file source ignores files over a week older than the newest and reads a backlog in a single batch.
MAX_FILES_PER_BATCH = 100_000
FILE_STREAM_OPTIONS = {
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
}

_COPY_MARKER_FILE = "_copied.json"
_QUERY_START_LOCK = Lock()


def with_checkpoint(
    stream_df: DataFrame, location: str, job_name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints under ``location``, so the query can resume after a restart."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{location}/_checkpoints/{job_name}"
    )


def with_batch_cleanup(
    spark: SparkSession, write_batch: Callable[[DataFrame, int], object]
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function to delete each batch's scratch files after it is written."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    return process_batch


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files from a folder and its subfolders as a stream."""
    options = FILE_STREAM_OPTIONS | {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
    }
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    with _QUERY_START_LOCK, _state_defaults(spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    job: Callable[[DataFrame], DataStreamWriter],
    staging_dir: str,
    n_batches: int = 3,
) -> None:
    """Replay a stored Parquet table through a job in several batches. A rerun resumes from the checkpoint.

    The table must not change during the backfill. It is streamed in place unless it has fewer files than batches,
    in which case it is first copied, once, into smaller files under ``staging_dir``.

    The job first runs on a single file and stops, to fail fast on a bad schema or configuration. It then resumes
    from its checkpoint with the remaining files.
    """
    source_df = spark.read.schema(schema).parquet(table_path)
    input_files = source_df.inputFiles()
    if len(input_files) < max(n_batches, 2):
        source_id = hashlib.sha256(
            files.qualify_path(spark, table_path).encode()
        ).hexdigest()[:12]
        table_path = _stage_table_once(
            source_df, f"{staging_dir}/{source_id}", n_batches
        )
        input_files = spark.read.schema(schema).parquet(table_path).inputFiles()

    def run_job(**options: object) -> None:
        reader = spark.readStream.schema(schema).options(
            **FILE_STREAM_OPTIONS | options
        )
        run_available_now(spark, job(reader.parquet(table_path)))

    run_job(
        pathGlobFilter=files.literal_path(unquote(min(input_files))).rpartition("/")[2]
    )
    files_per_batch = math.ceil((len(input_files) - 1) / max(n_batches - 1, 1))
    if files_per_batch:
        run_job(maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH))


def _stage_table_once(df: DataFrame, folder: str, n_files: int) -> str:
    """Stage ``df``, targeting at least ``n_files`` files. Write only once, because checkpoints track files by name."""
    spark = df.sparkSession
    marker_path = f"{folder}/{_COPY_MARKER_FILE}"
    if not files.read_json(spark, marker_path):
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            folder, mode="overwrite"
        )
        files.write_json(spark, marker_path, True)
    return folder


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config on start, so it is safe to restore."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
