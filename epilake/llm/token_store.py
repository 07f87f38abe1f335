"""Store a tokenised corpus as seekable Zstandard files with random access to individual documents.

Tasks write directly to uniquely named files. The Parquet manifest, committed by Spark, defines which files belong to
the store, so orphan files from failed or duplicate task attempts are never read. The location must be accessible to
both Spark and PyArrow, such as a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epilake.llm.batches import SLICE_BYTES
from epilake.llm.expressions import sanitize_text
from epilake.llm.seekable import TokenFileReader, TokenFileWriter
from epilake.llm.tokenizing import Encoder
from epilake.session import register_modules_by_value, get_shuffle_partitions
from epilake.storage import files
from epilake.storage.files import arrow_location

register_modules_by_value(files.__name__)

FRAME_BYTES = 64 << 10
FILE_TOKENS = 128 << 20
FILE_DOCUMENTS = 250_000

_MANIFEST_SCHEMA = (
    "part int, file string, part_start long, n_tokens long, doc_ids array<long>"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    location: str,
    frame_bytes: int = FRAME_BYTES,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenise each ``text`` without truncation and write the token ids to a new directory, sorted by ``doc_id``.

    Null or empty text is stored as just the end token, and a long text gets its own frame. Rows with a null ``doc_id``
    are dropped because they cannot be looked up. Rows with a duplicate ``doc_id`` are all stored, sorted by text. Other
    columns are ignored. Empty input produces a store with no token files.
    """
    spark = docs.sparkSession
    store_uri = files.qualify_path(spark, location)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        file_system, path = arrow_location(store_uri)
        documents = encoder.documents(batches)
        for file_index, first_doc in enumerate(documents):
            name = (
                f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex[:12]}.zst"
            )
            with closing(
                file_system.open_output_stream(f"{path}/{name}", compression=None)
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes, frame_bytes)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            row = [
                pa.array([partition_id], pa.int32()),
                [name],
                [token_offset],
                [writer.n_tokens],
                [writer.doc_ids],
            ]
            yield pa.record_batch(
                row, ["part", "file", "part_start", "n_tokens", "doc_ids"]
            )
            token_offset += writer.n_tokens

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{store_uri}/manifest"
    )


def read_tokens(
    spark: SparkSession, location: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read the documents whose ``doc_id`` is in ``requested_ids`` (all by default), skipping unknown and null ids.

    The output columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). Only frames containing the requested documents are read.
    A checksum mismatch raises an error that includes the file name.
    """
    store_uri = files.qualify_path(spark, location)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_uri}/manifest")
    # The unpartitioned window is safe here: it has only one row per write task.
    part_sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"),
    )
    requests = manifest.join(part_offsets, "part").selectExpr(
        "file", "base + part_start AS start", "doc_ids"
    )
    if requested_ids is not None:
        stored_docs = requests.select(
            "file", "start", F.explode("doc_ids").alias("doc_id")
        )
        matched_docs = stored_docs.join(
            requested_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        requests = matched_docs.groupBy("file", "start").agg(
            F.collect_set("doc_id").alias("doc_ids")
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = arrow_location(store_uri)
        for batch in batches:
            for name, start, doc_ids in zip(
                batch["file"].to_pylist(), batch["start"].to_pylist(), batch["doc_ids"]
            ):
                with closing(file_system.open_input_file(f"{path}/{name}")) as stream:
                    yield from _to_record_batches(
                        TokenFileReader(stream, name).documents(
                            doc_ids.values.to_numpy()
                        ),
                        start,
                    )

    return requests.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )


def _to_record_batches(
    documents: Iterator[tuple[int, int, np.ndarray]], file_start: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["doc_id", "start", "n_tokens", "token_ids"]
    rows, n_bytes = [], 0
    for doc_id, start, token_ids in documents:
        rows.append(
            (
                doc_id,
                file_start + start,
                len(token_ids),
                token_ids.astype("<u4").tobytes(),
            )
        )
        n_bytes += 4 * len(token_ids)
        if n_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)
            rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), column_names)
