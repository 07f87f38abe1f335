"""List landing directories on the executors and read the files that Spark's built-in readers skip.

Spark's readers ignore empty files and names starting with a dot or an underscore, and cannot read only the first
bytes of a file. This module uses PyArrow for both, so the directories must be on a file system PyArrow can access.
"""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epilake.operators.reshape import create_literal_df
from epilake.session import register_modules_by_value
from epilake.storage import files
from epilake.storage.files import arrow_location
from epilake.storage.scratch import materialize, scratch_path

register_modules_by_value(__name__, files.__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "location": pa.string(),
    }
)
_HEAD_SCHEMA = _ENTRY_SCHEMA.append(pa.field("content", pa.binary()))

LISTING_SCHEMA = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)


def list_drops(spark: SparkSession, path_glob: str, name_glob: str = "*") -> DataFrame:
    """Recursively list files matching ``name_glob`` under ``path_glob``, a directory or a glob like ``landing/*``."""
    folders_df = create_literal_df(
        spark,
        [(folder,) for folder in files.expand_glob(spark, path_glob)],
        "folder string",
    )
    listing_df = folders_df.mapInArrow(_list_folders, LISTING_SCHEMA)
    name_matches = F.substring_index("file_path", "/", -1).rlike(
        files.glob_to_regex(spark, name_glob)
    )
    return materialize(listing_df.where(name_matches), "listing")


def strip_uri_prefix(location: Column) -> Column:
    """Strip the scheme and authority from a URI, since they have several equivalent forms."""
    return F.regexp_replace(location, r"^\w+:(//[^/]*)?", "")


def input_file_path() -> Column:
    """Return the source file path of a row loaded by a Spark file reader."""
    return strip_uri_prefix(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    )


def read_file_heads(requests_df: DataFrame) -> DataFrame:
    """Read the first ``head_bytes`` bytes of each file into ``content``. Files where it is null are not opened.

    Files flagged ``unhide`` are also copied to scratch storage under a name visible to Spark's readers, and their
    ``location`` is updated to point to the copy.
    """
    scratch_dir = files.qualify_path(
        requests_df.sparkSession, scratch_path(requests_df.sparkSession, "unhidden")
    )

    def read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            source_fs, source_path = arrow_location(file["location"])
            with source_fs.open_input_file(source_path) as stream:
                file["content"] = stream.read(min(file["head_bytes"], stream.size()))
            if file["unhide"]:
                file["location"] = f"{scratch_dir}/{uuid.uuid4().hex}"
                target_fs, target_path = arrow_location(file["location"])
                target_fs.create_dir(posixpath.dirname(target_path))
                fs.copy_files(source_path, target_path, source_fs, target_fs)
            yield pa.RecordBatch.from_pylist([file], _HEAD_SCHEMA)

    heads_df = requests_df.where("head_bytes IS NOT NULL").mapInArrow(
        read_heads, from_arrow_schema(_HEAD_SCHEMA, True)
    )
    return heads_df.unionByName(
        requests_df.where("head_bytes IS NULL").select(*_ENTRY_SCHEMA.names),
        allowMissingColumns=True,
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            file_system, path = arrow_location(folder)
            root_info = file_system.get_file_info(path)
            entries = (
                [root_info]
                if root_info.is_file
                else file_system.get_file_info(fs.FileSelector(path, recursive=True))
            )
            file_entries = [
                (entry, entry.path.removeprefix(path))
                for entry in entries
                if entry.is_file
            ]
            rows = [
                (
                    posixpath.basename(path) + subpath,
                    entry.mtime,
                    entry.size,
                    folder + subpath,
                )
                for entry, subpath in file_entries
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_ENTRY_SCHEMA.names, row)) for row in rows], _ENTRY_SCHEMA
            )
