"""File operations not covered by the DataFrame API, for any file system Spark can access."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _make_folder(spark: SparkSession, location: str):
    """Create a directory, raising if it already exists so that the caller owns all of its contents."""
    file_system, path = _get_fs_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return file_system, path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI. The catalog would resolve a relative path against its own directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs of the files and directories matching a glob."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob to an anchored regular expression that matches entire names."""
    return rf"(?s)^(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern).compiled().pattern()})\z"


def arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for executor tasks that have no Spark session."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(//[^/]*)?(.*)", location
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return file_system, root.rstrip("/") + path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON file."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file. Return ``None`` if it is missing or malformed, e.g. truncated by a failed write."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def make_application_folder(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, path = _make_folder(spark, location)
    file_system.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a new directory that is deleted when the context exits."""
    file_system, path = _make_folder(spark, location)
    try:
        yield location
    finally:
        file_system.delete(path, True)
