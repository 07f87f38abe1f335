"""Discover landed files, select those to ingest, and detect their formats.

All readers take a DataFrame with ``file_path`` (``drop/name``), ``modified_at`` and ``content``. It is loaded either
from files in drop folders or from an archive table that holds many small files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.sources.listing import list_drops, read_file_heads, input_file_path
from epilake.sources.tables import TableFolder
from epilake.storage import files
from epilake.storage.scratch import materialize

ARCHIVE_TABLE = "landed_files"

# Accepted extensions (all lowercase or all uppercase) and the magic bytes that identify a workbook.
TEXT_EXTENSIONS = ("csv", "CSV")
WORKBOOK_EXTENSIONS = ("xlsx", "XLSX", "xls", "XLS")
ZIP_SIGNATURE = b"PK\x03\x04"

# Files above this size are never loaded whole: text is read by input split, and workbooks are unzipped in place.
LARGE_FILE_BYTES = 64 * 2**20

# Number of leading bytes read from a large file to detect its format, delimiter and header.
HEAD_BYTES = 2**20

_DROP_FILE_PATTERN = r"^[^/]*/([^./][^/]*)\.([^./]+)\z"
_HIDDEN_PATH_PATTERN = "(^|/)[._]|:"


class NoInputError(ValueError):
    """Raised when a load finds no input, usually because of an incorrect path."""


def read_drops(
    spark: SparkSession,
    folder_glob: str,
    names: str = "*",
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read files matching the glob ``names`` from a drop folder, or from a folder glob such as ``landing/*``.

    Rejected files are never opened and have null ``content``. For files larger than ``large_bytes``, ``content``
    holds only the leading bytes and ``large_source`` points to the full file.
    """
    folder_glob = files.qualify_path(spark, folder_glob)
    roots = [folder_glob] if files.expand_glob(spark, folder_glob) else []
    return _load(
        list_drops(spark, folder_glob, names),
        roots,
        _folder_depth(folder_glob),
        names,
        large_bytes,
    )


def read_listed_files(
    listing: DataFrame, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read one batch of ``list_drops`` rows as ``read_drops`` would. Collects the file locations to the driver."""
    locations = [
        file.location
        for file in listing.filter(_uses_spark_reader(large_bytes))
        .select("location")
        .collect()
    ]
    return _load(
        listing, list(map(files.literal_path, locations)), None, "*", large_bytes
    )


def has_archive(spark: SparkSession, location: str) -> bool:
    """Return whether a location stores its landed files in an archive table instead of drop folders."""
    return files.exists(spark, TableFolder(spark, location).path(ARCHIVE_TABLE))


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read landed files from the location's archive table if it exists, otherwise from its drop folders."""
    if has_archive(spark, location):
        return TableFolder(spark, location).read(ARCHIVE_TABLE)
    return read_drops(spark, f"{location}/*")


def read_landing_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Like ``read_landing``, but add ``size_bytes`` and read at most the magic bytes of files in drop folders."""
    if has_archive(spark, location):
        return read_landing(spark, location).withColumn(
            "size_bytes", F.octet_length("content").cast("long")
        )
    read_options = {
        "head_bytes": F.when(has_workbook_extension(), len(ZIP_SIGNATURE)),
        "unhide": F.lit(False),
    }
    return read_file_heads(list_drops(spark, f"{location}/*").withColumns(read_options))


def is_accepted() -> Column:
    """Check whether a file is directly inside its drop folder, is not hidden and has a supported extension."""
    return _extension().isin(*TEXT_EXTENSIONS, *WORKBOOK_EXTENSIONS)


def has_workbook_extension() -> Column:
    """Check whether a file is accepted and has a workbook extension."""
    return _extension().isin(*WORKBOOK_EXTENSIONS)


def classify_files(landed_files: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag, plus ``table_name`` and ``file_format`` for accepted files.

    A file with a workbook extension but no ZIP signature is classified as text.
    """
    is_workbook = has_workbook_extension() & F.startswith(
        "content", F.lit(ZIP_SIGNATURE)
    )
    columns = {
        "accepted": is_accepted(),
        "table_name": F.when(
            is_accepted(), F.upper(F.regexp_extract("file_path", _DROP_FILE_PATTERN, 1))
        ),
        "file_format": F.when(is_workbook, "workbook").when(is_accepted(), "text"),
    }
    if "large_source" not in landed_files.columns:
        columns["large_source"] = F.lit(None).cast("string")
    return landed_files.withColumns(columns)


def discover_files(landed_files: DataFrame) -> DataFrame:
    """Classify the files, raising ``NoInputError`` if none are accepted."""
    classified = classify_files(landed_files)
    if classified.filter("accepted").isEmpty():
        raise NoInputError(
            "None of the landed files is a CSV file or workbook directly inside a drop folder"
        )
    return classified


def get_accepted_files(landed_files: DataFrame) -> DataFrame:
    """Return the accepted files, raising ``NoInputError`` if there are none."""
    return discover_files(landed_files).filter("accepted")


def _extension() -> Column:
    return F.regexp_extract("file_path", _DROP_FILE_PATTERN, 2)


def _folder_depth(folder_uri: str) -> int:
    """Count the parent directories in a fully qualified folder URI."""
    return folder_uri.partition(":")[2].removeprefix("//").count("/") - 1


def _uses_spark_reader(large_bytes: int) -> Column:
    """Check whether a file should be loaded with Spark's ``binaryFile`` reader."""
    is_visible = ~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    return is_accepted() & is_visible & F.col("size_bytes").between(1, large_bytes)


def _load(
    listing: DataFrame,
    roots: Sequence[str],
    depth: int | None,
    names: str,
    large_bytes: int,
) -> DataFrame:
    """Scan eligible files under ``roots`` with the ``binaryFile`` reader and union them with the rest of the listing.

    ``depth`` is the number of parent directories above the drop folders. If it is None, ``roots`` are file paths.
    """
    spark = listing.sparkSession
    large_bytes = min(
        large_bytes, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    is_hidden = F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    is_large = F.col("size_bytes") > F.when(
        is_hidden, min(large_bytes, HEAD_BYTES)
    ).otherwise(large_bytes)
    read_options = {
        "head_bytes": F.when(is_accepted(), HEAD_BYTES),
        "unhide": is_large & is_hidden,
    }
    unscanned = read_file_heads(
        listing.filter(~_uses_spark_reader(large_bytes)).withColumns(read_options)
    )
    large_source = F.when(is_accepted() & is_large, F.col("location")).alias(
        "large_source"
    )
    unscanned = materialize(
        unscanned.select("file_path", "modified_at", "content", large_source),
        "unscanned_files",
    )
    if not roots:
        return unscanned

    # Spark applies file metadata filters before opening files, so files excluded by name or size are never read.
    prefix_pattern = "(?s)^.*/(?=[^/]*/)" if depth is None else f"^/([^/]*/){{{depth}}}"
    scanned = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=names)
        .load(list(roots))
    )
    scanned = scanned.select(
        F.regexp_replace(input_file_path(), prefix_pattern, "").alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
        "content",
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    return (
        scanned.filter(_uses_spark_reader(large_bytes))
        .drop("size_bytes")
        .unionByName(unscanned, allowMissingColumns=True)
    )
