"""Queries for each ingestion step. For files, ``data_dir`` holds a ``landed_files`` table or landing directories."""

from pyspark.sql import DataFrame, SparkSession

from epilake.sources import feed, records
from epilake.sources.landing import (
    get_accepted_files,
    discover_files,
    read_landing_metadata,
    read_landing,
)
from epilake.sources.tables import TableFolder


def discover_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its acceptance status, target table and detected format."""
    files_df = discover_files(read_landing_metadata(spark, data_dir))
    return files_df.select(
        "file_path", "size_bytes", "accepted", "table_name", "file_format"
    )


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text files as one row per field, skipping records with too many fields and padding those with too few."""
    return records.read_delimited_fields(
        get_accepted_files(read_landing(spark, data_dir))
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every workbook as typed cells."""
    return records.read_workbook_cells(
        get_accepted_files(read_landing(spark, data_dir))
    )


def split_glued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delimited text embedded in single-column workbooks into fields."""
    return records.read_embedded_fields(
        get_accepted_files(read_landing(spark, data_dir))
    )


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's raw headers to sanitized column names."""
    return records.read_header_names(get_accepted_files(read_landing(spark, data_dir)))


def landed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each bronze column, how many of its table's files are missing it and how its header varies."""
    return records.detect_header_drift(
        get_accepted_files(read_landing(spark, data_dir))
    )


def skipped_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records skipped for having too many fields, so they can be reported to their publishers."""
    return records.find_skipped_records(
        get_accepted_files(read_landing(spark, data_dir))
    )


def unusable_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List metadata feed responses that produced no records, with the reason for each."""
    return feed.find_unusable_payloads(
        TableFolder(spark, data_dir).read(feed.PAYLOAD_TABLE)
    )
