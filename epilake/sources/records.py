"""Parse landed files into a common record schema, regardless of format, delimiter or columns.

Text files and single-column workbooks are both treated as a column of lines that is then split into fields. Work
that depends only on the header runs once per file or block. Headers and rows use the outer explode variants,
because for the non-outer ones Spark infers a filter that would parse every file a second time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import delimited
from epilake.functions.headers import bronze_names, staged_name
from epilake.operators.joins import broadcast_if_small, join_skewed
from epilake.operators.reshape import union_all
from epilake.sources import xlsx
from epilake.sources.large_text import read_text_blocks
from epilake.sources.workbooks import (
    read_workbook_blocks,
    text_files_as_blocks,
    read_workbook_headers,
)
from epilake.storage.scratch import materialize

# Maximum rows per block after a file has been split into records.
BLOCK_ROWS = 5_000

_LAYOUT_COLUMNS = ("file_path", "table_name", "delimiter", "header", "names")
_MAX_SLICE_LENGTH = 2**30


def read_records(
    files_df: DataFrame,
    delimiter: str | None = None,
    keep_overlong: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Return one row per retained record of the accepted files. ``delimiter`` overrides detection for text files.

    ``values`` holds the field strings in column order, ``kinds`` the workbook cell types, and ``header`` the raw
    headers. ``names`` holds the comma-joined bronze names, as a string is far cheaper to repeat than an array.

    A row with a null ``row_no`` is a header placeholder that keeps files without records in the output.
    Numbering the records of large text files requires an extra pass; set ``numbered=False`` to skip it.
    """
    return _explode_records(
        _read_blocks(
            files_df,
            [read_workbook_blocks(files_df)],
            delimiter,
            keep_overlong,
            numbered,
        )
    )


def column_names() -> Column:
    """Return a record's bronze column names as an array."""
    return F.array_remove(F.split("names", ","), "")


def value_by_name(bronze_name: str) -> Column:
    """Return a record's value for the named column, or null if the value or the column is missing."""
    return value_at(F.find_in_set(F.lit(bronze_name), "names") - 1)


def value_at(position: Column) -> Column:
    """Return a record's value at a zero-based column position, or null if missing or out of range."""
    return F.get("values", position)


def kind_at(position: Column) -> Column:
    """Return the cell type code at a zero-based column position. Delimited fields are always text."""
    return F.coalesce(F.substring("kinds", position + 1, 1), F.lit(xlsx.TEXT))


def read_delimited_fields(files_df: DataFrame) -> DataFrame:
    """Read text files as one row per valid record and header column."""
    return _explode_fields(_explode_records(_read_blocks(files_df)))


def read_embedded_fields(files_df: DataFrame) -> DataFrame:
    """Read delimited text embedded in single-column workbooks as one row per valid record and header column."""
    single_column_df = read_workbook_blocks(files_df).filter(F.size("header") == 1)
    embedded_df = _split_text_into_rows(_detect_header(single_column_df)).filter(
        F.col("delimiter").isNotNull()
    )
    return _explode_fields(_explode_records(embedded_df))


def read_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per non-null workbook cell, with a value column per type. Delimited text is not split."""
    blocks_df = _split_text_into_rows(
        _detect_header(read_workbook_blocks(files_df), unglue=False)
    )
    exploded_header = F.posexplode_outer("header").alias("position", "title")
    cells_df = _explode_records(blocks_df).select(
        "file_path", "row_no", "values", "kinds", exploded_header
    )
    value = value_at(F.col("position"))
    kind = kind_at(F.col("position"))
    return cells_df.filter(value.isNotNull()).select(
        "file_path",
        "row_no",
        (F.col("position") + 1).alias("column_no"),
        F.col("title").alias("header"),
        F.when(kind == xlsx.TEXT, value).alias("text_value"),
        F.when(kind == xlsx.NUMBER, value.try_cast("double")).alias("number_value"),
        F.when(kind == xlsx.BOOLEAN, value == "true").alias("boolean_value"),
        F.when(kind == xlsx.TIME, value.cast("timestamp_ntz")).alias("time_value"),
    )


def read_header_names(files_df: DataFrame) -> DataFrame:
    """Return one row per header column of the accepted files, with its staging and bronze names."""
    return _read_header_columns(files_df).drop("table_name")


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """Report file counts with and without each table's bronze columns, plus spelling counts and position ranges.

    A column present in only a few files often indicates a rename, which ingestion loads alongside the original.
    """
    by_column = _read_header_columns(files_df).groupBy(
        "table_name", F.col("bronze_name").alias("column_name")
    )
    stats_df = by_column.agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("column_no") == 1).alias("n_files_begun"),
        F.count_distinct("header").alias("n_spellings"),
        F.min("column_no").alias("first_position"),
        F.max("column_no").alias("last_position"),
    )
    # Every file has exactly one first column, so these counts sum to the table's file count.
    total_files = F.sum("n_files_begun").over(Window.partitionBy("table_name"))
    n_files_without = (total_files - F.col("n_files")).alias("n_files_without")
    metrics = [
        "n_files",
        n_files_without,
        "n_spellings",
        "first_position",
        "last_position",
    ]
    return stats_df.select("table_name", "column_name", *metrics)


def find_skipped_records(files_df: DataFrame) -> DataFrame:
    """Return the raw records that ingestion drops for having more fields than their header.

    ``record_no`` counts all of a file's records after the header, including skipped ones.
    """
    exploded_rows = F.posexplode_outer("rows").alias("offset", "row")
    record = _row_to_line(F.col("row"))
    return (
        _read_blocks(files_df, [read_workbook_blocks(files_df)], keep_overlong=True)
        .select(
            "file_path",
            "delimiter",
            "first_row",
            F.size("header").alias("n_columns"),
            exploded_rows,
        )
        .select(
            "file_path",
            (F.col("first_row") + F.col("offset")).alias("record_no"),
            "n_columns",
            F.array_size(delimited.split_fields(record, F.col("delimiter"))).alias(
                "n_fields"
            ),
            record.alias("record"),
        )
        .filter("n_fields > n_columns")
    )


def _read_header_columns(files_df: DataFrame) -> DataFrame:
    exploded_header = F.posexplode_outer("header").alias("position", "title")
    return (
        _detect_header(
            text_files_as_blocks(files_df).unionByName(read_workbook_headers(files_df))
        )
        .withColumn("names", column_names())
        .select("file_path", "table_name", "names", exploded_header)
        .filter(F.col("position").isNotNull())
        .select(
            "file_path",
            "table_name",
            (F.col("position") + 1).alias("column_no"),
            F.col("title").alias("header"),
            staged_name(F.col("title")).alias("staged_name"),
            F.get("names", "position").alias("bronze_name"),
        )
    )


def _read_blocks(
    files_df: DataFrame,
    sheet_dfs: Sequence[DataFrame] = (),
    delimiter: str | None = None,
    keep_overlong: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Parse text files and ``sheet_dfs`` into row blocks. A large file's layout is inferred from its first bytes."""
    if delimiter not in (None, *delimited.DELIMITERS):
        raise ValueError(f"The delimiter must be one of {delimited.DELIMITERS}")
    loaded_df = union_all(
        [text_files_as_blocks(files_df.filter("large_source IS NULL")), *sheet_dfs]
    )
    blocks_df = _split_text_into_rows(
        _detect_header(loaded_df, delimiter), keep_overlong
    )
    large_files_df = files_df.filter(
        "large_source IS NOT NULL AND file_format = 'text'"
    )
    # Collecting one path per large file is safe: Spark's readers need that list on the driver anyway.
    source_paths = [
        file.large_source for file in large_files_df.select("large_source").collect()
    ]
    if not source_paths:
        return blocks_df

    layouts_df = _detect_header(text_files_as_blocks(large_files_df), delimiter).drop(
        "text"
    )
    layouts_df = materialize(
        layouts_df.join(
            large_files_df.select("file_path", "large_source"), "file_path"
        ),
        "layouts",
    )
    text_df = read_text_blocks(layouts_df, source_paths).join(
        broadcast_if_small(layouts_df), "file_path"
    )
    large_blocks_df = _split_text_into_rows(
        text_df, keep_overlong, has_header=F.col("block_no") == 0
    )
    return union_all(
        [blocks_df, _with_row_offsets(large_blocks_df) if numbered else large_blocks_df]
    ).select(*blocks_df.columns)


def _with_row_offsets(blocks_df: DataFrame) -> DataFrame:
    """Set ``first_row`` to each block's starting row number within its file."""
    materialized_df = materialize(
        blocks_df.drop("first_row").withColumn("n_rows", F.size("rows")), "blocks"
    )
    row_offset = F.sum("n_rows").over(
        Window.partitionBy("file_path").orderBy("block_no")
    ) - F.col("n_rows")
    join_keys = ["file_path", "block_no"]
    return join_skewed(
        materialized_df,
        materialized_df.select(*join_keys, (row_offset + 1).alias("first_row")),
        join_keys,
    )


def _detect_header(
    blocks_df: DataFrame, delimiter_override: str | None = None, unglue: bool = True
) -> DataFrame:
    """Add each block's ``delimiter`` (null for a regular sheet), parsed ``header`` and bronze ``names``."""
    text, delimiter, header = map(F.col, ("text", "delimiter", "header"))

    cell_values = F.array_compact(
        F.transform("rows", lambda row: delimited.missing_to_null(_row_to_line(row)))
    )
    cell_delimiter = delimited.find_preferred_delimiter(
        F.concat_ws("", header[0], F.get(cell_values, 0))
    )
    text_delimiter = (
        F.lit(delimiter_override)
        if delimiter_override
        else delimited.sniff_delimiter(text)
    )
    resolved_delimiter = F.when(text.isNotNull(), text_delimiter).when(
        F.lit(unglue) & (F.size(header) == 1), cell_delimiter
    )

    header_line = F.when(
        text.isNotNull(), delimited.first_record(text, delimiter)
    ).otherwise(header[0])
    parsed_header = F.when(
        delimiter.isNotNull(), delimited.split_fields(header_line, delimiter)
    ).otherwise(header)
    return (
        blocks_df.withColumn(
            "text", delimited.decode_text(F.col("content"), F.col("file_path"))
        )
        .withColumn("delimiter", resolved_delimiter)
        .withColumn("header", parsed_header)
        .withColumn("names", F.array_join(bronze_names(header), ","))
        .drop("content")
    )


def _split_text_into_rows(
    blocks_df: DataFrame, keep_overlong: bool = False, has_header: Column | bool = True
) -> DataFrame:
    """Split ``text`` into ``rows`` of one line each, by default dropping lines with more fields than the header."""
    text = F.col("text")
    delimiter = F.col("delimiter")
    rows = F.col("rows")
    max_fields = F.lit(_MAX_SLICE_LENGTH) if keep_overlong else F.size("header")

    def is_valid_row(row: Column) -> Column:
        return (_row_to_line(row) != "") & (
            F.size(delimited.split_fields(_row_to_line(row), delimiter)) <= max_fields
        )

    lines = F.slice(
        delimited.extract_valid_records(text, delimiter, max_fields),
        1 + F.lit(has_header).cast("int"),
        _MAX_SLICE_LENGTH,
    )
    valid_rows = (
        F.when(text != "", F.transform(lines, _line_to_row))
        .when(delimiter.isNotNull(), F.filter(rows, is_valid_row))
        .otherwise(rows)
    )
    return blocks_df.withColumn("rows", valid_rows).drop("text")


def _rebalance_blocks(blocks_df: DataFrame) -> DataFrame:
    """Split large blocks, such as whole text files, into smaller ones and rebalance them across partitions.

    Finding record boundaries is cheap, but parsing and writing records is expensive and must not run in a single task.
    """

    def slice_block(offset: Column) -> Column:
        rows = F.slice("rows", offset + 1, BLOCK_ROWS)
        return F.struct(
            (F.col("first_row") + offset).alias("first_row"), rows.alias("rows")
        )

    offsets = F.sequence(
        F.lit(0), F.greatest(F.array_size("rows") - 1, F.lit(0)), F.lit(BLOCK_ROWS)
    )
    return blocks_df.select(
        *_LAYOUT_COLUMNS, F.inline_outer(F.transform(offsets, slice_block))
    ).hint("rebalance")


def _explode_records(blocks_df: DataFrame) -> DataFrame:
    row, delimiter = F.col("row"), F.col("delimiter")
    raw_values = F.when(delimiter.isNull(), row["values"]).otherwise(
        delimited.split_fields(_row_to_line(row), delimiter)
    )
    rows_df = _rebalance_blocks(blocks_df).select(
        *_LAYOUT_COLUMNS, "first_row", F.posexplode_outer("rows").alias("offset", "row")
    )
    return rows_df.select(
        *_LAYOUT_COLUMNS,
        (F.col("first_row") + F.col("offset")).alias("row_no"),
        F.transform(raw_values, delimited.missing_to_null).alias("values"),
        "row.kinds",
    )


def _explode_fields(records_df: DataFrame) -> DataFrame:
    exploded_header = F.posexplode_outer("header").alias("position", "title")
    fields_df = records_df.filter(F.col("row_no").isNotNull()).select(
        "file_path", "row_no", "delimiter", "values", exploded_header
    )
    return fields_df.select(
        "file_path",
        "row_no",
        (F.col("position") + 1).alias("column_no"),
        F.col("title").alias("header"),
        "delimiter",
        value_at(F.col("position")).alias("value"),
    )


def _row_to_line(row: Column) -> Column:
    return F.get(row["values"], 0)


def _line_to_row(line: Column) -> Column:
    return F.struct(
        F.array(line).alias("values"), F.lit(None).cast("string").alias("kinds")
    )
