"""Bronze layer: landed files and feed responses, staged as Parquet and loaded with sanitised names and basic types."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from epilake.functions.dates import FIRST_PLAUSIBLE_DAY, LAST_PLAUSIBLE_DAY, repair_date
from epilake.functions.headers import bronze_names
from epilake.functions.numbers import is_decimal_text, nan_to_null, number_from_text
from epilake.operators.reshape import quote_identifier
from epilake.session import run_concurrently, map_concurrently
from epilake.sources import xlsx
from epilake.sources.feed import parse_country_records, find_unusable_payloads
from epilake.sources.landing import (
    NoInputError,
    get_accepted_files,
    classify_files,
    read_drops,
)
from epilake.sources.records import (
    column_names,
    kind_at,
    read_records,
    value_at,
    value_by_name,
)
from epilake.sources.tables import TableFolder
from epilake.storage.layers import Layer, is_identifier
from epilake.storage.scratch import materialize

FEED_TABLE = "country_meta"
FEED_REJECTS_TABLE = "country_payloads_unusable"
LOADED_FILES_TABLE = "loaded_files"

# The column that date repair applies to, and the placeholder for tables whose files have no columns.
DATE_COLUMN = "DATE"
PLACEHOLDER_COLUMN = "_RAW"

# Repaired dates outside these bounds become null.
DateBounds = tuple[date, date]
DATE_BOUNDS = (FIRST_PLAUSIBLE_DAY, LAST_PLAUSIBLE_DAY)

# Explicit schema of the cases table.
CASE_COLUMNS = {
    "iso_code": "string",
    "continent": "string",
    "location": "string",
    "date": "string",
    "total_cases": "double",
    "new_cases": "double",
    "new_cases_smoothed": "double",
    "total_deaths": "double",
    "new_deaths": "double",
    "new_deaths_smoothed": "double",
    "total_cases_per_million": "double",
    "new_cases_per_million": "double",
    "new_cases_smoothed_per_million": "double",
    "total_deaths_per_million": "double",
    "new_deaths_per_million": "double",
    "new_deaths_smoothed_per_million": "double",
}

# Each non-null value sets one type flag. A column is a string unless it has no flags or just one of the first three.
_NUMBER, _TIME, _TRUTH, _OTHER = 1, 2, 4, 8
_TYPE_BY_BITMASK = {
    None: "double",
    _NUMBER: "double",
    _TIME: "timestamp_ntz",
    _TRUTH: "boolean",
}


def to_storage_name(table_name: str) -> str:
    """Return a table's lower-case storage name, sanitised because a file name may not be a safe directory name."""
    if is_identifier(table_name):
        return table_name.lower()
    slug = re.sub("[^a-z0-9]+", "_", table_name.lower()).strip("_") or "table"
    return f"{slug}_{hashlib.sha256(table_name.upper().encode()).hexdigest()[:8]}"


def get_metadata_layer(bronze: Layer) -> Layer:
    """Return the layer that tracks files loaded into bronze, kept separate to avoid name collisions with them."""
    return Layer(bronze.spark, f"{bronze.name}_files", f"{bronze.location}/_files")


def infer_schemas(records_df: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each table's schema from all values in all of its files. Only the schemas are collected to the driver."""
    position = F.col("position")
    value = value_at(position)
    type_flag = (
        F.when(value.isNull(), None)
        .when((kind_at(position) == xlsx.NUMBER) | is_decimal_text(value), _NUMBER)
        .when(kind_at(position) == xlsx.TIME, _TIME)
        .when(F.lower(value).isin("true", "false"), _TRUTH)
        .otherwise(_OTHER)
    )
    exploded_names = F.posexplode_outer(column_names()).alias("position", "name")
    cells_df = records_df.select("table_name", "values", "kinds", exploded_names)
    columns_df = cells_df.groupBy("table_name", "name").agg(
        F.min(position).alias("place"), F.bit_or(type_flag).alias("bits")
    )

    schemas: dict[str, dict[str, str]] = {}
    for column in sorted(
        columns_df.collect(),
        key=lambda row: (row.table_name, row.place or 0, row.name or ""),
    ):
        column_types = schemas.setdefault(column.table_name, {})
        if column.name is not None:
            column_types[column.name] = _TYPE_BY_BITMASK.get(column.bits, "string")
    return {
        table: column_types or {PLACEHOLDER_COLUMN: "string"}
        for table, column_types in schemas.items()
    }


def to_typed_table(
    records_df: DataFrame,
    column_types: Mapping[str, str],
    carry: Sequence[str] = (),
    bounds: DateBounds = DATE_BOUNDS,
) -> DataFrame:
    """Project records into typed columns, matched by name. Columns missing from a file are null for its records.

    Dates are repaired. Other values are cast directly, which is safe once ``infer_schemas`` has scanned them all.
    """

    def cast_column(name: str) -> Column:
        raw_value = F.col(quote_identifier(name))
        value = (
            repair_date(raw_value, *bounds)
            if name.upper() == DATE_COLUMN
            else raw_value.try_cast(column_types[name])
        )
        return value.alias(name)

    raw_cols = [value_by_name(name.upper()).alias(name) for name in column_types]
    return (
        records_df.filter(F.col("row_no").isNotNull())
        .select(*carry, *raw_cols)
        .select(*carry, *map(cast_column, column_types))
    )


def read_tables(
    landed_df: DataFrame, delimiter: str | None = None, bounds: DateBounds = DATE_BOUNDS
) -> dict[str, DataFrame]:
    """Return one typed table per file name, with bronze column names. Each file is decoded once, eagerly."""
    decoded_df = read_records(
        get_accepted_files(landed_df), delimiter, numbered=False
    ).drop("file_path", "header", "delimiter")
    records_df = materialize(decoded_df, "records", partition_by="table_name")
    return {
        table: to_typed_table(
            records_df.filter(F.col("table_name") == table), column_types, bounds=bounds
        )
        for table, column_types in infer_schemas(records_df).items()
    }


def read_table(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read a typed table from a CSV file, a workbook, or same-named files across drops (``landing/*/cases.*``)."""
    dir_pattern, _, file_pattern = path.rpartition("/")
    tables = read_tables(
        read_drops(spark, dir_pattern or ".", names=file_pattern), delimiter
    )
    if len(tables) > 1:
        raise ValueError(f"{path} matches files of several tables: {', '.join(tables)}")
    return next(iter(tables.values()))


def load_tables(
    tables: Mapping[str, DataFrame],
    landed_df: DataFrame,
    staging: TableFolder,
    bronze: Layer,
) -> dict[str, DataFrame]:
    """Stage the output of ``read_tables``, load each table into bronze from staging, and return the loaded tables.

    The source files in ``landed_df`` are recorded so that a stream over the same folders does not append them again.
    """

    def record_loaded_files() -> None:
        metadata_layer = get_metadata_layer(bronze)
        files_df = (
            classify_files(landed_df)
            .filter("accepted")
            .select("file_path", "table_name")
        )
        if metadata_layer.holds(LOADED_FILES_TABLE):
            files_df = files_df.union(
                metadata_layer.read(LOADED_FILES_TABLE).filter(
                    ~F.col("table_name").isin(list(tables))
                )
            )
        metadata_layer.replace(LOADED_FILES_TABLE, files_df)

    def stage_and_load(table: str) -> DataFrame:
        columns = tables[table].columns
        staged_df = staging.overwrite(
            to_storage_name(table), tables[table].toDF(*map(str.lower, columns))
        )
        return bronze.replace(to_storage_name(table), staged_df.toDF(*columns))

    loaded_dfs, _ = run_concurrently(
        bronze.spark,
        lambda: map_concurrently(bronze.spark, stage_and_load, tables),
        record_loaded_files,
    )
    return dict(zip(tables, loaded_dfs))


def ingest_files(
    landed_df: DataFrame,
    staging: TableFolder,
    bronze: Layer,
    bounds: DateBounds = DATE_BOUNDS,
) -> dict[str, DataFrame]:
    """Stage landed files, load them into bronze, and return the loaded tables by name.

    An unreadable file fails the job before any table is overwritten. Tables staged by earlier runs are not reloaded.
    """
    return load_tables(
        read_tables(landed_df, bounds=bounds), landed_df, staging, bronze
    )


def stage_with_schema(
    landed_df: DataFrame,
    table: str,
    column_types: Mapping[str, str],
    staging: TableFolder,
) -> DataFrame:
    """Stage one table's files in a single pass using an explicit schema, tagging each row with its ``file_path``."""
    records_df = read_records(
        get_accepted_files(landed_df).filter(F.col("table_name") == table.upper()),
        numbered=False,
    )
    raw_df = to_typed_table(
        records_df, dict.fromkeys(column_types, "string"), carry=["file_path"]
    )
    measures = [
        name for name, column_type in column_types.items() if column_type == "double"
    ]
    # Parse all measures in one loop: per-column checks would generate a method too large for the JVM to compile.
    parsed_df = raw_df.withColumn(
        "_numbers", F.transform(F.array(*measures), number_from_text)
    )
    typed_cols = [
        (
            F.col("_numbers")[measures.index(name)]
            if name in measures
            else F.col(name).try_cast(column_type)
        ).alias(name)
        for name, column_type in column_types.items()
    ]
    return staging.overwrite(
        to_storage_name(table), parsed_df.select("file_path", *typed_cols)
    )


def to_bronze_schema(staged_df: DataFrame) -> DataFrame:
    """Sanitise and upper-case column names, and normalise types to double, timestamp, boolean or string."""
    if not staged_df.columns:
        return staged_df.select(F.lit(None).cast("string").alias(PLACEHOLDER_COLUMN))
    columns = (
        staged_df.sparkSession.sql("VALUES (0)")
        .select(bronze_names(F.lit(staged_df.columns)))
        .first()[0]
    )
    return staged_df.select(*map(_cast_to_bronze_type, staged_df.schema)).toDF(*columns)


def load_staged(
    staging: TableFolder, bronze: Layer, tables: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Overwrite bronze tables from the given staged tables (default: all) and return them by upper-case name."""
    staged_tables = staging.names()
    missing_tables = [table for table in tables or () if table not in staged_tables]
    if missing_tables or not staged_tables:
        raise NoInputError(
            f"Nothing is staged in {staging.location} for {', '.join(missing_tables) or 'any table'}"
        )

    def load_table(table: str) -> tuple[str, DataFrame]:
        return table.upper(), bronze.replace(
            to_storage_name(table), to_bronze_schema(staging.read(table))
        )

    return dict(map_concurrently(bronze.spark, load_table, tables or staged_tables))


def ingest_feed(
    payloads_df: DataFrame, staging: TableFolder, bronze: Layer
) -> DataFrame:
    """Stage, load and return the flattened country records. Unusable responses are written to a rejects table."""
    staged_df, _ = run_concurrently(
        bronze.spark,
        lambda: staging.overwrite(
            FEED_TABLE,
            parse_country_records(payloads_df).drop("fetched_at", "record_no"),
        ),
        lambda: bronze.replace(FEED_REJECTS_TABLE, find_unusable_payloads(payloads_df)),
    )
    return bronze.replace(FEED_TABLE, staged_df)


def _cast_to_bronze_type(stored: StructField) -> Column:
    value = F.col(quote_identifier(stored.name))
    if isinstance(stored.dataType, NumericType):
        return nan_to_null(value.cast("double"))
    if isinstance(stored.dataType, (BooleanType, TimestampNTZType, TimestampType)):
        return value
    return value.cast("string")
