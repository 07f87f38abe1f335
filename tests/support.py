"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from epilake.definitions import definition
from epilake.operators.reshape import create_literal_df


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, definition(name))


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples, preserving their order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that the rows match in any order, with a small float tolerance for differences in summation order."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            is_close = len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            )
            assert is_close, f"Found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table):
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual_table, expected)


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, schema: str = "x string"
) -> list:
    """Evaluate an expression for each input: a tuple matching ``schema``, or a scalar for a single-column schema."""
    df = create_literal_df(
        spark, [item if isinstance(item, tuple) else (item,) for item in inputs], schema
    )
    return [value for (value,) in df.coalesce(1).select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def watching_writes(watch: Callable[[str], object]) -> Iterator[None]:
    """Call ``watch`` with the physical plan of each DataFrame written as Parquet within the context."""
    original_write = DataFrameWriter.parquet

    def intercept_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        watch(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", intercept_write):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
