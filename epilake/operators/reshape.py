"""Helpers for unioning, reshaping and pivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry of ``column_types`` that is missing from ``df``."""
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in df.columns
        }
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, such as table or column names, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate_tables(
    tables: Mapping[str, DataFrame], **aggregates: Column
) -> DataFrame:
    """Aggregate several tables in one job, giving a row per ``table_name``.

    Each table is seeded with a row of nulls so that an empty one still appears; the aggregates must skip nulls.
    """
    unioned_df = union_with_label(tables)
    placeholder_df = create_literal_df(
        unioned_df.sparkSession, [(name,) for name in tables], "table_name string"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return union_all([unioned_df, placeholder_df]).groupBy("table_name").agg(*agg_exprs)


def pivot_means(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot to one row per ``index_col`` with non-null data and one column per label, averaging ``value_col``.

    Labels with no values still get a column, so the output schema does not depend on the data.
    """
    filtered_df = df.where(
        F.col(value_col).isNotNull() & F.col(pivot_col).isin(list(labels))
    )
    return (
        filtered_df.groupBy(index_col)
        .pivot(pivot_col, list(labels))
        .agg(F.avg(value_col))
        .orderBy(index_col)
    )
