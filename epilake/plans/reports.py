"""Summary statistics for the tables written by the layer builds. Every table is included, even if it is empty."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import total
from epilake.operators.reshape import (
    aggregate_tables,
    create_literal_df,
    quote_identifier,
    union_with_label,
)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as ``n_rows``."""
    indicator_dfs = {
        name: df.select(F.lit(1).alias("one")) for name, df in tables.items()
    }
    return aggregate_tables(indicator_dfs, n_rows=total("one"))


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct ISO code count and date range. Dates are null for dimension tables."""

    def select_keys(df: DataFrame) -> DataFrame:
        date_col = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
        return df.select("iso_code", date_col.alias("date"), F.lit(1).alias("one"))

    return aggregate_tables(
        {name: select_keys(df) for name, df in tables.items()},
        n_rows=total("one"),
        n_codes=F.count_distinct("iso_code"),
        first_date=F.min("date"),
        last_date=F.max("date"),
    )


def summarize_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, name, type and null count of each bronze column, along with its table's row count."""

    def count_non_nulls(df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(
            f"count({quote_identifier(column)})" for column in df.columns
        )
        return df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS filled")

    counts_df = union_with_label(
        {name: count_non_nulls(df) for name, df in tables.items()}
    )
    column_metadata = [
        (name, position, field.name, field.dataType.typeName().removesuffix("_ntz"))
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    schema = "table_name string, column_no int, column_name string, bronze_type string"
    metadata_df = create_literal_df(counts_df.sparkSession, column_metadata, schema)
    n_nulls = F.col("n_rows") - F.element_at("filled", F.col("column_no"))
    return metadata_df.join(counts_df, "table_name").select(
        *metadata_df.columns, "n_rows", n_nulls.alias("n_nulls")
    )
