"""Row selection: deduplication by key, top-k per group and deterministic previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.reshape import quote_identifier


def most_complete_query(table: str, key: str, columns: Sequence[str]) -> str:
    """Build SQL that selects the row with the fewest nulls per key, breaking ties by ascending values, nulls last.

    Returns SQL text so that views can reuse it. Using an aggregate deduplicates within each task before the shuffle.
    """
    quoted_cols = [quote_identifier(column) for column in columns]
    null_count = " + ".join(f"int({name} IS NULL)" for name in quoted_cols)
    tiebreakers = ", ".join(f"{name} IS NULL, {name}" for name in quoted_cols)
    select_list = ", ".join(f"best.{name} AS {name}" for name in quoted_cols)
    subquery = f"SELECT {quote_identifier(key)}, min(struct({null_count}, {tiebreakers})) AS best FROM {table} GROUP BY {quote_identifier(key)}"
    return f"SELECT {quote_identifier(key)}, {select_list} FROM ({subquery})"


def deduplicate_by_completeness(df: DataFrame, key: str) -> DataFrame:
    """Keep the most complete row for each key, as defined by ``most_complete_query``."""
    value_cols = [column for column in df.columns if column != key]
    return df.sparkSession.sql(most_complete_query("{rows}", key, value_cols), rows=df)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, comparing ``version_cols`` in order."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_best")
    )
    return latest_df.select(*keys, "_best.*").select(*df.columns)


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank_no``.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group. This optimisation
    only applies up to a configured threshold, so a larger ``k`` raises ``ValueError``.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to rank {k} rows per group")
    ranked_df = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank_no") <= k)


def preview(df: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` and then all other columns for a deterministic result."""
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in order_by),
    ]
    return df.orderBy(
        *(F.asc_nulls_last(quote_identifier(column)) for column in sort_cols)
    ).limit(n)
