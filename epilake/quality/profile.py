"""Data profiling for any set of named tables.

Each statistic runs as one job, regardless of the number of tables and columns. Counts, moments and sketches are
partially aggregated within each task. Only frequencies and exact quartiles require unpivoting to long format.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from epilake.functions.aggregates import total
from epilake.functions.dates import epoch_seconds_to_timestamp, micros_since_1970
from epilake.functions.numbers import (
    WIDE_INTEGER,
    floor_divide,
    nan_to_null,
    safe_double,
)
from epilake.operators.quantiles import histogram, quantile_neighbours
from epilake.operators.ranking import preview
from epilake.operators.reshape import (
    aggregate_tables,
    create_literal_df,
    quote_identifier,
    union_all,
)
from epilake.session import map_concurrently
from epilake.storage.layers import Layer

Tables = Mapping[str, DataFrame]

PROFILE_TABLE = "source_profile"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_COLUMN_KEY = ["table_name", "column_name"]
_COUNT_AGGREGATES = {"n_values": ("count({0})", "sum")}
_MIN_MAX_AGGREGATES = {
    "min_value": ("min({0})", "min"),
    "max_value": ("max({0})", "max"),
}
_TASKS_PER_MERGE = 256

# Column types each statistic applies to. The first type also determines the schema of an empty result.
_ALL_TYPES = (StringType, DataType)
_STRING_TYPES = (StringType,)
_NUMERIC_TYPES = (DoubleType, NumericType)
_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)


@dataclass(frozen=True)
class _Columns:
    """The columns of some types in several tables. Each of the ``parts`` has its columns named by ``column_id``."""

    described: DataFrame
    parts: list[DataFrame]

    @classmethod
    def of(
        cls,
        tables: Tables,
        types: tuple[type, ...],
        convert: Callable[[Column, DataType], Column],
    ) -> "_Columns":
        spark = next(iter(tables.values())).sparkSession
        metadata = []
        projections = []
        for name, df in tables.items():
            selected = []
            for position, field in enumerate(df.schema, 1):
                if isinstance(field.dataType, types):
                    selected.append(
                        convert(
                            F.col(quote_identifier(field.name)), field.dataType
                        ).alias(str(len(metadata)))
                    )
                    metadata.append(
                        (
                            len(metadata),
                            name,
                            field.name,
                            position,
                            field.dataType.simpleString(),
                        )
                    )
            if selected:
                projections.append(df.select(*selected))
        schema = "column_id int, table_name string, column_name string, column_no int, data_type string"
        placeholder = convert(F.lit(None).cast(types[0]()), types[0]()).alias("0")
        return cls(
            create_literal_df(spark, metadata, schema),
            projections or [spark.range(0).select(placeholder)],
        )

    def values(self) -> DataFrame:
        """Unpivot all non-null values into ``column_id`` and ``value`` columns."""
        return union_all(
            _explode_by_column(df.select(_map_columns_to_array("{0}", df)), df)
            for df in self.parts
        ).dropna()

    def summarize(self, **aggregates: tuple[str, str]) -> DataFrame:
        """Return one row per column. Each aggregate pairs a SQL template over column ``{0}`` with a merge function.

        Partial results are first merged in bounded groups of tasks, so no task receives a sketch from every other.
        """
        partial_template = f"struct({', '.join(f'{aggregate} AS {name}' for name, (aggregate, _) in aggregates.items())})"
        merge_group = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        partials = union_all(
            _explode_by_column(
                df.withColumn("team", merge_group)
                .groupBy("team")
                .agg(_map_columns_to_array(partial_template, df)),
                df,
            )
            for df in self.parts
        )
        merge_exprs = [
            F.expr(f"{merge}(value.{name}) AS {name}")
            for name, (_, merge) in aggregates.items()
        ]
        return partials.groupBy("column_id").agg(*merge_exprs)

    def report(self, stats: DataFrame, *columns: Column | str) -> DataFrame:
        """Label statistics by table and column name. Columns without statistics are kept, with counts of 0."""
        filled_counts = {
            name: F.coalesce(name, F.lit(0))
            for name in stats.columns
            if name.startswith("n_")
        }
        return (
            self.described.join(stats, "column_id", "left")
            .withColumns(filled_counts)
            .select(*_COLUMN_KEY, *columns)
        )


def _map_columns_to_array(template: str, df: DataFrame) -> Column:
    """Apply a SQL template to each column and return the results as an array named ``items``."""
    return F.expr(
        f"array({', '.join(template.format(quote_identifier(name)) for name in df.columns)}) AS items"
    )


def _explode_by_column(arrays: DataFrame, projection: DataFrame) -> DataFrame:
    """Explode ``items``. A projection's column IDs are consecutive, so array position determines ``column_id``."""
    exploded = arrays.select(F.posexplode_outer("items").alias("place", "value"))
    return exploded.select(
        (F.col("place") + int(projection.columns[0])).alias("column_id"), "value"
    )


def profile_shape(tables: Tables) -> DataFrame:
    """Count rows, columns and duplicate rows per table. Nulls compare equal, and NaN is treated as null."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        columns = [
            _normalize_missing(F.col(quote_identifier(field.name)), field.dataType)
            for field in df.schema
        ]
        return df.groupBy(*columns).agg(F.count("*").alias("_copies")).select("_copies")

    counts = aggregate_tables(
        {name: count_occurrences(df) for name, df in tables.items()},
        n_rows=total("_copies"),
        n_duplicates=total("_copies") - F.count("_copies"),
    )
    column_counts = F.create_map(
        *(
            F.lit(item)
            for name, df in tables.items()
            for item in (name, len(df.columns))
        )
    )
    return counts.select(
        "table_name",
        "n_rows",
        column_counts[F.col("table_name")].alias("n_columns"),
        "n_duplicates",
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, data type and missing value count (null or NaN)."""
    columns = _Columns.of(tables, _ALL_TYPES, _normalize_missing)
    stats = columns.summarize(n_missing=("count(*) - count({0})", "sum"))
    return columns.report(stats, "column_no", "data_type", "n_missing")


def describe_numeric(tables: Tables) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    numeric_columns = _Columns.of(tables, _NUMERIC_TYPES, safe_double)
    values = numeric_columns.values()
    buckets = _histogram(
        values, F.sum("value").alias("sum"), F.var_pop("value").alias("variance")
    )

    # A column's total sum of squares is the within-bucket plus the between-bucket sum of squares.
    n = F.col("n")
    column_window = Window.partitionBy("column_id")
    mean_diff = F.col("sum") / n - F.sum("sum").over(column_window) / F.sum(n).over(
        column_window
    )
    stats = _with_quartiles(
        values,
        buckets.withColumn("squares", n * (F.col("variance") + mean_diff * mean_diff)),
        (F.sum("sum") / F.sum(n)).alias("mean"),
        F.sqrt(F.try_divide(F.sum("squares"), F.sum(n) - 1)).alias("stddev"),
    )
    quartiles = [
        F.expr(f"{q}.lower + ({q}.upper - {q}.lower) * {q}.weight AS {q}")
        for q in QUARTILES
    ]
    return numeric_columns.report(
        stats, "n_values", "mean", "stddev", "min_value", *quartiles, "max_value"
    )


def approx_describe_numeric(tables: Tables, sketch_size: int = 8_192) -> DataFrame:
    """Compute count, min, max and approximate quartiles in one scan. The default rank error is about 0.04%."""
    numeric_columns = _Columns.of(tables, _NUMERIC_TYPES, safe_double)
    sketch = (f"kll_sketch_agg_double({{0}}, {sketch_size:d})", "kll_merge_agg_double")
    stats = numeric_columns.summarize(
        sketch=sketch, **_COUNT_AGGREGATES, **_MIN_MAX_AGGREGATES
    )
    quartiles = [
        F.when(
            F.col("n_values") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)),
        ).alias(name)
        for name, fraction in QUARTILES.items()
    ]
    return numeric_columns.report(
        stats, "n_values", "min_value", *quartiles, "max_value"
    )


def describe_categorical(tables: Tables) -> DataFrame:
    """Compute count, distinct count and mode of each string column. Ties resolve to the smallest value."""
    string_columns = _Columns.of(tables, _STRING_TYPES, _normalize_missing)
    frequencies = string_columns.values().groupBy("column_id", "value").count()
    stats = frequencies.groupBy("column_id").agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return string_columns.report(stats, *stats.columns[1:])


def approx_distinct_counts(tables: Tables, sketch_bits: int = 14) -> DataFrame:
    """Compute each column's count and approximate distinct count in one scan (default standard error under 1%)."""
    columns = _Columns.of(tables, _ALL_TYPES, _normalize_missing)
    sketch = (
        f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {sketch_bits:d})",
        "hll_union_agg",
    )
    stats = columns.summarize(sketch=sketch, **_COUNT_AGGREGATES)
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
    return columns.report(stats, "n_values", estimate.alias("approx_distinct"))


def describe_temporal(tables: Tables) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles of each temporal column, in UTC and floored to the second."""
    temporal_columns = _Columns.of(tables, _TEMPORAL_TYPES, micros_since_1970)
    values = temporal_columns.values()
    buckets = _histogram(values, F.sum(F.col("value").cast(WIDE_INTEGER)).alias("sum"))
    stats = _with_quartiles(values, buckets, F.sum("sum").alias("total"))
    stats_in_micros = {
        "mean": floor_divide(F.col("total"), F.col("n_values")),
        "min_value": F.col("min_value"),
        **{
            q: F.expr(
                f"{q}.lower + ({q}.upper - {q}.lower) * int({q}.weight * 4) div 4"
            )
            for q in QUARTILES
        },
        "max_value": F.col("max_value"),
    }
    timestamps = [
        epoch_seconds_to_timestamp(floor_divide(value, F.lit(10**6))).alias(name)
        for name, value in stats_in_micros.items()
    ]
    return temporal_columns.report(stats, "n_values", *timestamps)


def profile_tables(tables: Tables) -> DataFrame:
    """Profile each column: table shape, data type, missing value count, and categorical or numeric statistics."""
    spark = next(iter(tables.values())).sparkSession
    profilers = (profile_shape, profile_columns, describe_categorical, describe_numeric)
    shape, columns, categorical_stats, numeric_stats = map_concurrently(
        spark, lambda profiler: profiler(tables), profilers
    )
    return (
        columns.join(shape, "table_name")
        .select(
            *_COLUMN_KEY,
            "data_type",
            "n_rows",
            "n_columns",
            "n_duplicates",
            "n_missing",
        )
        .join(categorical_stats.drop("n_values"), _COLUMN_KEY, "left")
        .join(numeric_stats.drop("n_values"), _COLUMN_KEY, "left")
    )


def write_profile(tables: Tables, layer: Layer) -> DataFrame:
    """Overwrite and return the profile table, adding ``generated_at``. Also write a ``<table>_preview`` per table."""
    outputs = {
        PROFILE_TABLE: profile_tables(tables).withColumn(
            "generated_at", F.current_timestamp()
        )
    }
    for name, df in tables.items():
        keys = [
            column for column in df.columns if column.lower() in ("iso_code", "date")
        ]
        outputs[f"{name}_preview"] = preview(df, keys)
    return map_concurrently(
        layer.spark, lambda name: layer.replace(name, outputs[name]), outputs
    )[0]


def _histogram(values: DataFrame, *aggregates: Column) -> DataFrame:
    min_max = [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    return histogram(values, "column_id", *min_max, *aggregates)


def _with_quartiles(
    values: DataFrame, buckets: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate each column's buckets, adding count, min, max and the interpolation bounds for each quartile."""
    stats = buckets.groupBy("column_id").agg(
        F.sum("n").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *aggregates,
    )
    return stats.join(
        quantile_neighbours(values, "column_id", QUARTILES, buckets), "column_id"
    )


def _normalize_missing(value: Column, stored_as: DataType) -> Column:
    return (
        nan_to_null(value) if isinstance(stored_as, (DoubleType, FloatType)) else value
    )
