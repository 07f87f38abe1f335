"""Rolling sums over series too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.joins import broadcast_if_small, join_skewed
from epilake.session import get_shuffle_partitions
from epilake.storage.scratch import materialize

# Approximate number of rows per slice when a series is split at day boundaries.
SLICE_ROWS = 250_000

# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
_POSITION_BITS = 33


def compute_slice_boundaries(
    df: DataFrame,
    key: str,
    date_col: str,
    window_size: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Map each day of a long series to ``_slices``: its own slice, then later slices that need its rows for lookback.

    The boundaries are valid for any table with the same days as the stored table ``df`` and no fewer rows per day.
    """
    long_series_df = (
        df.groupBy(key).count().filter(F.col("count") > slice_rows).select(key)
    )
    long_series_df = broadcast_if_small(materialize(long_series_df, "long_series"))
    daily_counts_df = (
        join_skewed(df, long_series_df, [key], "left_semi")
        .groupBy(key, date_col)
        .count()
    )

    window = Window.partitionBy(key).orderBy(F.asc_nulls_last(date_col))
    row_count = F.col("count")
    offset = F.col("before")
    daily_counts_df = daily_counts_df.withColumn(
        "before", F.sum(row_count).over(window) - row_count
    )
    # A day is assigned to the slice of its first row. Its last row contributes to the next `window_size - 1` rows.
    slice_ids = F.sequence(
        F.floor(offset / slice_rows),
        F.floor((offset + row_count - 1 + window_size - 1) / slice_rows),
    )
    return broadcast_if_small(
        materialize(
            daily_counts_df.select(key, date_col, slice_ids.alias("_slices")), "cuts"
        )
    )


def with_rolling_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sum_cols: Mapping[str, str],
    window_size: int,
    coalesce_slices: bool = True,
    max_tasks: int | None = None,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Add a per-key rolling sum over the trailing ``window_size`` rows for each ``name: measure`` in ``sum_cols``.

    Rows are sorted by ``order_by``, ascending with nulls last, and the window includes the current row. Nulls are
    ignored; the sum is null if all values are null or it overflows.

    A window partitioned by ``key`` would put an entire series in one task. Instead, the data is range-partitioned
    into even slices, which can split both a series and a run of identical rows. Each slice's trailing rows are
    replicated to the following slices as lookback. The result keeps this layout: each partition is a sorted range,
    so writing it produces files clustered by ``key`` and ``order_by``.

    ``coalesce_slices`` lets Spark coalesce small slices, which suits small tables. On large tables it would recombine
    runs of identical rows, because they compress to almost nothing. ``max_tasks`` caps parallelism so that a small
    table does not run one task per shuffle partition.

    ``cuts`` takes boundaries precomputed by ``compute_slice_boundaries`` on the first ``order_by`` column. Rows are
    then computed and shuffled once instead of twice, but days are never split and the result is unsorted.
    """
    if cuts is not None:
        return _rolling_sums_by_slice(df, key, order_by, sum_cols, window_size, cuts)
    lookback = window_size - 1
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_cols = [key, *order_by]
    partition_args = [] if coalesce_slices else [num_partitions]
    # Use the source partition ID as the last sort key so that a range boundary can fall between identical rows.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            *partition_args, *map(F.asc_nulls_last, sort_cols), "_source"
        )
        .sortWithinPartitions(*map(F.desc_nulls_first, sort_cols))
        .withColumn("_home", F.spark_partition_id())
        .withColumn("_from_end", F.monotonically_increasing_id() % 2**_POSITION_BITS)
    )

    # Range boundaries are actual rows, so no inner slice is empty and a row affects at most `lookback` later slices.
    own_slice = F.col("_home")
    last_slice = F.when(F.col("_from_end") < lookback, own_slice + lookback).otherwise(
        own_slice
    )
    replicated_df = sorted_df.withColumn(
        "_slice", F.explode(F.sequence(own_slice, last_slice))
    )
    sliced_df = replicated_df.repartitionById(
        min(num_partitions, max_tasks or num_partitions), "_slice"
    )

    window = (
        Window.partitionBy("_slice", key)
        .orderBy("_home", F.desc("_from_end"))
        .rowsBetween(-lookback, 0)
    )
    summed_df = sliced_df.withColumns(
        {name: F.try_sum(measure).over(window) for name, measure in sum_cols.items()}
    )
    return summed_df.filter(F.col("_slice") == own_slice).select(*df.columns, *sum_cols)


def _rolling_sums_by_slice(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sum_cols: Mapping[str, str],
    window_size: int,
    cuts: DataFrame,
) -> DataFrame:
    joined_df = join_skewed(df, cuts, [key, order_by[0]], "left")
    replicated_df = joined_df.select(
        *df.columns, F.posexplode_outer("_slices").alias("_ahead", "_slice")
    )
    window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*map(F.asc_nulls_last, order_by))
        .rowsBetween(1 - window_size, 0)
    )
    summed_df = replicated_df.withColumns(
        {name: F.try_sum(measure).over(window) for name, measure in sum_cols.items()}
    )
    return summed_df.filter("_ahead IS NULL OR _ahead = 0").select(
        *df.columns, *sum_cols
    )
