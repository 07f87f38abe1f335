"""Exact quantiles without a global sort or collecting a column into a single task."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.storage.scratch import materialize

# Significant bits kept when rounding values into buckets. For any input there are at most 2^18 coarse buckets, 2^23
# fine buckets per coarse bucket and 2^23 doubles per fine bucket, which bounds the size of every window below.
_COARSE, _FINE = 7, 30

_DOUBLE_BITS = 53


def histogram(df: DataFrame, group_col: str, *aggregates: Column) -> DataFrame:
    """Count ``value``s per group and coarse ``bucket`` as ``n``, computing any extra aggregates in the same scan."""
    grouped = df.groupBy(group_col, _round_to_bucket(_COARSE))
    return materialize(grouped.agg(F.count("*").alias("n"), *aggregates), "histogram")


def quantile_neighbours(
    df: DataFrame,
    group_col: str,
    fractions: Mapping[str, float],
    histogram_df: DataFrame | None = None,
) -> DataFrame:
    """Return the sorted ``value``s adjacent to zero-based position p(n - 1) for each group and named fraction p.

    Each result is a struct of ``lower``, ``upper`` and the interpolation ``weight`` of ``upper``. Values must be
    finite. Two buckets per group and fraction are broadcast, so group cardinality must be low (e.g. one per column).

    The first scan builds the ``histogram``, unless ``histogram_df`` is provided. The second filters to the buckets
    containing a target position, which are refined to fine buckets and then to single values. No other rows are
    shuffled. Throughout, ``offset`` is the start position of the parent bucket and ``total`` is the group's row count.
    """

    def find_target_buckets(buckets_df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(group_col, "offset")
            .orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        positioned_df = buckets_df.withColumn(
            "start", F.col("offset") + F.sum("n").over(window) - F.col("n")
        )
        return positioned_df.filter(
            reduce(or_, map(_bucket_overlaps_quantile, fractions.values()))
        )

    def filter_to_target_buckets(
        values_df: DataFrame, buckets_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        starts = F.map_from_entries(F.collect_list(F.struct("bucket", "start"))).alias(
            "starts"
        )
        targets_df = (
            find_target_buckets(buckets_df).groupBy(*join_keys, "total").agg(starts)
        )
        offset = F.try_element_at("starts", "bucket").alias("offset")
        joined_df = (
            values_df.drop("total")
            .join(F.broadcast(targets_df), list(join_keys))
            .select(group_col, offset, "total", "value", "n")
        )
        return joined_df.filter(F.col("offset").isNotNull())

    histogram_df = histogram(df, group_col) if histogram_df is None else histogram_df
    histogram_df = histogram_df.withColumns(
        {"offset": F.lit(0), "total": F.sum("n").over(Window.partitionBy(group_col))}
    )
    coarse_df = df.select(
        group_col, "value", _round_to_bucket(_COARSE), F.lit(1).alias("n")
    )
    parent_keys = [group_col, "offset", "total"]
    candidates_df = _sum_counts(
        filter_to_target_buckets(coarse_df, histogram_df, group_col),
        *parent_keys,
        "value"
    )

    fine_df = materialize(candidates_df, "quantile_candidates").select(
        "*", _round_to_bucket(_FINE)
    )
    refined_df = filter_to_target_buckets(
        fine_df, _sum_counts(fine_df, *parent_keys, "bucket"), group_col, "offset"
    )
    neighbours_df = find_target_buckets(refined_df.withColumn("bucket", F.col("value")))
    return neighbours_df.groupBy(group_col).agg(
        *(
            _interpolation_bounds(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def _round_to_bucket(bits: int) -> Column:
    """Round ``value`` with Veltkamp splitting, which preserves order. It is scaled down first to avoid overflow."""
    scaled = F.col("value") * 2.0**-_DOUBLE_BITS
    shifted = scaled * (2.0 ** (_DOUBLE_BITS - bits) + 1)
    return (shifted - (shifted - scaled)).alias("bucket")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _quantile_position(fraction: float) -> Column:
    return (F.col("total") - 1) * fraction


def _bucket_overlaps_quantile(fraction: float) -> Column:
    """Check whether the bucket range ``[start, start + n)`` contains the floor or ceiling of the quantile position."""
    relative_position = _quantile_position(fraction) - F.col("start")
    return (relative_position > -1) & (relative_position < F.col("n"))


def _interpolation_bounds(fraction: float) -> Column:
    neighbour = F.when(_bucket_overlaps_quantile(fraction), F.col("value"))
    weight = F.max(_quantile_position(fraction) % 1)
    return F.struct(
        F.min(neighbour).alias("lower"),
        F.max(neighbour).alias("upper"),
        weight.alias("weight"),
    )
