"""Joins that preserve parallelism under key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.operators.reshape import union_all
from epilake.session import fits_one_task
from epilake.storage.scratch import materialize

# Maximum number of keys to broadcast when filtering tables before a shuffle.
MAX_BROADCAST_KEYS = 250_000

# Approximate row count at which a key is hot, the equivalent count in the sample, and the sampled rows per salt.
HOT_KEY_ROWS = 250_000
_SAMPLE_HITS = 100
_HITS_PER_SALT = 20

_SALT_COLUMNS = ("_n_salts", "_salt", "_source")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``right`` if it is small, and otherwise splits the skewed partitions of
    ``left``. Splitting requires both sides to come directly from a shuffle, which is not the case if ``right`` was just
    grouped or joined on the same keys. Null-safe keys hash differently, which forces a new shuffle on both sides.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows. Larger ones use a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def prefilter(
    tables: Sequence[DataFrame],
    join_keys: DataFrame,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> list[DataFrame]:
    """Filter ``tables`` by the materialized ``join_keys`` so a later join avoids shuffling rows it would drop.

    The keys are broadcast if there are at most ``max_keys``. Otherwise, the distinct values of the first key column are
    tried. If those also exceed the limit, the keys are hashed into a bitmap of ``max_keys`` words, which allows false
    positives.
    """
    for keys in (join_keys, join_keys.select(join_keys.columns[0]).distinct()):
        if keys.count() <= max_keys:
            return [
                df.join(F.broadcast(keys), keys.columns, "left_semi") for df in tables
            ]
    bit_idx = F.pmod(
        F.xxhash64(*(F.col(key).cast(dtype) for key, dtype in join_keys.dtypes)),
        F.lit(64 * max(max_keys, 1)),
    )
    word_idx = F.shiftright(bit_idx, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    bitmap = join_keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return [df.join(F.broadcast(bitmap), is_set, "left_semi") for df in tables]


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti ``join_skewed``, salting the keys of ``left`` that are hot by row count.

    AQE detects skew by compressed size, so it misses hot keys whose rows are all duplicates. Here, rows with a hot key
    are salted by source partition ID, and the matching rows of ``right`` are replicated once per salt.
    """
    return _join_salted_left(
        left, right, keys, how, *_find_hot_keys([left], keys, hot_rows)
    )


def left_join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Run a left join, salting the hot keys of ``right``."""
    return _join_salted_right(
        left, right, keys, *_find_hot_keys([right.dropna(subset=keys)], keys, hot_rows)
    )


def find_panel_hot_keys(
    base: DataFrame,
    panels: Sequence[DataFrame],
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> list[DataFrame | None]:
    """Find the hot keys of ``base`` and each panel in one job, returning ``None`` for tables without any."""
    return _find_hot_keys(
        [base, *(panel.dropna(subset=keys) for panel in panels)], keys, hot_rows
    )


def left_join_panels(
    base: DataFrame,
    spine: DataFrame | None,
    panels: Sequence[DataFrame],
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    hot_keys: Sequence[DataFrame | None] | None = None,
) -> DataFrame:
    """Left-join every panel to the rows of ``base`` whose key is in ``spine``. Duplicate keys multiply rows.

    ``spine`` has one row per key. The panels are joined to it first and share one partitioning, so ``base`` is
    shuffled once. If ``base`` has no hot keys, ``spine`` can be ``None``: the panels are then joined to all its rows,
    which saves a shuffle. Hot keys are salted; pass ``hot_keys`` to reuse the result of ``find_panel_hot_keys``.
    Panels grow with the data and are never broadcast.
    """
    base_hot_keys, *hot_keys_by_panel = hot_keys or find_panel_hot_keys(
        base, panels, keys, hot_rows
    )
    joined = base if spine is None else spine
    for panel, panel_hot_keys in zip(panels, hot_keys_by_panel):
        joined = _join_salted_right(joined, panel, keys, panel_hot_keys)
    return (
        joined
        if spine is None
        else _join_salted_left(base, joined, keys, "inner", base_hot_keys)
    )


def _join_salted_left(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    if hot_keys is not None:
        left = _with_salt(left, hot_keys, keys)
        right = _explode_salts(right, hot_keys, keys)
        keys = [*keys, "_salt"]
    # Use sort-merge for inner joins: Spark might broadcast a highly compressed ``left`` and emit a hot key in one task.
    return join_skewed(
        left, right.hint("merge") if how == "inner" else right, keys, how
    ).drop(*_SALT_COLUMNS)


def _join_salted_right(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Left-join ``right``, salting its hot keys because AQE cannot split the right side of a left join."""
    if hot_keys is None:
        return left.join(right.hint("merge"), list(keys), "left")
    replicated = _explode_salts(left, hot_keys, keys)
    salted = _with_salt(right, hot_keys, keys)
    joined = replicated.join(salted.hint("merge"), [*keys, "_salt"], "left")
    # A hot key matches on at least one salt, so drop its unmatched replicas to avoid spurious null-padded rows.
    return joined.filter("_n_salts IS NULL OR _source IS NOT NULL").drop(*_SALT_COLUMNS)


def _find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], hot_rows: int
) -> list[DataFrame | None]:
    """Sample each table and return its hot keys with their salt counts, or ``None`` if it has no hot keys.

    Sampling error affects only load balancing. The keys are materialized so that Spark has accurate size statistics
    when deciding whether to broadcast them.
    """
    samples = [
        table.select(*keys, F.lit(table_idx).alias("_table")).sample(
            min(1.0, _SAMPLE_HITS / hot_rows), seed=0
        )
        for table_idx, table in enumerate(tables)
        if not fits_one_task(table.select(*keys))
    ]
    if not samples:
        return [None] * len(tables)
    hot_key_counts = (
        union_all(samples)
        .groupBy("_table", *keys)
        .count()
        .filter(F.col("count") >= _SAMPLE_HITS)
    )
    n_salts = F.ceil(F.col("count") / _HITS_PER_SALT).alias("_n_salts")
    hot_keys = materialize(hot_key_counts.select("_table", *keys, n_salts), "hot_keys")
    skewed = {
        table_idx for (table_idx,) in hot_keys.select("_table").distinct().collect()
    }
    return [
        hot_keys.filter(F.col("_table") == i).drop("_table") if i in skewed else None
        for i in range(len(tables))
    ]


def _with_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = join_skewed(
        df.withColumn("_source", F.spark_partition_id()), hot_keys, keys, "left"
    )
    return joined.withColumn("_salt", F.col("_source") % _n_salts()).drop("_n_salts")


def _explode_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_skewed(df, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _n_salts() - 1))
    )


def _n_salts() -> Column:
    return F.coalesce("_n_salts", F.lit(1))
