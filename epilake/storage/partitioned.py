"""Plain Parquet tables that are updated in place by rewriting only the affected partitions."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epilake.functions.dates import is_plausible_date
from epilake.operators.days import DaySet
from epilake.operators.joins import join_salted
from epilake.operators.ranking import get_latest_records
from epilake.operators.reshape import create_literal_df, add_missing_columns
from epilake.session import run_concurrently, get_shuffle_partitions
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize

PARTITION_COLUMN = "_partition"

# A period with n * BALANCE_ROWS rows gets sqrt(n) buckets, so file size and file count grow at the same rate.
BALANCE_ROWS = 250

# Each file adds list, open and move overhead, so buckets are added beyond the target only to cap the rows per file.
_TARGET_BUCKETS = 32
_ROWS_PER_FILE = 200_000

# A code is a hot key if its row count exceeds both two buckets' worth and 1 / _MAX_HOT_CODES of the table.
_MAX_HOT_CODES = 20

# Repartition a table once it has grown by this factor since its layout was computed.
_GROWTH_FACTOR = 16

# Partitions are oversized when they exceed their planned row count by this factor.
_OVERFLOW_FACTOR = 4

_LAST_PARTITIONED_DAY = date(2099, 12, 31)
_BUCKETS_PER_PERIOD = 10**7


@dataclass(frozen=True)
class PartitionLayout:
    """A layout sized for ``n_rows``: each period has ``buckets`` hash buckets, and ``hot_codes`` are split by day."""

    buckets: int = 1
    hot_codes: Sequence[str] = ()
    n_rows: int = 0


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by its ``day`` column truncated to ``period``, and by hash buckets of its ``code`` column.

    Both columns are optional. The bucket count is computed from the data whenever the table is replaced, and the
    layout is stored with the table.

    Partitions are overwritten only after every task has succeeded, so a lost executor or a failed job leaves the
    table unchanged. Concurrent writes to the same table are not supported.
    """

    layer: Layer
    name: str
    keys: Sequence[str]
    day: str | None = "date"
    code: str | None = "iso_code"
    period: str = "month"

    @property
    def layout(self) -> PartitionLayout:
        """The partition layout of the stored table."""
        return PartitionLayout(**self.layer.layout(self.name))

    def read(self) -> DataFrame:
        """Read the table without its internal partition column."""
        return self.layer.read(self.name).drop(PARTITION_COLUMN)

    def replace(
        self, df: DataFrame, sized_like: DataFrame | PartitionLayout | None = None
    ) -> None:
        """Overwrite the table. Pass a similar table or its layout as ``sized_like`` to avoid computing ``df`` twice."""
        self._replace(
            df,
            (
                sized_like
                if isinstance(sized_like, PartitionLayout)
                else self._layout_for(sized_like or df)
            ),
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if self.layer.holds(self.name):
            self.adopt()
        else:
            self._replace(
                create_literal_df(self.layer.spark, [], schema), PartitionLayout()
            )

    def adopt(self, columns: Mapping[str, str] | None = None) -> None:
        """Partition the table if a full refresh wrote it unpartitioned, and add any missing ``columns``."""
        evolved_df = add_missing_columns(self.read(), columns or {})
        if self.layer.layout(self.name) is None:
            self.replace(evolved_df)
        else:
            self.layer.widen(self.name, evolved_df.schema)

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to by applying ``transform`` to their existing rows.

        The transform must not empty a partition, because dynamic overwrite skips partitions that receive no rows.
        """
        layout = self.layout
        partitions = [
            str(row[0])
            for row in affected_df.select(self._partition(layout)).distinct().collect()
        ]
        if not partitions:
            return
        target_df = self._read_partitions(partitions)
        self.layer.replace_partitions(
            self.name,
            self._arranged(transform(target_df).select(*target_df.columns), layout),
        )
        if self.code and self._has_outgrown(layout, partitions):
            self.replace(self.read())

    def upsert(self, df: DataFrame, version_columns: Sequence[str]) -> DataFrame:
        """Upsert the latest record for each key in ``df``, and return those records.

        Versions are compared column by column. Unversioned target rows are always replaced, while rows with an equal
        or newer version are kept. This makes the upsert idempotent and independent of batch order.
        """
        updates_df = materialize(
            get_latest_records(df, self.keys, version_columns),
            self.name,
            self.layer.spark,
        )

        def merge(target_df: DataFrame) -> DataFrame:
            has_version = F.col(version_columns[0]).isNotNull()
            unmatched_df = join_salted(
                target_df.filter(~has_version),
                updates_df.select(*self.keys),
                self.keys,
                "left_anti",
            )
            candidates_df = target_df.filter(has_version).withColumn(
                "_stored", F.lit(True)
            )
            candidates_df = candidates_df.unionByName(
                updates_df.withColumn("_stored", F.lit(False)), allowMissingColumns=True
            )
            return unmatched_df.unionByName(
                get_latest_records(
                    candidates_df, self.keys, [*version_columns, "_stored"]
                ).drop("_stored")
            )

        def merge_affected_days(target_df: DataFrame) -> DataFrame:
            days = DaySet.of(updates_df, self.code, self.day)
            return days.drop(target_df).unionByName(
                merge(materialize(days.keep(target_df), "contested"))
            )

        self.rewrite(
            updates_df,
            merge_affected_days if {self.code, self.day} <= set(self.keys) else merge,
        )
        return updates_df

    def _read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        df = self.layer.read(self.name).filter(
            f"{PARTITION_COLUMN} IN ({', '.join(partitions)})"
        )
        return df.drop(PARTITION_COLUMN)

    def _has_outgrown(self, layout: PartitionLayout, partitions: Sequence[str]) -> bool:
        """Return whether the table has grown enough to need repartitioning.

        A full count opens every file, so it runs only if the newly written ``partitions`` are oversized.
        """
        planned_rows = len(partitions) * (
            layout.buckets * BALANCE_ROWS
            if layout.buckets < _TARGET_BUCKETS
            else _ROWS_PER_FILE
        )
        if self._read_partitions(partitions).count() <= _OVERFLOW_FACTOR * planned_rows:
            return False
        return self.read().count() > _GROWTH_FACTOR * max(
            layout.n_rows, _GROWTH_FACTOR * BALANCE_ROWS
        )

    def _replace(self, df: DataFrame, layout: PartitionLayout) -> None:
        self.layer.replace(
            self.name, self._arranged(df, layout), PARTITION_COLUMN, asdict(layout)
        )

    def _layout_for(self, df: DataFrame) -> PartitionLayout:
        if self.code is None:
            return PartitionLayout()
        counts_df = materialize(
            df.groupBy(self.code, self._period().alias("_period")).count(), "sizes"
        )
        top_codes_df = (
            counts_df.groupBy(self.code)
            .sum("count")
            .dropna()
            .orderBy(F.desc("sum(count)"))
            .limit(_MAX_HOT_CODES)
        )
        period_counts, code_counts = run_concurrently(
            self.layer.spark,
            counts_df.groupBy("_period").sum("count").collect,
            top_codes_df.collect,
        )
        sizes = [size for _, size in period_counts]
        max_rows = max(sizes, default=1)
        n_buckets = math.ceil(
            min(
                math.sqrt(max_rows / BALANCE_ROWS),
                max(_TARGET_BUCKETS, max_rows / _ROWS_PER_FILE),
            )
        )
        skew_threshold = sum(sizes) * max(2 / n_buckets, 1 / _MAX_HOT_CODES)
        return PartitionLayout(
            n_buckets,
            [code for code, size in code_counts if self.day and size > skew_threshold],
            sum(sizes),
        )

    def _period(self) -> Column:
        """Return the period start as YYYYMMDD. Implausible dates map to 0 to bound the number of periods."""
        if self.day is None:
            return F.lit(0).cast("long")
        start = F.trunc(self.day, self.period)
        period_key = F.year(start) * 10_000 + F.month(start) * 100 + F.dayofmonth(start)
        return (
            F.when(
                is_plausible_date(F.col(self.day), last=_LAST_PARTITIONED_DAY),
                period_key,
            )
            .otherwise(0)
            .cast("long")
        )

    def _partition(self, layout: PartitionLayout) -> Column:
        bucket = (
            F.pmod(F.hash(self.code), F.lit(layout.buckets)) if self.code else F.lit(0)
        )
        for rank, code in enumerate(layout.hot_codes):
            hot_key_bucket = (
                layout.buckets
                + 31 * rank
                + F.coalesce(F.dayofmonth(self.day), F.lit(1))
            )
            bucket = F.when(F.col(self.code) == code, hot_key_bucket).otherwise(bucket)
        return self._period() * _BUCKETS_PER_PERIOD + bucket

    def _arranged(self, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Rebalance and sort rows so small partitions are written as one file and large ones are split across tasks.

        Adaptive query execution sizes the tasks. Range partitioning would recompute all rows in order to sample them.
        """
        n_partitions = max(
            get_shuffle_partitions(self.layer.spark), layout.n_rows // _ROWS_PER_FILE
        )
        keyed_df = df.withColumn(PARTITION_COLUMN, self._partition(layout))
        return keyed_df.hint(
            "rebalance", n_partitions, PARTITION_COLUMN
        ).sortWithinPartitions(PARTITION_COLUMN, *self.keys)
