"""Tests for the accuracy of approximate statistics and the published output of profiling and quality checks."""

from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from epilake.operators.reshape import create_literal_df
from epilake.plans.bronze import load_staged
from epilake.plans.silver import build_silver
from epilake.quality import checks, profile, queries
from epilake.sources.tables import SOURCE_TABLES, TableFolder
from tests.support import assert_same_rows, run_sql_definition, to_tuples


def read_non_null_values(folder: str, row):
    return (
        pq.read_table(f"{folder}/{row.table_name}.parquet", columns=[row.column_name])[
            0
        ]
        .to_pandas()
        .dropna()
    )


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, either_dir):
    estimates_df = queries.approx_describe_numeric(spark, either_dir)
    exact_columns = ["table_name", "column_name", "n_values", "min_value", "max_value"]
    assert_same_rows(
        estimates_df.select(*exact_columns),
        run_sql_definition(either_dir, "describe_numeric").select(exact_columns),
    )
    for row in estimates_df.collect():
        values = read_non_null_values(either_dir, row).to_numpy()
        values = values[np.isfinite(values)]
        for name, fraction in profile.QUARTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (fraction + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.002) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, either_dir):
    estimates = queries.approx_distinct_counts(spark, either_dir).collect()
    assert len(estimates) == 66
    for row in estimates:
        values = read_non_null_values(either_dir, row)
        assert row.n_values == len(values)
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )


def test_approx_statistics_handle_empty_columns(spark, empty_dir):
    assert {
        row[2:] for row in to_tuples(queries.approx_distinct_counts(spark, empty_dir))
    } == {(0, 0)}
    assert {
        row[2:] for row in to_tuples(queries.approx_describe_numeric(spark, empty_dir))
    } == {(0, *[None] * 5)}


def test_profiles_arbitrary_table_without_string_columns(spark):
    rows = [
        (
            n,
            Decimal(n) / 2,
            date(1969, 12, n),
            datetime(2021, 1, 1, n, tzinfo=UTC),
            True,
        )
        for n in (1, 2, 2, 4)
    ]
    tables = {
        "t": create_literal_df(
            spark,
            rows,
            "`n.o` int, half decimal(2,1), day date, at timestamp, ok boolean",
        )
    }
    assert_same_rows(
        profile.profile_tables(tables).select(
            "column_name", "data_type", "n_duplicates", "q1", "top_value"
        ),
        [
            ("n.o", "int", 1, 1.75, None),
            ("half", "decimal(2,1)", 1, 0.875, None),
            ("day", "date", 1, None, None),
            ("at", "timestamp", 1, None, None),
            ("ok", "boolean", 1, None, None),
        ],
    )
    assert_same_rows(
        profile.describe_temporal(tables).select("column_name", "mean", "q3"),
        [
            ("day", datetime(1969, 12, 2, 6), datetime(1969, 12, 2, 12)),
            ("at", datetime(2021, 1, 1, 2, 15), datetime(2021, 1, 1, 2, 30)),
        ],
    )


def test_profile_report_overwrites_previous_profile_and_writes_previews(
    spark, empty_dir, messy_dir, warehouse
):
    for folder in (empty_dir, messy_dir):
        queries.profile_report(spark, folder, warehouse)
    counts_by_run_df = (
        warehouse.bronze.read(profile.PROFILE_TABLE).groupBy("generated_at").count()
    )
    assert [row["count"] for row in counts_by_run_df.collect()] == [66]
    assert [
        warehouse.bronze.read(f"{table}_preview").count() for table in SOURCE_TABLES
    ] == [5] * 5
    assert_same_rows(
        warehouse.bronze.read("cases_dataset_preview"),
        run_sql_definition(messy_dir, "preview_rows"),
    )


def test_publishes_quality_views_over_warehouse_tables(spark, messy_dir, warehouse):
    load_staged(
        TableFolder(spark, messy_dir),
        warehouse.bronze,
        [*SOURCE_TABLES, "country_meta"],
    )
    build_silver(warehouse.bronze, warehouse.silver)
    checks.publish_quality_views(warehouse.bronze, warehouse.silver)
    assert_same_rows(
        warehouse.silver.read(checks.DUPLICATE_KEYS_VIEW),
        run_sql_definition(messy_dir, "duplicate_keys"),
    )
    expected_null_keys = [
        row
        for row in to_tuples(run_sql_definition(messy_dir, "null_keys"))
        if row[0] in SOURCE_TABLES
    ]
    assert_same_rows(warehouse.silver.read(checks.NULL_KEYS_VIEW), expected_null_keys)
