"""Tests for the output of silver and gold builds, including interrupted and failed runs."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.reshape import create_literal_df
from epilake.plans import gold, lenient, queries, silver
from epilake.plans.fact import FactInputs, build_daily_fact
from epilake.plans.refresh import (
    create_placeholder_tables,
    refresh_from_bronze,
    refresh_from_loaded,
)
from epilake.plans.revisions import apply_revisions
from epilake.session import map_concurrently
from epilake.sources.tables import TableFolder
from epilake.storage import files
from epilake.storage.layers import Layer, IncompleteTableError, Warehouse
from epilake.storage.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    unique_name,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_final_plan,
    settings,
    to_tuples,
    watching_writes,
)


@dataclass
class OverriddenTableFolder:
    """A TableFolder wrapper that overrides selected tables with the given DataFrames."""

    folder: TableFolder
    swapped: dict[str, DataFrame]

    @property
    def spark(self):
        return self.folder.spark

    def read(self, table: str) -> DataFrame:
        return self.swapped[table] if table in self.swapped else self.folder.read(table)


@pytest.fixture(scope="module")
def source(spark, messy_dir):
    return TableFolder(spark, messy_dir)


@pytest.fixture(scope="module")
def built(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    refresh_from_bronze(TableFolder(spark, data_dir), warehouse.silver, warehouse.gold)
    return warehouse


def test_every_silver_row_has_ingestion_timestamp(built):
    for table in silver.LAYER_TABLES:
        stored_df = built.silver.read(table.name)
        assert stored_df.columns == [*table.columns, "_ingested_at"]
        assert stored_df.filter("_ingested_at IS NULL").isEmpty()


def test_fact_files_are_globally_sorted_by_code_and_date(built):
    paths = sorted(built.gold.read(gold.FACT_TABLE).inputFiles())
    keys = [
        key
        for path in paths
        for key in to_tuples(pq.read_table(path, columns=["iso_code", "date"]))
    ]
    assert all(prev_key <= next_key for prev_key, next_key in pairwise(keys))


def test_fact_matches_reference_when_inputs_are_treated_as_large(
    spark, source, messy_dir
):
    write_plans = []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1KB"}), watching_writes(
        write_plans.append
    ):
        assert_same_rows(
            build_daily_fact(FactInputs.derived(source)),
            run_sql_definition(messy_dir, "gold_fact_daily"),
        )
    assert ["Sample" in plan for plan in write_plans] == [True]


def test_gold_registers_one_table_and_four_views_in_catalog(spark, built):
    table_types = {
        entry.name: entry.tableType
        for entry in spark.catalog.listTables(built.gold.name)
        if not entry.isTemporary
    }
    views = [
        "gold_latest_by_date",
        "gold_latest_vaccinated",
        "gold_trend",
        "gold_country_enriched",
    ]
    assert table_types == {
        "gold_fact_daily": "EXTERNAL",
        **dict.fromkeys(views, "VIEW"),
    }
    assert built.gold.read("gold_country_enriched").columns[-1] == "created_at"


def test_stored_layers_are_readable_from_new_catalog(spark, built, data_dir):
    stored_silver, stored_gold = (
        Layer(spark, f"{layer.name}_again", layer.location)
        for layer in (built.silver, built.gold)
    )
    gold.publish_views(stored_silver, stored_gold)
    assert_same_rows(
        gold.gold_report(stored_gold), run_sql_definition(data_dir, "gold_layer_sizes")
    )


def test_silver_prunes_columns_and_does_not_shuffle(source):
    plan = get_final_plan(silver.CASES.derive(source).select("new_cases"))
    assert "struct<iso_code:string,date:string,new_cases:double>" in plan
    assert "IsNotNull(iso_code)" in plan
    assert "Exchange" not in plan


def test_silver_accepts_bronze_columns_of_any_case_and_type(spark):
    bronze_df = create_literal_df(
        spark,
        [("a", date(2021, 1, 1), " 2.5", True)],
        "ISO_CODE string, Date date, NEW_TESTS string, TOTAL_TESTS boolean",
    )
    assert to_tuples(silver.TESTS.clean(bronze_df)) == [
        ("A", date(2021, 1, 1), None, 3, None, None, None, None)
    ]


def test_interrupted_refresh_publishes_nothing_and_resumes_without_rebuilding(
    source, warehouse, messy_dir
):
    with pytest.raises(IncompleteTableError, match="silver_hospital"):
        refresh_from_bronze(source, warehouse.silver, warehouse.gold, stop_after=2)
    assert not warehouse.gold.holds(gold.FACT_TABLE)
    committed_files = warehouse.silver.read("silver_cases").inputFiles()

    refresh_from_bronze(source, warehouse.silver, warehouse.gold, resume=True)
    assert warehouse.silver.read("silver_cases").inputFiles() == committed_files
    assert_same_rows(
        warehouse.gold.read(gold.FACT_TABLE),
        run_sql_definition(messy_dir, "gold_fact_daily"),
    )


def test_refresh_interrupted_after_silver_resumes_at_gold(source, warehouse, messy_dir):
    silver.build_silver(source, warehouse.silver)
    committed_files = warehouse.silver.read("silver_cases").inputFiles()

    refresh_from_bronze(source, warehouse.silver, warehouse.gold, resume=True)
    assert warehouse.silver.read("silver_cases").inputFiles() == committed_files
    assert_same_rows(
        warehouse.gold.read("gold_trend"), run_sql_definition(messy_dir, "gold_trend")
    )


def test_partially_written_and_stale_tables_are_incomplete(
    source, warehouse, messy_dir
):
    refresh_from_bronze(source, warehouse.silver, warehouse.gold)
    fact_files = warehouse.gold.read(gold.FACT_TABLE).inputFiles()

    # Inject a failure partway through writing this table.
    should_fail = F.monotonically_increasing_id() > 50
    failing_col = F.when(should_fail, F.raise_error("made-up failure")).otherwise(
        F.col("new_tests")
    )
    failing_source = OverriddenTableFolder(
        source,
        {
            "tests_dataset": source.read("tests_dataset").withColumn(
                "new_tests", failing_col
            )
        },
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        silver.build_silver(failing_source, warehouse.silver, stop_after=2)
    assert silver.get_incomplete_tables(warehouse.silver) == list(
        silver.LAYER_TABLES[1:]
    )
    with pytest.raises(IncompleteTableError):
        gold.build_gold(warehouse.silver, warehouse.gold)
    with pytest.raises(IncompleteTableError):
        apply_revisions(source.read("case_revisions"), warehouse.silver, warehouse.gold)
    assert warehouse.gold.read(gold.FACT_TABLE).inputFiles() == fact_files
    assert_same_rows(
        silver.TESTS.stored(warehouse.silver),
        run_sql_definition(messy_dir, "silver_tests"),
    )

    refresh_from_bronze(source, warehouse.silver, warehouse.gold, resume=True)
    assert_same_rows(
        warehouse.gold.read("gold_trend"), run_sql_definition(messy_dir, "gold_trend")
    )


def test_refresh_without_bronze_fails_and_leaves_silver_and_gold_unchanged(
    built, data_dir
):
    create_placeholder_tables(built)
    with pytest.raises(silver.MissingSourceError, match="cases_dataset"):
        refresh_from_loaded(built)
    silver.require_complete(built.silver)
    assert_same_rows(
        gold.gold_report(built.gold), run_sql_definition(data_dir, "gold_layer_sizes")
    )


def test_quarantine_contains_full_rows_rejected_from_silver(
    spark, source, warehouse, messy_dir
):
    queries.silver_rejects(spark, messy_dir, warehouse)
    for panel in silver.PANELS:
        raw_df = source.read(panel.source)
        rejects_df = warehouse.silver.read(f"{panel.source}_rejects")
        assert rejects_df.columns == [*raw_df.columns, "reason"]
        assert rejects_df.count() + panel.clean(raw_df).count() == raw_df.count()


def test_lenient_build_keeps_malformed_rows_and_reports_duplicate_and_null_keys(
    spark, source, warehouse
):
    date_strings = [
        "2021-01-05",
        "2021/01/05",
        "20210106",
        "2021-01-07 10:00:00",
        "1800-01-01",
    ]
    tables = {
        "cases_dataset": (
            [("a", day, 1.5) for day in date_strings] + [(None, "2021-01-05", 9.0)],
            "date string, new_cases double",
        ),
        "tests_dataset": (
            [("A", "20210105", 7.0), ("A", "never", 8.0)],
            "date string, new_tests double",
        ),
        "country_dataset": ([("A", None), ("A", "$ 1,200")], "gdp_per_capita string"),
        "policy_dataset": (
            [("A", 20210106, 10.0), ("A", 1609891200, 60.0)],
            "date long, stringencyindex double",
        ),
    }
    overrides = {
        name: create_literal_df(spark, rows, f"iso_code string, {schema}")
        for name, (rows, schema) in tables.items()
    }
    fact_df = lenient.build_lenient_layer(
        OverriddenTableFolder(source, overrides), warehouse.silver
    )
    assert_same_rows(
        fact_df.select(
            "iso_code",
            F.dayofmonth("date"),
            "new_cases",
            "new_tests",
            "gdp_per_capita",
            "stringency_index",
        ),
        [
            ("A", 5, 1.5, 7.0, 1200.0, None),
            ("A", 5, 1.5, 7.0, 1200.0, None),
            ("A", 6, 1.5, None, 1200.0, 60.0),
            ("A", 7, 1.5, None, 1200.0, None),
            ("A", None, 1.5, None, 1200.0, None),
            (None, 5, 9.0, None, None, None),
        ],
    )
    assert to_tuples(warehouse.silver.read(lenient.DUPLICATE_VIEW)) == [
        ("cases_clean", "A", date(2021, 1, 5), 2)
    ]
    assert to_tuples(warehouse.silver.read(lenient.NULL_KEY_VIEW)) == [
        ("integrated_daily", 6, 2)
    ]


def test_lenient_build_preserves_all_case_rows(spark, source, messy_dir):
    assert (
        queries.lenient_build(spark, messy_dir).count()
        >= source.read("cases_dataset").count()
    )


def test_table_can_be_repeatedly_replaced_from_itself(spark, warehouse):
    df = spark.range(3)
    for _ in range(3):
        df = warehouse.gold.replace("counter", df.selectExpr("id + 1 AS id"))
    assert_same_rows(df, [(3,), (4,), (5,)])


def make_layer(spark, location: Path) -> Layer:
    """Create a layer at `location` with its own catalog schema, simulating a separate application."""
    return Layer(spark, unique_name("layer"), str(location))


def test_reader_sees_table_replaced_by_another_application(spark, tmp_path):
    writer = make_layer(spark, tmp_path)
    reader = make_layer(spark, tmp_path)
    for row_counts in ([1], [2], [3, 4]):
        for row_count in row_counts:
            writer.replace("numbers", spark.range(row_count))
        assert reader.read("numbers").count() == row_counts[-1]


def test_writer_crash_during_commit_keeps_previous_version_active(spark, tmp_path):
    for row_count in (1, 2):
        make_layer(spark, tmp_path).replace("numbers", spark.range(row_count))
    # Simulate a crash by truncating the latest commit marker and emptying its checksum file.
    for marker_file in (tmp_path / "numbers").glob("*green.json*"):
        marker_file.write_bytes(
            b"" if marker_file.suffix == ".crc" else marker_file.read_bytes()[:20]
        )

    restarted_layer = make_layer(spark, tmp_path)
    assert restarted_layer.read("numbers").count() == 1
    assert to_tuples(
        restarted_layer.replace(
            "numbers", restarted_layer.read("numbers").selectExpr("id + 5 AS id")
        )
    ) == [(5,)]


def test_partition_lost_during_overwrite_fails_reads_until_table_is_rebuilt(
    spark, tmp_path
):
    layer = make_layer(spark, tmp_path)
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    layer.replace("numbers", df, partition_by="part")
    layer.replace_partitions("numbers", df.filter("part = 1"))
    # Simulate a new partition that was never moved out of Spark's staging directory.
    (tmp_path / "numbers/blue/part=1").rename(tmp_path / "numbers/blue/.spark-staging")

    with pytest.raises(IncompleteTableError, match="lost part=1"):
        layer.read("numbers")
    layer.replace("numbers", df.filter("part = 0"), partition_by="part")
    assert layer.read("numbers").count() == 2


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a`b"])
def test_layer_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="Not usable"):
        warehouse.silver.path(name)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "test")


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark,
            lambda label: materialize(spark.range(1), label).inputFiles()[0],
            ["a", "b"],
        )
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert unscoped_df.count() == 1
