"""Tests that updates to large tables limit shuffles and file counts and avoid recomputation."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from epilake.operators.days import DaySet
from epilake.operators.reshape import create_literal_df
from epilake.operators.windows import compute_slice_boundaries, with_rolling_sums
from epilake.plans import queries, revisions
from epilake.plans.fact import FactInputs, build_unsorted_fact
from epilake.sources.tables import TableFolder
from epilake.storage.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    get_physical_plan,
    settings,
    watching_writes,
)


@pytest.mark.parametrize("max_words", [1000, 0])
def test_day_set_splits_rows_exactly_with_and_without_broadcast(spark, max_words):
    days = [
        None,
        date.min,
        date.max,
        *(date(1970, 1, 1) + timedelta(n) for n in (-65, -64, -1, 0, 1, 63, 64, 65)),
    ]
    keys = [(code, day) for code in ("A", "B", None) for day in days]
    df, selected_df = (
        create_literal_df(spark, rows * 2, "code string, day date")
        for rows in (keys, keys[::2])
    )
    day_set = DaySet.of(selected_df, "code", "day", max_words)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(day_set.keep(df), keys[::2] * 2)
        assert_same_rows(day_set.drop(df), keys[1::2] * 2)
        assert ("BroadcastHashJoin" in get_physical_plan(day_set.drop(df))) == (
            max_words > 0
        )


@pytest.mark.parametrize("slice_rows", [2, 25, 1000])
def test_rolling_sums_with_slice_boundaries_match_range_partitioned_sums(
    spark, slice_rows
):
    rng = random.Random(2)
    rows = [
        (rng.choice([*"aaaab", None]), rng.randrange(60), rng.choice([None, 1, 2, 5]))
        for _ in range(150)
    ]
    df = create_literal_df(
        spark,
        rows + [("a", 4, 3)] * 30 + [("a", None, 1)] * 3,
        "key string, day int, n long",
    )
    args = df, "key", ["day", "n"], {"total": "n"}, 7
    boundaries_df = compute_slice_boundaries(
        df.select("key", "day").distinct(), "key", "day", 7, slice_rows
    )
    assert boundaries_df.isEmpty() == (slice_rows == 1000)
    assert_same_rows(
        with_rolling_sums(*args, cuts=boundaries_df), with_rolling_sums(*args)
    )


def test_unsorted_fact_uses_range_partitioning_only_for_skewed_day(spark, messy_dir):
    inputs = FactInputs.derived(TableFolder(spark, messy_dir))
    fact_df = build_unsorted_fact(inputs)
    assert "rangepartitioning" not in get_physical_plan(fact_df)
    assert_same_table(fact_df, run_sql_definition(messy_dir, "gold_fact_daily"))

    skewed_df = spark.range(1_000_000).crossJoin(inputs.cases.limit(1)).drop("id")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20KB"}):
        assert "rangepartitioning" in get_physical_plan(
            build_unsorted_fact(replace(inputs, cases=skewed_df))
        )


def test_rewrite_computes_each_row_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "long")
    df = spark.range(50).selectExpr(
        "string(id) AS iso_code", "DATE '2021-01-01' AS date", "id"
    )
    table = PartitionedTable(warehouse.silver, "counted", ("iso_code", "date"))
    table.replace(df)
    table.rewrite(df, lambda stored_df: stored_df.withColumn("id", counting_udf("id")))
    assert call_count.value == 50


def test_large_table_increases_file_size_before_file_count(spark, warehouse):
    df = spark.range(1_000_000).selectExpr(
        "string(id % 1000) AS iso_code", "DATE '2021-01-01' AS date"
    )
    table = PartitionedTable(warehouse.silver, "large", ("iso_code", "date"))
    table.replace(df)
    assert len(table.read().inputFiles()) == 32


def test_append_builds_fact_from_stored_silver_without_recleaning(spark, messy_dir):
    write_plans = []
    with watching_writes(write_plans.append):
        queries.append_landed_drops(spark, messy_dir)
    fact_plans = [
        plan for plan in write_plans if "new_cases_7d" in plan and "Window" in plan
    ]
    assert [("RLIKE" in plan, "rangepartitioning" in plan) for plan in fact_plans] == [
        (False, False)
    ] * 2


def test_partitioned_fact_is_built_from_stored_cases_with_same_layout(
    spark, messy_dir, warehouse
):
    write_plans = []
    with watching_writes(write_plans.append):
        revisions.write_partitioned_tables(
            FactInputs.derived(TableFolder(spark, messy_dir)),
            warehouse.silver,
            warehouse.gold,
        )
    (fact_plan,) = (plan for plan in write_plans if "new_cases_7d" in plan)
    assert "silver_cases" in fact_plan and "rangepartitioning" not in fact_plan
    assert (
        revisions.get_fact_table(warehouse.gold).layout
        == revisions.get_cases_table(warehouse.silver).layout
    )
