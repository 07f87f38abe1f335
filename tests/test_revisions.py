"""Tests for incremental, in-place updates to stored tables."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

from epilake.operators.reshape import create_literal_df
from epilake.plans import revisions, silver
from epilake.plans.fact import FactInputs
from epilake.sources.tables import TableFolder
from epilake.storage.partitioned import (
    PARTITION_COLUMN,
    PartitionLayout,
    PartitionedTable,
)
from epilake.streaming.revisions import MESSAGE_SCHEMA
from tests.support import assert_same_rows, run_sql_definition


def test_revision_rewrites_only_affected_month_partitions(spark, messy_dir, warehouse):
    inputs = FactInputs.derived(TableFolder(spark, messy_dir))
    cases = revisions.get_cases_table(warehouse.silver)
    fact = revisions.get_fact_table(warehouse.gold)
    revisions.write_partitioned_tables(inputs, warehouse.silver, warehouse.gold)
    files_before = {*cases.read().inputFiles(), *fact.read().inputFiles()}

    message_df = create_literal_df(
        spark,
        [(1, datetime(2021, 1, 1), "CUB", None, "Cuba", "2020-09-29", 5.0)],
        MESSAGE_SCHEMA,
    )
    revisions.apply_revisions(message_df, warehouse.silver, warehouse.gold, inputs)

    def get_rewritten_months(table) -> set[str]:
        return {
            path.split("=")[1][:8]
            for path in table.read().inputFiles()
            if path not in files_before
        }

    assert get_rewritten_months(cases) == {"20200901"}
    assert get_rewritten_months(fact) == {"20200901", "20201001"}


def test_revising_one_country_in_every_month_keeps_most_files_without_increasing_file_count(
    spark, data_dir, warehouse
):
    inputs = FactInputs.derived(TableFolder(spark, data_dir))
    fact = revisions.get_fact_table(warehouse.gold)
    revisions.write_partitioned_tables(inputs, warehouse.silver, warehouse.gold)
    files_before = set(fact.read().inputFiles())
    mid_month_df = inputs.cases.filter("country = 'CHILE' AND day(date) = 15").select(
        "iso_code", "country", "date"
    )
    days = [(code, None, name, str(day)) for code, name, day in mid_month_df.collect()]
    for revision_no in (1, 2):
        messages_df = create_literal_df(
            spark,
            [(revision_no, datetime(2021, 8, 1), *day, revision_no) for day in days],
            MESSAGE_SCHEMA,
        )
        revisions.apply_revisions(messages_df, warehouse.silver, warehouse.gold, inputs)
    files_after = set(fact.read().inputFiles())
    assert len(days) >= 8 and 0.7 * len(files_before) < len(
        files_before & files_after
    ) < len(files_after) <= len(files_before)


def test_partition_layout_scales_with_table_size_and_splits_hot_key(spark, warehouse):
    def create_skewed_df(n_rows: int):
        code_expr = "if(id % 3 = 0, 'HOT', string(id))"
        date_expr = "date_add(DATE '2021-01-01', int(id % 31))"
        return spark.range(n_rows).selectExpr(
            f"{code_expr} AS iso_code", f"{date_expr} AS date", "id", "1 AS version"
        )

    table = PartitionedTable(warehouse.silver, "grown", ("iso_code", "date", "id"))
    table.replace(create_skewed_df(100))
    assert table.layout == PartitionLayout(1, [], 100)
    table.upsert(create_skewed_df(100_000), ["version"])
    assert table.layout == PartitionLayout(20, ["HOT"], 100_000)
    sizes_df = warehouse.silver.read("grown").groupBy(PARTITION_COLUMN).count()
    assert_same_rows(
        sizes_df.selectExpr("count(*)", "sum(count)", "max(count) < 4000"),
        [(20 + 31, 100_000, True)],
    )


def test_small_upsert_does_not_read_unaffected_partitions(spark, warehouse):
    date_expr = "add_months(DATE '2021-01-01', int(id))"
    df = spark.range(2).selectExpr(
        "'A' AS iso_code", f"{date_expr} AS date", "1 AS version"
    )
    table = PartitionedTable(warehouse.silver, "monthly", ("iso_code", "date"))
    table.replace(df)
    # Deliberately corrupt the February partition so that any read of it fails.
    (february_file,) = (
        name
        for name in table.read().inputFiles()
        if f"{PARTITION_COLUMN}=202102" in unquote(name)
    )
    Path(unquote(urlparse(february_file).path)).write_bytes(b"not Parquet")

    table.upsert(
        df.filter("month(date) = 1").selectExpr("iso_code", "date", "2 AS version"),
        ["version"],
    )
    january_df = warehouse.silver.read("monthly").filter(
        f"string({PARTITION_COLUMN}) LIKE '202101%'"
    )
    assert_same_rows(january_df.select("version"), [(2,)])


def test_affected_days_include_six_dates_on_each_side_regardless_of_gaps(spark):
    dates = [date(2000 + year, 1, 1) for year in range(20)]
    cases_df = create_literal_df(
        spark,
        [(code, day) for code in "AAB" for day in dates],
        "iso_code string, date date",
    )
    affected_df = revisions.affected_days(
        cases_df, create_literal_df(spark, [("A", dates[10])] * 2, cases_df.schema)
    )
    assert_same_rows(affected_df, [("A", dates[n], n >= 10) for n in range(4, 17)])


def test_upsert_meta_ignores_stale_and_duplicate_feed_responses(
    spark, messy_dir, warehouse
):
    source = TableFolder(spark, messy_dir)
    table = revisions.get_current_meta_table(warehouse.silver)
    revisions.initialize_current_meta(silver.COUNTRY_META.derive(source), table)
    payloads_df = source.read("country_payloads")
    expected = run_sql_definition(messy_dir, "upserted_country_meta").drop_columns(
        "change_kind"
    )
    for batch_df in (
        payloads_df,
        payloads_df.filter("day(fetched_at) = 1"),
        payloads_df,
    ):
        assert_same_rows(
            revisions.upsert_meta(batch_df, table).drop("change_kind"), expected
        )
