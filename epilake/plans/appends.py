"""Incremental loading of newly landed files into the silver and fact tables between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.joins import join_salted, join_skewed, prefilter
from epilake.operators.reshape import union_all
from epilake.plans.bronze import to_typed_table
from epilake.plans.fact import DAY_KEY, FactInputs, dedupe_countries
from epilake.plans.revisions import get_cases_table, get_fact_table, refresh_fact
from epilake.plans.silver import (
    CASES,
    COUNTRY,
    PANELS,
    SilverTable,
    with_audit_timestamp,
)
from epilake.session import map_concurrently
from epilake.sources.landing import get_accepted_files
from epilake.sources.records import read_records
from epilake.storage.layers import Layer
from epilake.storage.partitioned import PartitionedTable
from epilake.storage.scratch import materialize

# Source file of an appended silver row. Null for rows written by a full refresh.
FILE_COLUMN = "_file_path"

APPENDED_TABLES = (*PANELS, COUNTRY)


def get_appendable_table(table: SilverTable, silver: Layer) -> PartitionedTable:
    """Return the ``PartitionedTable`` used to append files to a silver table."""
    if table is COUNTRY:
        return PartitionedTable(silver, table.name, ("iso_code",), day=None)
    return (
        get_cases_table(silver)
        if table is CASES
        else PartitionedTable(silver, table.name, DAY_KEY)
    )


def append_files(landed_df: DataFrame, silver: Layer, gold: Layer) -> None:
    """Append records from landed files to silver and recompute the fact table for the affected days.

    Records are not upserted by key, but reloading a file replaces the rows previously loaded from it. This makes the
    load idempotent, even after a partial failure.
    """
    files_df = get_accepted_files(landed_df).filter(
        F.col("table_name").isin([t.source.upper() for t in APPENDED_TABLES])
    )
    decoded_df = read_records(files_df, numbered=False).drop("header", "delimiter")
    records_df = materialize(
        decoded_df.withColumnRenamed("file_path", FILE_COLUMN),
        "records",
        partition_by="table_name",
    )

    def append_to_table(table: SilverTable) -> DataFrame:
        table_records_df = records_df.filter(
            F.col("table_name") == table.source.upper()
        )
        raw_df = to_typed_table(
            table_records_df,
            dict.fromkeys(table.source_columns, "string"),
            carry=[FILE_COLUMN],
        )
        incoming_df = materialize(
            with_audit_timestamp(table.clean(raw_df, carry=[FILE_COLUMN])), table.name
        )
        target = get_appendable_table(table, silver)
        target.adopt({FILE_COLUMN: "string"})
        target.rewrite(
            incoming_df,
            lambda existing_df: union_all(
                [_exclude_rows_from_files(incoming_df, existing_df), incoming_df]
            ),
        )
        return incoming_df

    *panel_dfs, countries_df = map_concurrently(
        silver.spark, append_to_table, APPENDED_TABLES
    )
    inputs = FactInputs.stored(silver)
    changed_dfs = [
        *panel_dfs,
        _find_stale_population_days(countries_df, inputs, get_fact_table(gold).read()),
    ]
    affected_days_df = materialize(
        union_all(df.select(*DAY_KEY) for df in changed_dfs).distinct(), "touched_days"
    )
    refresh_fact(inputs, affected_days_df, gold)


def _exclude_rows_from_files(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Drop existing rows loaded from the incoming files. Full-refresh rows (most of the table) bypass the join."""
    has_file = F.col(FILE_COLUMN).isNotNull()
    retained_df = join_salted(
        existing_df.filter(has_file),
        incoming_df.select(FILE_COLUMN).distinct(),
        [FILE_COLUMN],
        "left_anti",
    )
    return existing_df.filter(~has_file).unionByName(retained_df)


def _find_stale_population_days(
    landed_countries_df: DataFrame, inputs: FactInputs, fact_df: DataFrame
) -> DataFrame:
    """Find the landed countries' fact days whose population differs from the deduplicated country dimension."""
    codes_df = materialize(
        landed_countries_df.select("iso_code").distinct(), "landed_codes"
    )
    countries_df, fact_df = prefilter([inputs.countries, fact_df], codes_df)
    current_df = dedupe_countries(countries_df).select(
        "iso_code", F.col("population").alias("current")
    )
    comparison_df = (
        fact_df.select("iso_code", "population").distinct().join(current_df, "iso_code")
    )
    stale_df = materialize(
        comparison_df.filter(~F.col("population").eqNullSafe(F.col("current"))),
        "outdated_populations",
    )
    (fact_df,) = prefilter([fact_df], stale_df.select("iso_code"))
    days_df = fact_df.select(*DAY_KEY, "population").distinct()
    return join_skewed(days_df, stale_df, ["iso_code", "population"], "left_semi")
