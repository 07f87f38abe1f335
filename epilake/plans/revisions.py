"""Incremental updates that apply late-arriving and corrected data without waiting for the next full refresh."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.days import DaySet
from epilake.operators.joins import prefilter
from epilake.operators.reshape import union_all, add_missing_columns
from epilake.plans.fact import (
    DAY_KEY,
    ROLLING_ROWS,
    FactInputs,
    dedupe_countries,
    build_unsorted_fact,
)
from epilake.plans.gold import FACT_TABLE
from epilake.plans.silver import (
    CASES,
    COUNTRY_META,
    require_complete,
    with_audit_timestamp,
)
from epilake.session import run_concurrently
from epilake.sources.feed import parse_country_records
from epilake.storage.layers import Layer
from epilake.storage.partitioned import PartitionedTable
from epilake.storage.scratch import materialize

REVISION_TABLE = "case_revisions"

# A revision replaces the entire row for this key; the latest revision takes precedence.
CASE_KEY = ("iso_code", "date", "country")
REVISION_ORDER = ("received_at", "revision_id")

# The latest record for a country is chosen by fetch time, then payload ID, then position within the payload.
FEED_ORDER = ("fetched_at", "payload_id", "record_no")
CURRENT_META_TABLE = "silver_dim_country_meta_current"

_REVISION_TYPES = dict(zip(REVISION_ORDER, ("timestamp_ntz", "long")))
_FEED_TYPES = dict(zip(FEED_ORDER, ("timestamp_ntz", "long", "int")))


def clean_revisions(revisions_df: DataFrame) -> DataFrame:
    """Filter and clean a batch or stream of revision messages using the same rules as the cases table."""
    return CASES.clean(revisions_df, carry=("revision_id", "received_at"))


def get_cases_table(silver: Layer) -> PartitionedTable:
    """Return the partitioned silver cases table that revisions are merged into."""
    return PartitionedTable(silver, CASES.name, CASE_KEY)


def get_fact_table(gold: Layer) -> PartitionedTable:
    """Return the partitioned fact table used for incremental refreshes."""
    return PartitionedTable(gold, FACT_TABLE, DAY_KEY)


def with_null_revision(cases_df: DataFrame) -> DataFrame:
    """Add any missing revision columns as nulls, marking the case rows as unrevised."""
    return add_missing_columns(cases_df, _REVISION_TYPES)


def write_partitioned_tables(inputs: FactInputs, silver: Layer, gold: Layer) -> None:
    """Overwrite the silver cases table and the fact table, partitioning them up front for later revisions."""
    cases_table = get_cases_table(silver)
    cases_table.replace(with_null_revision(with_audit_timestamp(inputs.cases)))
    get_fact_table(gold).replace(
        build_unsorted_fact(replace(inputs, cases=CASES.stored(silver))),
        sized_like=cases_table.layout,
    )


def merge_revisions(revisions_df: DataFrame, silver: Layer) -> DataFrame:
    """Upsert revision messages into the silver cases table, and return the latest message per key."""
    cases_table = get_cases_table(silver)
    cases_table.adopt(_REVISION_TYPES)
    return cases_table.upsert(
        with_audit_timestamp(clean_revisions(revisions_df)), REVISION_ORDER
    )


def affected_days(cases_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return the country-date keys needed for recomputation, flagged ``stale`` if their stored rows may change.

    Each date present for an ISO code has at least one row, so a revision affects at most the next six such dates,
    which each need a lookback of at most six. The window has one row per date, regardless of the country's row count.
    """
    (cases_df,) = prefilter([cases_df], revised_df.select("iso_code").distinct())
    dfs_by_flag = {"listed": cases_df, "revised": revised_df}
    days_df = union_all(
        df.select(*DAY_KEY, F.lit(True).alias(flag)) for flag, df in dfs_by_flag.items()
    )
    days_df = (
        days_df.groupBy(*DAY_KEY)
        .agg(*(F.max(flag).alias(flag) for flag in dfs_by_flag))
        .filter("listed")
    )

    lookback = ROLLING_ROWS - 1
    window = Window.partitionBy("iso_code").orderBy("date")
    is_stale, is_needed = (
        F.count("revised").over(window.rowsBetween(-lookback, end)) > 0
        for end in (0, lookback)
    )
    return (
        days_df.select(*DAY_KEY, is_stale.alias("stale"), is_needed.alias("needed"))
        .filter("needed")
        .drop("needed")
    )


def refresh_fact(inputs: FactInputs, revised_df: DataFrame, gold: Layer) -> None:
    """Recompute the fact rows affected by the keys in ``revised_df``. ``inputs`` must contain the merged cases."""
    fact_table = get_fact_table(gold)
    fact_table.adopt()
    days_df = materialize(affected_days(inputs.cases, revised_df), "affected_days")
    needed_days, stale_days, (countries_df,) = run_concurrently(
        gold.spark,
        lambda: DaySet.of(days_df, *DAY_KEY),
        lambda: DaySet.of(days_df.filter("stale"), *DAY_KEY),
        lambda: prefilter([inputs.countries], days_df.select("iso_code").distinct()),
    )
    cases_df, *panel_dfs = map(
        needed_days.keep,
        (inputs.cases, inputs.tests, inputs.hospital, inputs.vaccination),
    )
    recomputed_df = stale_days.keep(
        build_unsorted_fact(
            FactInputs(materialize(cases_df, "needed_cases"), *panel_dfs, countries_df)
        )
    )
    fact_table.rewrite(
        stale_days.days,
        lambda existing_df: stale_days.drop(existing_df).unionByName(recomputed_df),
    )


def apply_revisions(
    revisions_df: DataFrame,
    silver: Layer,
    gold: Layer,
    inputs: FactInputs | None = None,
) -> None:
    """Merge revisions into silver, then refresh the fact table. Safe to rerun if interrupted between the two steps.

    The other panels and the population come from ``inputs``, by default from the silver layer, which must be complete.
    """
    if inputs is None:
        require_complete(silver)
    revised_df = merge_revisions(revisions_df, silver)
    refresh_fact(
        replace(inputs or FactInputs.stored(silver), cases=CASES.stored(silver)),
        revised_df,
        gold,
    )


def get_current_meta_table(silver: Layer) -> PartitionedTable:
    """Return the current country metadata table, which has one row per ISO code and is updated from the feed."""
    return PartitionedTable(silver, CURRENT_META_TABLE, ("iso_code",), day=None)


def initialize_current_meta(metadata_df: DataFrame, table: PartitionedTable) -> None:
    """Initialize the table with the most complete cleaned metadata row per ISO code."""
    table.replace(
        add_missing_columns(dedupe_countries(metadata_df), _FEED_TYPES),
        sized_like=metadata_df,
    )


def upsert_meta(payloads_df: DataFrame, table: PartitionedTable) -> DataFrame:
    """Upsert feed responses and return the table with each ISO code's ``change_kind``: inserted, updated or kept."""
    existing_codes_df = materialize(
        table.read().select("iso_code", F.lit(True).alias("known")), "known_codes"
    )
    upserted_df = table.upsert(
        COUNTRY_META.clean(parse_country_records(payloads_df), carry=FEED_ORDER),
        FEED_ORDER,
    )
    change_kind = (
        F.when(F.col("known"), "updated").otherwise("inserted").alias("change_kind")
    )
    changes_df = upserted_df.join(existing_codes_df, "iso_code", "left").select(
        "iso_code", change_kind
    )
    current_df = table.read().select(*COUNTRY_META.columns)
    return current_df.join(changes_df, "iso_code", "left").fillna(
        {"change_kind": "kept"}
    )
