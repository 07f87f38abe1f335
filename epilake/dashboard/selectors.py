"""Dashboard filter options: regions, country names and country cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.dashboard.model import GoldModel
from epilake.functions.text import is_in_ignore_case, starts_with_ignore_case
from epilake.operators.joins import join_salted, join_skewed
from epilake.operators.reshape import create_literal_df
from epilake.plans.fact import DAY_KEY
from epilake.storage.scratch import materialize

# The region filter's label for "no filter".
ALL_REGIONS = "(Todas)"

# Region prefix for the Americas, and the corresponding continent labels in the cases panel.
AMERICAS_PREFIX = "amer"
AMERICAS_CONTINENTS = (
    "NORTH AMERICA",
    "SOUTH AMERICA",
    "CENTRAL AMERICA",
    "CARIBBEAN",
    "LATIN AMERICA",
    "AMERICAS",
)


def latest_date(gold: GoldModel) -> DataFrame:
    """Return the latest date in the fact table as ``max_dt``."""
    return gold.labels.agg(F.max("date").alias("max_dt"))


def country_codes(gold: GoldModel) -> DataFrame:
    """Return the sorted country codes that have a time series."""
    return gold.labels.select("iso_code").distinct().orderBy("iso_code")


def regions(gold: GoldModel) -> DataFrame:
    """Return the sorted regions available in the region filter."""
    return gold.enriched.select("region").dropna().distinct().orderBy("region")


def countries(gold: GoldModel) -> DataFrame:
    """Return each name/code pair with the name's resolved code and flags for snapshot and Americas membership."""
    key_cols = ["country", "iso_code"]
    labels = join_salted(
        gold.labels,
        gold.snapshot_days.withColumn("in_snapshot", F.lit(True)),
        DAY_KEY,
        "left",
    )
    pairs = materialize(
        labels.groupBy(*key_cols).agg(
            (F.count("in_snapshot") > 0).alias("in_snapshot")
        ),
        "countries",
    )
    min_codes = (
        pairs.dropna(subset="country")
        .groupBy("country")
        .agg(F.min("iso_code").alias("resolved_code"))
    )
    resolved = join_skewed(pairs, min_codes, ["country"], "left")
    flagged = join_skewed(
        resolved,
        cohort(gold).withColumn("in_cohort", F.lit(True)),
        ["iso_code"],
        "left",
    )
    in_cohort = F.col("in_cohort").isNotNull().alias("in_cohort")
    return flagged.select(*key_cols, "resolved_code", "in_snapshot", in_cohort).orderBy(
        *map(F.asc_nulls_last, key_cols)
    )


def cohort(
    gold: GoldModel,
    prefix: str = AMERICAS_PREFIX,
    continents: Sequence[str] = AMERICAS_CONTINENTS,
) -> DataFrame:
    """Return the country codes whose region starts with ``prefix``, falling back to ``continents`` if none match.

    Regions are checked first, so the common case avoids scanning the fact table.
    """
    by_region = gold.enriched.filter(in_regions(prefix)).select("iso_code")
    return continent_cohort(gold, continents) if by_region.isEmpty() else by_region


def continent_cohort(
    gold: GoldModel, continents: Sequence[str] = AMERICAS_CONTINENTS
) -> DataFrame:
    """Return the country codes with at least one row in ``continents``. Does not require the metadata feed."""
    return (
        gold.labels.filter(is_in_ignore_case(F.col("continent"), continents))
        .select("iso_code")
        .distinct()
    )


def in_regions(prefix: str) -> Column:
    """Check whether a row's region starts with ``prefix``, ignoring case."""
    return starts_with_ignore_case(F.col("region"), prefix)


def resolve_country_codes(
    df: DataFrame, names: Sequence[str], within: DataFrame | None = None
) -> dict[str, str]:
    """Map each upper-cased name to its minimum code, restricted to ``within`` if given. Unknown names are skipped.

    Collects one row per requested name, so the codes can be used in a literal filter for file pruning.
    """
    upper_names = [name.upper() for name in names]
    pairs = df.filter(F.col("country").isin(upper_names)).select("country", "iso_code")
    if within is not None:
        pairs = pairs.distinct().join(within, "iso_code", "left_semi")
    return dict(pairs.groupBy("country").agg(F.min("iso_code")).collect())


def region_choices(gold: GoldModel, region_filter: str | None) -> DataFrame:
    """Return the selected ``region_filter`` as a single row, or all filter options if it is ``None``."""
    label = ALL_REGIONS if region_filter is None else region_filter
    option = create_literal_df(
        gold.enriched.sparkSession, [(label,)], "region_filter string"
    )
    return (
        option
        if region_filter is not None
        else option.union(gold.enriched.select("region").dropna().distinct())
    )


def apply_region_filter(
    df: DataFrame, gold: GoldModel, region_filter: str | None
) -> DataFrame:
    """Filter rows by region and add the matching filter option as a ``region_filter`` column.

    A specific region keeps only its country codes, and ``ALL_REGIONS`` keeps all rows. ``None`` computes every option
    in one pass, so a row appears once for ``ALL_REGIONS`` and once for its own region.
    """
    if region_filter == ALL_REGIONS:
        return df.withColumn("region_filter", F.lit(ALL_REGIONS))
    region_lookup = gold.enriched.select(
        "iso_code", F.col("region").alias("region_filter")
    )
    if region_filter is not None:
        return join_skewed(
            df,
            region_lookup.filter(F.col("region_filter") == region_filter),
            ["iso_code"],
        )
    with_region = join_skewed(df, region_lookup, ["iso_code"], "left")
    filter_options = F.explode(F.array(F.lit(ALL_REGIONS), "region_filter"))
    return with_region.withColumn("region_filter", filter_options).dropna(
        subset="region_filter"
    )
