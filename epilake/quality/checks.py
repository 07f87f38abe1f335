"""Data quality checks for keys, joins and time series. Panels are reduced to one row per day before windowing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.dates import is_plausible_date
from epilake.functions.ratios import percent
from epilake.operators.components import find_connected_components
from epilake.operators.joins import join_skewed
from epilake.operators.reshape import union_with_label
from epilake.plans.fact import DAY_KEY
from epilake.plans.silver import PANELS
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize

DUPLICATE_KEYS_VIEW = "quality_duplicate_keys"
NULL_KEYS_VIEW = "quality_null_keys"

# Conflict name -> (column, upper bound column). A row is in conflict when the first exceeds the second.
VACCINATION_BOUNDS = {
    "people_over_doses": ("people_vaccinated", "total_vaccinations"),
    "fully_over_people": ("people_fully_vaccinated", "people_vaccinated"),
    "boosters_over_doses": ("total_boosters", "total_vaccinations"),
}


def duplicate_keys_query(
    tables: Mapping[str, str], keys: Sequence[str] = DAY_KEY
) -> str:
    """Build SQL to find duplicate keys with no null columns. ``tables`` maps labels to SQL table names."""
    key_list = ", ".join(keys)
    not_null_condition = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, {key_list}, count(*) AS cnt FROM {table}"
        f" WHERE {not_null_condition} GROUP BY {key_list} HAVING count(*) > 1"
        for label, table in tables.items()
    )


def null_keys_query(tables: Mapping[str, str], keys: Sequence[str] = DAY_KEY) -> str:
    """Build SQL to count each table's total rows and rows with a null in any key column."""
    null_condition = " OR ".join(f"{key} IS NULL" for key in keys)
    return " UNION ALL ".join(
        f"SELECT '{label}' AS tbl, count(*) AS n_rows, count_if({null_condition}) AS null_keys FROM {table}"
        for label, table in tables.items()
    )


def publish_temp_view(
    view_name: str,
    build_query: Callable[[Mapping[str, str]], str],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Register a check over DataFrames as a temporary view and return the view as a DataFrame."""
    spark = next(iter(tables.values())).sparkSession
    spark.sql(
        build_query({name: f"{{{name}}}" for name in tables}), **tables
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def publish_quality_views(bronze: Layer, silver: Layer) -> None:
    """Create silver views of duplicate keys in the silver panels and null keys in the available bronze panels."""
    silver_tables = {panel.name: silver.registered(panel.name) for panel in PANELS}
    bronze_tables = {
        panel.source: bronze.registered(panel.source)
        for panel in PANELS
        if bronze.holds(panel.source)
    }
    silver.publish(DUPLICATE_KEYS_VIEW, duplicate_keys_query(silver_tables))
    if bronze_tables:
        silver.publish(NULL_KEYS_VIEW, null_keys_query(bronze_tables))


def audit_joins(cases: DataFrame, panels: Mapping[str, DataFrame]) -> DataFrame:
    """Count the days that match cases, are missing from either side, or cause join fan-out, per panel and ISO code.

    Uses a single aggregation over all tables instead of joining them.
    """
    join_keys = union_with_label(
        {name: df.select(*DAY_KEY) for name, df in {"_cases": cases, **panels}.items()},
        "panel",
    )
    daily_counts = join_keys.groupBy(*DAY_KEY).agg(
        *(
            F.count_if(F.col("panel") == name).alias(name)
            for name in ("_cases", *panels)
        )
    )
    in_cases = F.col("_cases") > 0
    audits = [
        F.struct(
            F.lit(name).alias("panel"),
            "iso_code",
            F.count_if(in_cases & (F.col(name) > 0)).alias("matched_days"),
            F.count_if(in_cases & (F.col(name) == 0)).alias("unmatched_days"),
            F.count_if(~in_cases & (F.col(name) > 0)).alias("lost_days"),
            F.count_if(in_cases & (F.col(name) > 1)).alias("multiplying_days"),
        )
        for name in panels
    ]
    audits_by_code = daily_counts.groupBy("iso_code").agg(
        F.array(*audits).alias("audits")
    )
    return audits_by_code.select(F.inline("audits")).filter(
        "matched_days + unmatched_days + lost_days > 0"
    )


def find_running_total_breaks(cases: DataFrame) -> DataFrame:
    """Find days when a location's running total decreased or its daily change differs from ``new_cases``."""
    reported = cases.dropna(subset=["country", "total_cases"])
    case_counts = F.struct("total_cases", "new_cases")
    daily_max = reported.groupBy("iso_code", "country", "date").agg(
        F.max(case_counts).alias("kept")
    )
    date_window = Window.partitionBy("iso_code", "country").orderBy("date")
    previous_total = F.when(
        F.lag("date").over(date_window) == F.date_sub("date", 1),
        F.lag("kept.total_cases").over(date_window),
    )
    return (
        daily_max.select(
            "iso_code",
            "country",
            "date",
            previous_total.alias("previous_total"),
            "kept.*",
        )
        .withColumn("unexplained", F.expr("total_cases - previous_total - new_cases"))
        .withColumn("total_fell", F.expr("total_cases < previous_total"))
        .filter("total_fell OR unexplained != 0")
    )


def find_reporting_gaps(cases: DataFrame) -> DataFrame:
    """Find date ranges with no case count between consecutive reports for each ISO code."""
    reported_days = (
        cases.filter(F.col("new_cases").isNotNull() & is_plausible_date(F.col("date")))
        .select(*DAY_KEY)
        .distinct()
    )
    next_report_date = F.lead("date").over(
        Window.partitionBy("iso_code").orderBy("date")
    )
    gaps = reported_days.select(
        "iso_code",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub(next_report_date, 1).alias("gap_end"),
        (F.datediff(next_report_date, "date") - 1).alias("n_days"),
    )
    return gaps.filter("n_days > 0")


def find_population_mismatches(
    enriched: DataFrame, tolerance_pct: float = 5.0
) -> DataFrame:
    """Find countries whose two population values differ by more than the tolerance, which distorts all their rates."""
    gap_pct = percent(F.col("population_diff"), F.col("population")).alias("gap_pct")
    comparison = enriched.select(
        "iso_code", "population", "population_api", "population_diff", gap_pct
    )
    return comparison.filter(
        (F.abs("gap_pct") > tolerance_pct)
        | F.expr("population = 0 AND population_api != 0")
    )


def find_vaccination_conflicts(
    vaccination: DataFrame, countries: DataFrame
) -> DataFrame:
    """Summarize the days when a vaccination metric exceeds its upper bound, per ISO code and ``conflict``."""
    flags = [
        F.max(F.col(metric) > F.col(bound)).alias(name)
        for name, (metric, bound) in VACCINATION_BOUNDS.items()
    ]
    daily_flags = vaccination.groupBy(*DAY_KEY).agg(
        *flags, F.max("people_vaccinated").alias("people")
    )
    daily_flags = daily_flags.join(countries, "iso_code", "left").withColumn(
        "people_over_population", F.expr("people > population")
    )
    conflicts = daily_flags.unpivot(
        list(DAY_KEY),
        [*VACCINATION_BOUNDS, "people_over_population"],
        "conflict",
        "found",
    )
    aggregates = [
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    return conflicts.filter("found").groupBy("iso_code", "conflict").agg(*aggregates)


def find_alias_groups(cases: DataFrame, metadata: DataFrame) -> DataFrame:
    """Group ISO codes that are transitively linked by shared names, which make lookups by name ambiguous.

    Each code is linked only to the minimum code for each of its names, avoiding an edge between every pair.
    """
    code_names = cases.select("iso_code", F.col("country").alias("name")).union(
        metadata.select("iso_code", "country_name")
    )
    code_names = materialize(code_names.filter("iso_code != ''").distinct(), "labels")
    named_codes = code_names.filter("name != ''")
    edges = join_skewed(
        named_codes,
        named_codes.groupBy("name").agg(F.min("iso_code").alias("smallest")),
        ["name"],
    )
    components = find_connected_components(edges.select("iso_code", "smallest")).toDF(
        "iso_code", "group_code"
    )

    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes = (
        code_names.select("iso_code").distinct().join(components, "iso_code", "left")
    )
    grouped = codes.withColumn("group_code", F.coalesce("group_code", "iso_code"))
    return join_skewed(grouped, group_sizes, ["group_code"], "left").fillna(
        {"group_size": 1}
    )
