"""Daily time series per country: moving averages, forward fills and as-of lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.dates import is_plausible_date
from epilake.functions.ratios import capped, percent
from epilake.operators.reshape import union_all
from epilake.plans.fact import DAY_KEY
from epilake.storage.scratch import materialize

# The main cumulative and point-in-time measures of each silver panel.
MAIN_MEASURES = {
    "silver_cases": ("total_cases", "total_deaths"),
    "silver_tests": ("total_tests",),
    "silver_hospital": ("hosp_patients", "icu_patients"),
    "silver_vaccination": (
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_boosters",
    ),
}


def aggregate_daily_totals(cases: DataFrame) -> DataFrame:
    """Sum cases and deaths per country and date across all districts and duplicates. Unreported totals are null."""
    by_day = cases.groupBy(*DAY_KEY)
    return by_day.agg(
        F.sum("new_cases").alias("daily_cases"),
        F.sum("new_deaths").alias("daily_deaths"),
    )


def full_vaccination_reports(vaccination: DataFrame) -> DataFrame:
    """Return the maximum ``people_fully_vaccinated`` per country and date, excluding nulls and implausible dates."""
    reports = vaccination.filter(
        F.col("people_fully_vaccinated").isNotNull() & is_plausible_date(F.col("date"))
    )
    return reports.groupBy(*DAY_KEY).agg(
        F.max("people_fully_vaccinated").alias("people_fully_vaccinated")
    )


def forward_fill_dates(daily: DataFrame) -> DataFrame:
    """Forward-fill missing dates between each country's rows, keeping the source row's date as ``observed_on``."""
    next_date = F.lead("date").over(Window.partitionBy("iso_code").orderBy("date"))
    intervals = daily.withColumns(
        {
            "observed_on": F.col("date"),
            "_until": F.coalesce(F.date_sub(next_date, 1), "date"),
        }
    )
    # Use integer offsets because a date sequence would depend on the session time zone.
    exploded = intervals.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.datediff("_until", "date")))
    )
    return exploded.withColumn("date", F.date_add("date", "_step")).drop(
        "_until", "_step"
    )


def compute_moving_average(cases: DataFrame) -> DataFrame:
    """Compute mean cases per reported day over the last seven calendar days, and the week-over-week growth ratio."""
    date_window = Window.partitionBy("iso_code").orderBy(F.unix_date("date"))
    current_week = date_window.rangeBetween(-6, 0)
    prior_week = date_window.rangeBetween(-13, -7)
    current_total = F.sum("daily_cases").over(current_week)
    prior_total = F.sum("daily_cases").over(prior_week)
    days_reported = F.count("daily_cases").over(current_week)
    return aggregate_daily_totals(cases).select(
        *DAY_KEY,
        "daily_cases",
        days_reported.cast("int").alias("days_reported"),
        F.try_divide(current_total, days_reported).alias("avg_7d"),
        F.when(prior_total > 0, current_total / prior_total).alias("week_growth"),
    )


def get_latest_values(
    panels: Mapping[str, DataFrame],
    measures: Mapping[str, Sequence[str]] = MAIN_MEASURES,
) -> DataFrame:
    """Return the latest non-null value per country and measure.

    ``days_stale`` is relative to the measure's most recent date across all countries.
    """

    def get_panel_latest(panel: DataFrame, names: Sequence[str]) -> DataFrame:
        reports = [
            F.struct(
                F.col("date").alias("last_date"), F.col(name).alias("latest_value")
            )
            for name in names
        ]
        agg_exprs = [
            F.max(F.when(F.col(name).isNotNull(), report)).alias(name)
            for name, report in zip(names, reports)
        ]
        by_code = (
            panel.dropna("all", subset=list(names)).groupBy("iso_code").agg(*agg_exprs)
        )
        return (
            by_code.unpivot("iso_code", None, "measure", "last")
            .dropna()
            .select("iso_code", "measure", "last.*")
        )

    latest = materialize(
        union_all(
            get_panel_latest(panels[panel], names) for panel, names in measures.items()
        ),
        "latest",
    )
    max_date_by_measure = latest.groupBy("measure").agg(
        F.max("last_date").alias("freshest")
    )
    staleness = F.datediff("freshest", "last_date").alias("days_stale")
    return latest.join(F.broadcast(max_date_by_measure), "measure").select(
        *latest.columns, staleness
    )


def forward_fill_coverage(vaccination: DataFrame, countries: DataFrame) -> DataFrame:
    """Forward-fill full vaccination coverage for every date between each country's first and last report."""
    reports = full_vaccination_reports(vaccination).join(
        countries.select("iso_code", "population"), "iso_code", "left"
    )
    coverage = capped(percent(F.col("people_fully_vaccinated"), F.col("population")))
    filled = forward_fill_dates(reports.withColumn("fully_vax_pct", coverage))
    return filled.select(
        *DAY_KEY, "observed_on", "people_fully_vaccinated", "fully_vax_pct"
    )


def join_policies_asof(cases: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each country's daily cases to the latest policy on or before that date, using the strictest on ties.

    The as-of join uses a union and a per-country window to avoid matching each date to every earlier policy.
    """
    policy = F.struct(
        F.col("date").alias("policy_date"),
        "stringency_index",
        "c6_stay_at_home_requirements",
    )
    valid_policies = policies.dropna(subset=[*DAY_KEY, "stringency_index"])
    daily_policy = valid_policies.groupBy(*DAY_KEY).agg(F.max(policy).alias("policy"))
    timeline = union_all([daily_policy, aggregate_daily_totals(cases)]).withColumn(
        "is_case_day", F.col("policy").isNull()
    )

    window = (
        Window.partitionBy("iso_code")
        .orderBy("date", "is_case_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "policy", F.last("policy", ignorenulls=True).over(window)
    )
    return filled.filter("is_case_day").select(*DAY_KEY, "daily_cases", "policy.*")
