"""Regional disease burden and hospital load, normalized by population and bed capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import total
from epilake.functions.dates import week_start
from epilake.functions.ratios import per_100k
from epilake.plans.fact import DAY_KEY


def weekly_rollup(cases: DataFrame, enriched: DataFrame) -> DataFrame:
    """Roll up weekly cases and deaths by sub-region, region and world.

    Rates per 100,000 use only the population of the countries that reported.
    """
    measure_sums = [
        total(measure).alias(measure) for measure in ("new_cases", "new_deaths")
    ]
    weekly_totals = cases.groupBy(
        "iso_code", week_start(F.col("date")).alias("week_start")
    ).agg(*measure_sums)
    with_regions = weekly_totals.join(enriched.filter("population > 0"), "iso_code")

    group_cols = ["week_start", "region", "subregion"]
    level = (
        F.when(F.grouping("region") == 1, "world")
        .when(F.grouping("subregion") == 1, "region")
        .otherwise("subregion")
    )
    area_totals = with_regions.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        level.alias("area_level"),
        F.count("*").alias("n_countries"),
        F.sum("population").alias("population"),
        *measure_sums,
    )
    rates = [
        per_100k(F.col("new_cases"), F.col("population")).alias("cases_per_100k"),
        per_100k(F.col("new_deaths"), F.col("population")).alias("deaths_per_100k"),
    ]
    metric_cols = ["n_countries", "population", "new_cases", "new_deaths", *rates]
    return area_totals.select(
        "week_start", "area_level", "region", "subregion", *metric_cols
    )


def monthly_hospital_peaks(hospital: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each country's monthly peak in hospital patients, as a count and as a percentage of bed capacity."""
    daily = hospital.dropna(subset="hosp_patients").groupBy(*DAY_KEY)
    daily = daily.agg(
        F.max("hosp_patients").alias("patients"),
        F.max("icu_patients").alias("icu_patients"),
    )
    monthly = daily.groupBy(
        "iso_code", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("days_reported"),
        F.max("patients").alias("peak_patients"),
        F.min_by("date", F.struct(-F.col("patients"), "date")).alias("peak_date"),
        F.max("icu_patients").alias("peak_icu_patients"),
    )
    countries_with_beds = countries.filter(
        "population > 0 AND hospital_beds_per_thousand > 0"
    )
    beds = countries_with_beds.selectExpr(
        "iso_code", "population * hospital_beds_per_thousand / 1000 AS beds"
    )
    bed_share = F.try_divide(F.col("peak_patients") * 100.0, "beds").alias(
        "bed_share_pct"
    )
    return monthly.join(beds, "iso_code", "left").select(*monthly.columns, bed_share)
