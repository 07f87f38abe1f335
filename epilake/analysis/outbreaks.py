"""Outbreak wave detection and case-to-death lag analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.analysis.series import aggregate_daily_totals, forward_fill_dates
from epilake.functions.aggregates import correlation
from epilake.functions.dates import is_plausible_date
from epilake.functions.numbers import WIDE_INTEGER, truncating_divide


def detect_waves(
    cases: DataFrame,
    countries: DataFrame,
    weekly_per_100k: int = 50,
    min_days: int = 14,
) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days with 7-day incidence at or above ``weekly_per_100k``.

    Days without a report count as 0.
    """
    threshold = truncating_divide(
        F.col("population").cast(WIDE_INTEGER) * weekly_per_100k + 99_999,
        F.lit(100_000),
    )
    thresholds = countries.filter("population > 0").select(
        "iso_code", threshold.alias("threshold")
    )
    reported = aggregate_daily_totals(
        cases.filter(is_plausible_date(F.col("date")))
    ).join(thresholds, "iso_code")
    zero_filled_cases = F.coalesce(
        F.when(F.col("date") == F.col("observed_on"), F.col("daily_cases")), F.lit(0)
    )
    daily = forward_fill_dates(reported).withColumn("daily_cases", zero_filled_cases)

    window = Window.partitionBy("iso_code").orderBy("date")
    high_incidence = daily.withColumn(
        "weekly", F.sum("daily_cases").over(window.rowsBetween(-6, 0))
    ).filter("weekly >= threshold")
    # Gaps and islands: date minus row number is constant across consecutive days.
    runs = high_incidence.withColumn(
        "run", F.unix_date("date") - F.row_number().over(window)
    ).groupBy("iso_code", "run")
    summary = runs.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
        F.min_by("date", F.struct(-F.col("weekly"), "date")).alias("peak_date"),
        F.max("weekly").alias("peak_weekly_cases"),
        F.sum("daily_cases").alias("wave_cases"),
    )
    return summary.filter(F.col("n_days") >= min_days).drop("run")


def death_lag_correlations(
    cases: DataFrame, max_lag_days: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Correlate daily cases with subsequent deaths, per country and lag in calendar days.

    A forward-looking window collects the deaths for each day, so the pairs are aggregated without another shuffle.
    """
    lookahead_window = (
        Window.partitionBy("iso_code")
        .orderBy(F.unix_date("date"))
        .rangeBetween(0, max_lag_days)
    )
    report = F.when(
        F.col("daily_deaths").isNotNull(),
        F.struct(F.col("date").alias("death_date"), "daily_deaths"),
    )
    daily = (
        aggregate_daily_totals(cases)
        .withColumn("later", F.collect_list(report).over(lookahead_window))
        .dropna(subset="daily_cases")
    )
    pairs = daily.select("iso_code", "date", "daily_cases", F.inline("later"))
    by_lag = pairs.groupBy(
        "iso_code", F.datediff("death_date", "date").alias("lag_days")
    )
    stats = by_lag.agg(
        F.count("*").alias("n_pairs"),
        correlation("daily_cases", "daily_deaths").alias("correlation"),
    )
    return stats.filter(F.col("n_pairs") >= min_pairs)
