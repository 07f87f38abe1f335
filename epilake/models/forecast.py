"""One-week-ahead case forecasts from a weekly growth model pooled across all countries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.dates import week_start
from epilake.operators.regression import fit_least_squares
from epilake.storage.scratch import materialize

FIRST_TEST_WEEK = date(2021, 3, 1)

# All features use the ln(1 + cases) scale. Steady growth tends to persist, while a jump beyond it is usually a
# temporary reporting backlog. Acceleration decays, and cases revert to the country's historical mean.
FEATURES = ("momentum", "jump", "acceleration", "level")

_STEADY_GROWTH, _USUAL_LEVELS = 1.0, 3.0
_FULL_WEEK_MASK = 0b1111111
_LARGEST_LOG = 50.0


def growth_features(cases: DataFrame) -> DataFrame:
    """Build the ``growth`` target and lagged features for each complete week that follows two complete weeks."""
    grouped = cases.dropna(subset="new_cases").groupBy(
        "iso_code", week_start(F.col("date")).alias("week_start")
    )
    weeks = grouped.agg(
        F.greatest(F.sum("new_cases"), F.lit(0)).alias("actual_cases"),
        F.expr("bit_or(shiftleft(1, weekday(date)))").alias("weekdays"),
    )
    complete_weeks = weeks.filter(F.col("weekdays") == _FULL_WEEK_MASK).withColumn(
        "log_cases", F.log1p("actual_cases")
    )

    week_window = Window.partitionBy("iso_code").orderBy("week_start")

    def lag_log_cases(n: int) -> Column:
        is_contiguous = F.lag("week_start", n).over(week_window) == F.date_sub(
            "week_start", 7 * n
        )
        return F.when(is_contiguous, F.lag("log_cases", n).over(week_window))

    history = complete_weeks.withColumns(
        {
            "previous_cases": F.lag("actual_cases").over(week_window),
            "usual": F.avg("log_cases").over(
                week_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            **{f"back_{n}": lag_log_cases(n) for n in (1, 2, 3)},
        }
    )
    lag_1, lag_2, lag_3 = (F.col(f"back_{n}") for n in (1, 2, 3))
    momentum = _clip(lag_1 - lag_2, _STEADY_GROWTH)
    return history.dropna(subset=["back_1", "back_2"]).select(
        "iso_code",
        "week_start",
        "previous_cases",
        "actual_cases",
        (F.col("log_cases") - lag_1).alias("growth"),
        momentum.alias("momentum"),
        (lag_1 - lag_2 - momentum).alias("jump"),
        F.when(lag_3.isNull(), 0.0)
        .otherwise(momentum - _clip(lag_2 - lag_3, _STEADY_GROWTH))
        .alias("acceleration"),
        _clip(lag_1 - F.col("usual"), _USUAL_LEVELS).alias("level"),
    )


def forecast_weeks(
    cases: DataFrame, first_test_week: date = FIRST_TEST_WEEK
) -> DataFrame:
    """Train on weeks that end before ``first_test_week`` and return forecast and actual cases for each test week."""
    weeks = materialize(growth_features(cases), "weeks")
    model = fit_least_squares(
        weeks.filter(F.date_add("week_start", 6) < first_test_week), FEATURES, "growth"
    ).rounded(6)
    log_forecast = F.greatest(
        _clip(F.log1p("previous_cases") + model.predict(), _LARGEST_LOG), F.lit(0.0)
    )
    return weeks.filter(F.col("week_start") >= first_test_week).select(
        "iso_code",
        "week_start",
        "previous_cases",
        "actual_cases",
        F.expm1(log_forecast).alias("forecast_cases"),
    )


def _clip(value: Column, bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))
