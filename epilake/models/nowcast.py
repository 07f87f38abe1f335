"""Nowcast the settled values of recent daily case counts from historical revisions to counts of the same age.

This is a chain-ladder estimate with empirical intervals. The revision log gives each older country-day's count at
every age, along with its final value. Recent days are matched to this history by age and revision state. Point
estimates use the country's own history, since revision patterns vary widely by country; intervals pool all countries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.ranking import get_latest_records
from epilake.operators.reshape import union_all
from epilake.plans.fact import DAY_KEY
from epilake.plans.revisions import CASE_KEY, REVISION_ORDER
from epilake.storage.scratch import materialize

# Ages in days at which historical counts are sampled. Other ages are rounded down to the nearest of these.
REFERENCE_AGES = (0, 1, 2, 3, 5, 7, 10, 14, 21, 28, 42, 56)

# Age in days at which a count becomes a historical sample. Revisions from this age on collapse into one final step.
SETTLE_DAYS = 42

# The first report has no arrival timestamp, so it gets a sentinel age that sorts before any revision.
_FIRST_REPORT = -1

# Round drift to 0.001 for the interval bounds, to limit the distinct values held by the percentile aggregate.
_DRIFT_STEPS = 1_000

# Minimum sample size for a country's likely growth. Mean growth is shrunk towards a zero prior of comparable weight.
_MIN_COUNTRY_SAMPLES = 20
_ZERO_GROWTH_PRIOR_WEIGHT = 50


def build_revision_histories(
    cases: DataFrame, revisions: DataFrame, settle_days: int
) -> DataFrame:
    """Return each country-day's case count ``changes`` by age, and its age at the country's first revision."""
    delay = F.datediff(F.col("received_at").cast("date"), "date")
    age = F.least(F.greatest(delay, F.lit(0)), F.lit(settle_days))
    revisions_with_age = revisions.select(
        *CASE_KEY, *REVISION_ORDER, "new_cases", age.alias("age")
    )
    latest_per_age = get_latest_records(
        revisions_with_age, [*CASE_KEY, "age"], REVISION_ORDER
    )
    first_reports = (
        cases.dropna(subset="new_cases")
        .groupBy(*CASE_KEY)
        .agg(F.sum("new_cases").alias("new_cases"))
    )
    versions = union_all(
        [first_reports.withColumn("age", F.lit(_FIRST_REPORT)), latest_per_age]
    )

    change = F.col("new_cases") - F.lag("new_cases", default=0).over(
        Window.partitionBy(*CASE_KEY).orderBy("age")
    )
    changes = (
        versions.fillna({"new_cases": 0})
        .withColumn("change", change)
        .groupBy(*DAY_KEY, "age")
        .agg(F.sum("change").alias("change"))
    )
    histories = changes.groupBy(*DAY_KEY).agg(
        F.collect_list(F.struct("age", "change")).alias("changes")
    )
    first_revision_dates = revisions.groupBy("iso_code").agg(
        F.min("received_at").cast("date").alias("first_message")
    )
    opened_at = F.datediff("first_message", "date").alias("opened_at")
    return histories.join(first_revision_dates, "iso_code", "left").select(
        *DAY_KEY, "changes", opened_at
    )


def nowcast(
    cases: DataFrame,
    revisions: DataFrame,
    as_of: date | None = None,
    settle_days: int = SETTLE_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the settled count of each country-day that is less than ``settle_days`` old on ``as_of``.

    ``as_of`` defaults to the last update date. Later revisions are ignored, so pass an earlier date to backtest.

    Returns ``reported_cases`` with the likely outcome, ``nowcast_cases``, and the mean, ``expected_cases``. Use the
    nowcast for individual days and the mean for sums: rare corrections affect totals but seldom any given day.

    The prediction interval is ``lower_cases`` to ``upper_cases``. Most counts never change, so ``lower_if_changed``
    and ``upper_if_changed`` give the interval conditional on a change, which occurs with ``change_probability``.
    These columns are null when ``n_precedents`` is 0.
    """
    received_date = F.col("received_at").cast("date")
    age = F.col("age_days")
    as_of_date = F.lit(as_of or _get_last_update_date(cases, revisions)).cast("date")
    histories = build_revision_histories(
        cases, revisions.filter(received_date <= as_of_date), settle_days
    )
    histories = materialize(
        histories.withColumn("age_days", F.datediff(as_of_date, "date")), "histories"
    )

    ages = F.lit([days for days in REFERENCE_AGES if days < settle_days])
    settled = histories.filter(age >= settle_days)
    drift_by_age_and_state = _estimate_drift(settled, ages, confidence)
    recent = histories.filter(age.between(0, settle_days - 1)).select(
        *DAY_KEY,
        age,
        _count_at(age).alias("reported_cases"),
        F.array_max(F.filter(ages, lambda candidate: candidate <= age)).alias(
            "precedent_age"
        ),
        _state_at(age).alias("state"),
    )
    matched = recent.join(
        F.broadcast(drift_by_age_and_state), ["precedent_age", "state"], "left"
    )
    matched = matched.join(
        _estimate_country_growth(settled, ages),
        ["iso_code", "precedent_age", "state"],
        "left",
    )
    # Cap the adjustment at the historical change in cases, so rates learnt from small counts don't distort large ones.
    max_change = F.abs(F.coalesce("likely_change", F.lit(0.0)))
    estimate = F.col("reported_cases") + F.least(
        F.greatest(_expected_change("likely_growth"), -max_change), max_change
    )
    lower, upper = (_apply_drift(F.col("tails")[i]) for i in (0, 1))
    return matched.dropna(subset="reported_cases").select(
        *DAY_KEY,
        age,
        "reported_cases",
        estimate.alias("nowcast_cases"),
        (F.col("reported_cases") + _expected_change("mean_growth")).alias(
            "expected_cases"
        ),
        F.when(lower > estimate, estimate).otherwise(lower).alias("lower_cases"),
        F.when(upper < estimate, estimate).otherwise(upper).alias("upper_cases"),
        _apply_drift(F.col("changed_tails")[0]).alias("lower_if_changed"),
        _apply_drift(F.col("changed_tails")[1]).alias("upper_if_changed"),
        "change_probability",
        F.coalesce("n_precedents", F.lit(0)).alias("n_precedents"),
    )


def backtest(
    cases: DataFrame,
    revisions: DataFrame,
    settle_days: int = SETTLE_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate the nowcast from ``settle_days`` ago against the fully revised counts, grouped by age.

    ``n_changed`` is the number of days whose count changed, and ``expected_changes`` is the predicted number.
    ``within_interval`` is the interval coverage over all days, and ``changed_within_interval`` is the conditional
    interval coverage over changed days. The totals and the mean absolute errors show whether the nowcast improves on
    the reported counts.
    """
    last_update_date = _get_last_update_date(cases, revisions)
    as_of = last_update_date and last_update_date - timedelta(days=settle_days)
    estimates = nowcast(cases, revisions, as_of, settle_days, confidence)

    was_recent = F.datediff(F.lit(as_of).cast("date"), "date").between(
        0, settle_days - 1
    )
    histories = build_revision_histories(
        cases.filter(was_recent), revisions.filter(was_recent), settle_days
    )
    actuals = histories.select(
        *DAY_KEY, _count_at(F.lit(settle_days)).alias("settled_cases")
    )

    settled_cases = F.col("settled_cases")
    in_interval = settled_cases.between(F.rint("lower_cases"), F.rint("upper_cases"))
    has_changed = settled_cases != F.col("reported_cases")
    in_changed_interval = settled_cases.between(
        F.rint("lower_if_changed"), F.rint("upper_if_changed")
    ).eqNullSafe(True)
    errors = {
        f"{prefix}_error": F.abs(F.col(f"{prefix}_cases") - settled_cases)
        for prefix in ("reported", "nowcast")
    }
    by_age = estimates.join(actuals, list(DAY_KEY)).groupBy("age_days")
    metrics = by_age.agg(
        F.count("*").alias("n_days"),
        F.count_if(has_changed).alias("n_changed"),
        F.sum("change_probability").alias("expected_changes"),
        F.avg(in_interval.cast("int")).alias("within_interval"),
        F.avg(F.when(has_changed, in_changed_interval.cast("int"))).alias(
            "changed_within_interval"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("reported_cases", "expected_cases", "settled_cases")
        ),
        *(F.avg(error).alias(name) for name, error in errors.items()),
    )
    return metrics.orderBy("age_days")


def _get_last_update_date(cases: DataFrame, revisions: DataFrame) -> date | None:
    """Return the date the latest revision was received, falling back to the latest reported date."""
    return (
        revisions.agg(F.max("received_at").cast("date")).first()[0]
        or cases.agg(F.max("date")).first()[0]
    )


def _estimate_drift(settled: DataFrame, ages: Column, confidence: float) -> DataFrame:
    """Estimate the log-scale drift from the known count to the settled count, per age and state."""
    # Most days are never revised and have zero drift whatever their count, so aggregate them before exploding by age.
    unrevised = F.array(
        F.struct(
            F.lit(_FIRST_REPORT).alias("age"), F.lit(0).cast("long").alias("change")
        )
    )
    history = F.when(
        F.array_max("changes.age") > _FIRST_REPORT, F.col("changes")
    ).otherwise(unrevised)
    history_counts = settled.groupBy(history.alias("changes"), "opened_at").agg(
        F.count("*").alias("n_days")
    )

    n_days = F.col("n_days")
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    drift = (
        F.rint(
            (_safe_log1p(F.col("settled")) - _safe_log1p(F.col("known"))) * _DRIFT_STEPS
        )
        / _DRIFT_STEPS
    )
    has_changed = F.col("settled") != F.col("known")
    by_age_and_state = _snapshots_by_age(history_counts, ages).groupBy(
        "precedent_age", "state"
    )
    return by_age_and_state.agg(
        F.percentile(drift, quantiles, n_days).alias("tails"),
        F.percentile(F.when(has_changed, drift), quantiles, n_days).alias(
            "changed_tails"
        ),
        (F.sum(has_changed.cast("int") * n_days) / F.sum(n_days)).alias(
            "change_probability"
        ),
        F.sum(n_days).alias("n_precedents"),
    )


def _estimate_country_growth(settled: DataFrame, ages: Column) -> DataFrame:
    """Estimate the growth from the known count to the settled count, per ISO code, age and state.

    ``likely_growth`` (a rate) and ``likely_change`` (in cases) are the changes reached by 75% of the samples.
    ``mean_growth`` gives more weight to larger counts, whose rates are less noisy, and is shrunk towards zero.
    """

    def conservative_quartile(value: Column) -> Column:
        quartiles = F.percentile(value, [0.25, 0.75])
        return F.when(
            F.count("*") >= _MIN_COUNTRY_SAMPLES,
            F.least(F.greatest(quartiles[0], F.lit(0)), quartiles[1]),
        )

    known = F.col("known")
    change = F.col("settled") - known
    weight = F.log1p(known)
    snapshots = _snapshots_by_age(settled.dropna(subset="opened_at"), ages).filter(
        known > 0
    )
    return snapshots.groupBy("iso_code", "precedent_age", "state").agg(
        conservative_quartile(change / known).alias("likely_growth"),
        conservative_quartile(change).alias("likely_change"),
        (
            F.sum(weight * change / known) / (F.sum(weight) + _ZERO_GROWTH_PRIOR_WEIGHT)
        ).alias("mean_growth"),
    )


def _snapshots_by_age(settled: DataFrame, ages: Column) -> DataFrame:
    """Explode settled days by ``precedent_age``, with the ``state``, ``known`` count and final ``settled`` count."""
    age = F.col("precedent_age")
    snapshots = settled.withColumn("settled", _count_at(F.array_max("changes.age")))
    snapshots = snapshots.withColumn("precedent_age", F.explode(ages))
    return snapshots.withColumns(
        {"known": _count_at(age), "state": _state_at(age)}
    ).dropna(subset="known")


def _count_at(age: Column) -> Column:
    """Return the count as of ``age``, or null if nothing had been reported yet."""
    received_changes = F.filter("changes", lambda x: x["age"] <= age)
    return F.aggregate(
        received_changes,
        F.lit(None).cast("long"),
        lambda acc, x: F.coalesce(acc, F.lit(0)) + x["change"],
    )


def _state_at(age: Column) -> Column:
    """Return the day's state as of ``age``: "revised", "open" (its country revised only other days) or "silent"."""
    is_revised = F.exists("changes", lambda x: x["age"].between(0, age))
    return (
        F.when(is_revised, "revised")
        .when(F.col("opened_at") <= age, "open")
        .otherwise("silent")
    )


def _safe_log1p(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _expected_change(growth_col: str) -> Column:
    return F.greatest("reported_cases", F.lit(0)) * F.coalesce(growth_col, F.lit(0.0))


def _apply_drift(drift: Column) -> Column:
    """Apply a log-scale drift to the reported count. Negative counts (corrections) are left unchanged."""
    reported = F.col("reported_cases")
    adjusted = F.when(reported < 0, reported).otherwise(
        F.greatest(reported + (reported + 1) * F.expm1(drift), F.lit(0.0))
    )
    return F.when(drift.isNotNull(), adjusted)
