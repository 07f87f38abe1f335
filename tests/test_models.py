"""Tests for the models against local brute-force implementations or held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epilake.models import coverage, forecast, mortality, nowcast, peers, queries
from epilake.operators.reshape import create_literal_df
from epilake.plans.revisions import clean_revisions
from epilake.plans.silver import CASES
from epilake.sources.tables import TableFolder
from tests.support import assert_same_rows, run_sql_definition, to_tuples


def load_reference_df(input_dir: str, name: str) -> pd.DataFrame:
    return run_sql_definition(input_dir, name).to_pandas(date_as_object=False)


def aggregate_weekly_cases(input_dir: str) -> pd.DataFrame:
    daily_pdf = load_reference_df(input_dir, "country_days")
    week_start = daily_pdf.date - pd.to_timedelta(
        daily_pdf.date.dt.weekday, "D"
    ).dt.as_unit("ms")
    return daily_pdf.groupby(["iso_code", week_start.rename("week")]).daily_cases.agg(
        ["sum", "count"]
    )


def test_similar_outbreaks_match_brute_force_top_five(spark, either_dir):
    curves = aggregate_weekly_cases(either_dir)["sum"].unstack(fill_value=0)
    curves = curves[(curves > 0).sum(axis=1) >= 8]
    unit_vectors = curves.div(np.linalg.norm(curves, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T

    results = queries.similar_outbreaks(spark, either_dir).collect()
    assert len(results) == 5 * len(curves)
    for row in results:
        assert row.similarity == pytest.approx(
            similarities.loc[row.iso_code, row.similar_code]
        )
        assert row.similarity == pytest.approx(
            similarities[row.iso_code]
            .drop(row.iso_code)
            .nlargest(5)
            .iloc[row.rank_no - 1]
        )


def test_clustering_converges_with_cost_near_best_kmeans_restart(spark, data_dir):
    countries = (
        load_reference_df(data_dir, "dedupe_country_dim")
        .set_index("iso_code")[list(peers.PEER_FEATURES)]
        .dropna()
    )
    countries = countries[~countries.index.str.startswith("OWID")]
    points = ((countries - countries.mean()) / countries.std(ddof=0)).to_numpy()

    def get_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            points[:, None]
            - [points[labels == n].mean(axis=0) for n in np.unique(labels)],
            axis=2,
        )

    costs = []
    for seed in range(50):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            labels = get_centroid_distances(labels).argmin(axis=1)
        costs.append(np.square(get_centroid_distances(labels).min(axis=1)).sum())

    result_pdf = (
        queries.cluster_countries(spark, data_dir).toPandas().set_index("iso_code")
    )
    labels = result_pdf.cluster_no[countries.index].to_numpy()
    assert len(result_pdf) == len(points) and set(labels) == {0, 1, 2, 3}
    assert result_pdf.distance[countries.index].to_numpy() == pytest.approx(
        get_centroid_distances(labels)[np.arange(len(points)), labels]
    )
    assert np.mean(get_centroid_distances(labels).argmin(axis=1) == labels) >= 0.98
    assert np.square(result_pdf.distance).sum() <= 1.1 * min(costs)


@pytest.mark.parametrize(
    "ages, n_groups",
    [([1.0] * 60 + [2.0, 2.001, 90.0], 4), ([5.0, 5.0, 6.0], 2), ([5.0], 1)],
)
def test_clustering_few_distinct_points_yields_one_cluster_each(spark, ages, n_groups):
    countries_df = create_literal_df(
        spark,
        [(str(n), age, 0.1) for n, age in enumerate(ages)],
        "iso_code string, age double, hdi double",
    )
    result_pdf = peers.peer_groups(countries_df, features=["age", "hdi"]).toPandas()
    assert result_pdf.cluster_no.nunique() == n_groups
    assert result_pdf.distance.to_numpy() == pytest.approx(0, abs=1e-9)


def test_coverage_curves_fit_at_least_as_well_as_grid_search(spark, either_dir):
    populated_countries = load_reference_df(either_dir, "dedupe_country_dim").query(
        "population > 0"
    )
    points = load_reference_df(either_dir, "full_vaccination_reports").merge(
        populated_countries
    )
    series_by_code = {
        code: rows for code, rows in points.groupby("iso_code") if len(rows) >= 10
    }
    fits = queries.fit_coverage_curves(spark, either_dir).collect()
    assert {row.iso_code: row.n_points for row in fits} == {
        code: len(rows) for code, rows in series_by_code.items()
    }

    growth_rates, midpoints = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(np.linspace(0, 1, 61) ** 3, np.arange(-200, 400, 2))
    )
    for row in fits:
        series_pdf = series_by_code[row.iso_code]
        days = (
            series_pdf.observed_on - pd.Timestamp(coverage.REFERENCE_DATE)
        ).dt.days.to_numpy()
        coverage_pct = (
            series_pdf.people_fully_vaccinated * 100 / series_pdf.population
        ).to_numpy()
        sigmoids = 0.5 + 0.5 * np.tanh(growth_rates * (days - midpoints) / 2) + 1e-100
        ceilings = np.clip(
            sigmoids @ coverage_pct / np.square(sigmoids).sum(axis=1), 0, 200
        )[:, None]
        fitted = row.ceiling_pct * (
            0.5 + 0.5 * np.tanh(row.pace * (days - row.midpoint_day) / 2)
        )
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean(np.square(coverage_pct - fitted))), abs=1e-9
        )
        assert (
            row.rmse
            <= 1.01
            * np.sqrt(np.square(coverage_pct - ceilings * sigmoids).mean(axis=1).min())
            + 0.01
        )
        assert all(coverage.LOWER_BOUNDS <= row[2:5]) and all(
            row[2:5] <= coverage.UPPER_BOUNDS
        )


def test_coverage_fit_recovers_known_curve_and_handles_flat_and_decreasing_series(
    spark,
):
    curves = {
        "S": lambda t: 70 / (1 + np.exp(-0.06 * (t - 120))),
        "ZERO": lambda t: 0,
        "OVER": lambda t: 500,
        "DOWN": lambda t: -t,
    }
    rows = [
        (code, coverage.REFERENCE_DATE + timedelta(t), round(curve(t) * 1e7))
        for code, curve in curves.items()
        for t in range(0, 180, 9)
    ]
    vaccination_df = create_literal_df(
        spark, rows, "iso_code string, date date, people_fully_vaccinated long"
    )
    countries_df = create_literal_df(
        spark, [(code, 10**9) for code in curves], "iso_code string, population long"
    )
    fits = {
        row.iso_code: row
        for row in coverage.fit_coverage_curves(vaccination_df, countries_df).collect()
    }
    assert fits["S"][2:5] == pytest.approx((70, 0.06, 120), rel=1e-5)
    assert (fits["ZERO"].rmse, fits["OVER"].ceiling_pct, fits["DOWN"].ceiling_pct) == (
        0,
        200,
        0,
    )


def test_expected_mortality_matches_least_squares_fit_and_stored_coefficients(
    spark, either_dir, warehouse
):
    deaths = (
        load_reference_df(either_dir, "silver_cases")
        .dropna(subset="new_deaths")
        .groupby("iso_code")
        .new_deaths.sum()
    )
    populated_countries = load_reference_df(either_dir, "dedupe_country_dim").query(
        "population > 0"
    )
    countries = populated_countries.dropna(subset=list(mortality.RISK_FACTORS))
    train_pdf = countries.join(deaths, on="iso_code", how="inner").assign(intercept=1.0)
    design_matrix = train_pdf[["intercept", *mortality.RISK_FACTORS]]
    rates = train_pdf.new_deaths * 100_000 / train_pdf.population
    expected = design_matrix @ np.linalg.lstsq(design_matrix, rates)[0]

    result_pdf = (
        queries.mortality_regression(spark, either_dir, warehouse)
        .toPandas()
        .set_index("iso_code")
    )
    coefficients = pd.Series(
        dict(to_tuples(warehouse.gold.read(mortality.COEFFICIENT_TABLE)))
    )
    approx_expected = pytest.approx(expected.to_numpy(), abs=1e-9 * rates.max())
    assert result_pdf.deaths_per_100k.to_dict() == pytest.approx(
        dict(zip(train_pdf.iso_code, rates))
    )
    assert (
        result_pdf.expected_per_100k[train_pdf.iso_code].to_numpy() == approx_expected
    )
    assert (design_matrix @ coefficients).to_numpy() == approx_expected


def test_forecasts_cover_expected_weeks_and_beat_naive_baseline(spark, data_dir):
    complete_weeks = (
        aggregate_weekly_cases(data_dir)
        .query("count == 7")["sum"]
        .clip(lower=0)
        .astype(int)
        .to_dict()
    )
    week = pd.Timedelta(weeks=1)
    expected = [
        (code, week_start.date(), complete_weeks[code, week_start - week], cases)
        for (code, week_start), cases in complete_weeks.items()
        if week_start.date() >= forecast.FIRST_TEST_WEEK
        if (code, week_start - week) in complete_weeks
        and (code, week_start - 2 * week) in complete_weeks
    ]
    forecasts_df = queries.forecast_weekly_cases(spark, data_dir)
    assert_same_rows(forecasts_df.drop("forecast_cases"), expected)

    log_cases = np.log1p(
        forecasts_df.select(
            "previous_cases", "actual_cases", "forecast_cases"
        ).toPandas()
    )
    assert log_cases.forecast_cases.min() >= 0
    log_mae = log_cases.sub(log_cases.actual_cases, axis=0).abs().mean()
    assert log_mae.forecast_cases < 0.85 * log_mae.previous_cases


def test_forecast_has_no_leakage_from_target_or_later_weeks(spark, small_dir):
    cases_df = CASES.derive(TableFolder(spark, small_dir))
    target_week = forecast.FIRST_TEST_WEEK
    perturbed_df = cases_df.withColumn(
        "new_cases",
        F.col("new_cases") * F.when(F.col("date") >= target_week, 50).otherwise(1),
    )
    original_forecasts, perturbed_forecasts = (
        sorted(
            to_tuples(
                forecast.forecast_weeks(df)
                .where(F.col("week_start") == target_week)
                .drop("actual_cases")
            )
        )
        for df in (cases_df, perturbed_df)
    )
    assert original_forecasts and original_forecasts == perturbed_forecasts


@pytest.fixture
def doubled_reports(spark):
    """Return 30 days of 99 cases for two codes, and revisions raising each LATE count to 199 three days later."""
    days = [date(2021, 1, 1) + timedelta(n) for n in range(30)]
    schema = "iso_code string, country string, date date, new_cases long"
    cases_df = create_literal_df(
        spark,
        [(code, None, day, 99) for code in ("LATE", "FINAL") for day in days],
        schema,
    )
    revisions = [
        ("LATE", None, day, 199, n, datetime(2021, 1, 4) + timedelta(n))
        for n, day in enumerate(days)
    ]
    return cases_df, create_literal_df(
        spark, revisions * 2, f"{schema}, revision_id long, received_at timestamp_ntz"
    )


def test_nowcast_predicts_doubling_of_initial_reports(doubled_reports):
    nowcast_df = nowcast.nowcast(
        *doubled_reports, as_of=date(2021, 1, 30), settle_days=5
    ).where("iso_code = 'LATE'")
    assert_same_rows(
        nowcast_df.select(
            "age_days",
            "reported_cases",
            "nowcast_cases",
            "upper_cases",
            "change_probability",
        ),
        [
            (age, 99 if age < 3 else 199, 199.0, 199.0, float(age < 3))
            for age in range(5)
        ],
    )


def test_backtest_compares_historical_nowcast_with_settled_counts(doubled_reports):
    # The unrevised code's training samples are its own 23 settled days, plus the other code's days before its first
    # revision.
    change_probs = {age: (3 - age) / (23 + 3 - age) for age in range(3)}
    expected = {
        age: 198 + 100 / (1 + 50 / ((20 + age) * np.log(100))) for age in change_probs
    }
    unsettled_rows = [
        (age, 2, 1, 1 + prob, 1.0, 1.0, 99 + 99, expected[age], 298, 50.0, 0.0)
        for age, prob in change_probs.items()
    ]
    settled_rows = [
        (age, 2, 0, 0.0, 1.0, None, 99 + 199, 298.0, 298, 0.0, 0.0) for age in (3, 4)
    ]
    assert_same_rows(
        nowcast.backtest(*doubled_reports, settle_days=5), unsettled_rows + settled_rows
    )


def test_revision_ninety_days_late_is_used_for_training_and_ground_truth(
    spark, doubled_reports
):
    cases_df, revisions_df = doubled_reports
    late_revision_df = create_literal_df(
        spark,
        [("FINAL", None, date(2021, 1, 30), 500, 1, datetime(2021, 4, 30))],
        revisions_df.schema,
    )
    recent_cases_df = create_literal_df(
        spark, [("LATE", None, date(2021, 4, 29), 99)], cases_df.schema
    )
    assert (
        nowcast.nowcast(cases_df.union(recent_cases_df), late_revision_df)
        .first()
        .change_probability
        == 1 / 60
    )
    scores_df = nowcast.backtest(cases_df, late_revision_df, settle_days=50).where(
        "age_days = 40"
    )
    assert_same_rows(scores_df.select("n_changed", "settled_cases"), [(1, 99 + 500)])


def test_nowcasts_on_messy_data_are_within_prediction_intervals(spark, messy_dir):
    source = TableFolder(spark, messy_dir)
    nowcast_df = nowcast.nowcast(
        CASES.derive(source),
        clean_revisions(source.read("case_revisions")),
        settle_days=10,
    )
    rows = nowcast_df.where("n_precedents > 0").collect()
    assert rows and all(
        row.lower_cases <= row.nowcast_cases <= row.upper_cases < np.inf for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_outbreaks,
        queries.cluster_countries,
        queries.fit_coverage_curves,
        queries.mortality_regression,
        queries.forecast_weekly_cases,
        queries.nowcast_revised_cases,
        queries.nowcast_backtest,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
