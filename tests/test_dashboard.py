"""Tests for dashboard queries, using a gold layer small enough to verify by hand."""

from datetime import date

import pytest

from epilake.dashboard import insights, overview, queries, selectors, trends
from epilake.dashboard.model import DerivedGold, StoredGold
from epilake.dashboard.selectors import ALL_REGIONS
from epilake.operators.reshape import create_literal_df
from epilake.plans.refresh import refresh_from_bronze
from epilake.storage.layers import Warehouse
from tests.support import (
    assert_same_rows,
    get_final_plan,
    settings,
    to_tuples,
    watching_writes,
)

DAYS = [date(2021, 1, day) for day in (1, 2, 3, 4, 5, 6, 7, 20)]

# Alfa reports 1 to 8 cases, and its vaccination counts exceed its population on one day. Bravo has population 0 and
# one row, and shares its name with CCC. DDD has a region but no cases.
TABLES = {
    "cases_dataset": (
        "date string, location string, continent string, new_cases long, total_cases long, new_deaths long",
        [
            ("AAA", str(day), "Alfa", "Asia", n, 10 * n, None)
            for n, day in enumerate(DAYS, 1)
        ]
        + [
            ("BBB", "2021-01-01", "Bravo", "Caribbean", 4, 4, 1),
            ("CCC", "2021-01-01", "Bravo", None, 0, 0, 0),
        ],
    ),
    "vaccination_dataset": (
        "date string, people_vaccinated long, people_fully_vaccinated long",
        [("AAA", "2021-01-03", 1200, 1100)],
    ),
    "tests_dataset": ("date string", []),
    "hospital_dataset": ("date string", []),
    "country_dataset": ("population long", [("AAA", 1000), ("BBB", 0), ("DDD", 5)]),
    "country_meta": (
        "region string",
        [("AAA", "Americas"), ("BBB", "Europe"), ("DDD", "Polar")],
    ),
}


@pytest.fixture(scope="module", params=["stored", "derived"])
def gold(request, spark):
    warehouse = Warehouse.scratch(spark)
    for name, (schema, rows) in TABLES.items():
        warehouse.bronze.replace(
            name, create_literal_df(spark, rows, f"iso_code string, {schema}")
        )
    if request.param == "derived":
        return DerivedGold(warehouse.bronze)
    refresh_from_bronze(warehouse.bronze, warehouse.silver, warehouse.gold)
    return StoredGold(warehouse.gold)


def test_kpis_for_all_regions_single_region_and_empty_region(gold):
    assert to_tuples(overview.kpis(gold, ALL_REGIONS)) == [
        (ALL_REGIONS, 5.0, 0.125, 0.0, 2.5)
    ]
    assert to_tuples(overview.kpis(gold, "EUROPE")) == [("EUROPE", 4.0, 1.0, 0.0, 25.0)]
    assert to_tuples(overview.format_kpi_cards(overview.kpis(gold, "POLAR"))) == [
        ("POLAR", "0", "0", "0", "0,00%")
    ]


def test_rankings_sort_null_rates_last_by_default(gold):
    assert to_tuples(
        overview.top_incidence(gold, ALL_REGIONS, k=2).drop("region_filter")
    ) == [
        (1, "ALFA", "AAA", 3600.0),
        (2, "BRAVO", "BBB", None),
    ]
    nulls_first_df = overview.top_mortality(gold, ALL_REGIONS, nulls_first=True)
    assert [row.iso_code for row in nulls_first_df.collect()] == ["BBB", "CCC", "AAA"]
    assert to_tuples(overview.top_cases(gold, "EUROPE")) == [
        ("EUROPE", 1, "BRAVO", "BBB", 4)
    ]


def test_snapshot_is_as_of_latest_vaccination_report(gold):
    assert to_tuples(overview.snapshot_top(gold, "AMERICAS")) == [
        ("AMERICAS", 1, "ALFA", "AAA", 30, None, None, 120.0, 110.0, None)
    ]
    assert to_tuples(
        overview.country_profiles(gold, "alfa").select("iso_code", "region")
    ) == [("AAA", "AMERICAS")]
    assert overview.country_profiles(gold, "Bravo").isEmpty()


def test_rolling_sums_span_seven_rows_not_seven_days(gold):
    trends_df = trends.compare_trends(gold, ["Alfa", "ALFA", "Nowhere"])
    assert to_tuples(trends_df.select("date", "new_cases_7d")) == list(
        zip(DAYS, [1, 3, 6, 10, 15, 21, 28, 35])
    )


def test_ambiguous_country_name_resolves_to_min_code_in_cohort(spark, gold):
    wide_df = trends.wide_trends(gold, ["Bravo", "No Where"])
    assert (wide_df.columns, to_tuples(wide_df)) == (
        ["date", "bravo", "no_where"],
        [(DAYS[0], 4.0, None)],
    )
    cohort_df = create_literal_df(spark, [("CCC",)], "iso_code string")
    assert selectors.resolve_country_codes(
        gold.labels, ["Alfa", "Bravo"], cohort_df
    ) == {"BRAVO": "CCC"}


def test_coverage_curve_is_capped_and_preserves_nulls(gold):
    assert to_tuples(trends.coverage_curve(gold, "Alfa")) == [
        (day, 100.0 if day.day == 3 else None) for day in DAYS
    ]


def test_cohort_falls_back_to_continents_only_when_no_region_matches(gold):
    assert to_tuples(selectors.cohort(gold)) == [("AAA",)]
    assert to_tuples(selectors.cohort(gold, prefix="%")) == [("BBB",)]
    assert_same_rows(
        selectors.cohort(gold, "atlantis", ["asia", "Caribbean"]), [("AAA",), ("BBB",)]
    )


def test_region_and_country_selectors_are_sorted(gold):
    assert to_tuples(selectors.regions(gold)) == [
        ("AMERICAS",),
        ("EUROPE",),
        ("POLAR",),
    ]
    assert to_tuples(selectors.countries(gold)) == [
        ("ALFA", "AAA", "AAA", True, True),
        ("BRAVO", "BBB", "BBB", False, False),
        ("BRAVO", "CCC", "BBB", False, False),
    ]


def test_subregion_summary_labels_missing_subregion(gold):
    assert to_tuples(insights.subregion_summary(gold)) == [
        ("Sem sub-região", 110.0, 3600.0, 0.0, 1)
    ]


@pytest.mark.parametrize("gold", ["stored"], indirect=True)
def test_iso_code_filter_is_pushed_down_to_fact_table(gold):
    assert "In(iso_code, [" in get_final_plan(
        trends.compare_trends(gold, ["Alfa", "Bravo"])
    )


@pytest.mark.parametrize("query", [queries.compare_trends, queries.coverage_curve])
def test_trend_query_scans_each_large_joined_panel_once(spark, messy_dir, query):
    plans = []
    large_input_conf = {
        "spark.sql.files.maxPartitionBytes": "4KB",
        "spark.sql.maxMetadataStringLength": "500",
    }
    with settings(spark, large_input_conf), watching_writes(plans.append):
        plans.append(get_final_plan(query(spark, messy_dir)))
    for panel in ("tests", "hospital", "vaccination"):
        assert "".join(plans).count(f"{panel}_dataset.parquet") == 1
    assert ("Window" in plans[-1]) == (query is queries.compare_trends)
