"""Publish all dashboard tables in one run so that pages read small precomputed results."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from epilake.dashboard import insights, overview, selectors, trends
from epilake.dashboard.model import GoldModel, StoredGold
from epilake.session import map_concurrently
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize, scratch_scope

# Builder for each table, using its page's default filter values.
TABLES: dict[str, Callable[[GoldModel], DataFrame]] = {
    "latest_report_date": selectors.latest_date,
    "list_regions": selectors.regions,
    "list_countries": selectors.countries,
    "overview_kpis": overview.kpis,
    "snapshot_top": overview.snapshot_top,
    "top_cases": overview.top_cases,
    "top_mortality": overview.top_mortality,
    "top_incidence": overview.top_incidence,
    "compare_trends": trends.featured_trends,
    "country_profiles": overview.country_profiles,
    "americas_cohort": selectors.cohort,
    "cohort_kpis": lambda gold: insights.cohort_kpis(gold, selectors.cohort(gold)),
    "cohort_trends_wide": lambda gold: trends.wide_trends(
        gold, within=selectors.cohort(gold)
    ),
    "vaccination_vs_infection": insights.vaccination_vs_infection,
    "coverage_curve": lambda gold: trends.coverage_curve(
        gold, within=selectors.cohort(gold)
    ),
    "subregion_summary": insights.subregion_summary,
}


class _CachedGold(StoredGold):
    """A ``StoredGold`` that materializes each summary once, since most dashboard tables reuse them."""

    SUMMARIES = ("day_totals", "country_totals", "snapshot", "enriched")

    @cached_property
    def day_totals(self) -> DataFrame:
        return materialize(super().day_totals, "day_totals")

    @cached_property
    def country_totals(self) -> DataFrame:
        return materialize(super().country_totals, "country_totals")

    @cached_property
    def snapshot(self) -> DataFrame:
        return materialize(super().snapshot, "snapshot")

    @property
    def snapshot_days(self) -> DataFrame:
        return self.snapshot.select("iso_code", "date").distinct()

    @cached_property
    def enriched(self) -> DataFrame:
        return materialize(super().enriched, "enriched")


def publish_tables(gold: Layer, output: Layer) -> dict[str, DataFrame]:
    """Rebuild every dashboard table in ``output`` from the gold fact table and views, and return the stored tables."""
    with scratch_scope(gold.spark):
        model = _CachedGold(gold)
        map_concurrently(
            gold.spark, lambda summary: getattr(model, summary), model.SUMMARIES
        )
        stored_tables = map_concurrently(
            gold.spark, lambda name: output.replace(name, TABLES[name](model)), TABLES
        )
    return dict(zip(TABLES, stored_tables))


def dashboard_layer(gold: Layer, name: str | None = None) -> Layer:
    """Return the dashboard layer, stored in a sibling directory of ``gold`` and named ``<gold>_dashboard`` by default."""
    name = name or f"{gold.name}_dashboard"
    return Layer(gold.spark, name, f"{gold.location.rpartition('/')[0]}/{name}")
