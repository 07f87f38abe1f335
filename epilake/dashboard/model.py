"""Dashboard data model, backed by a stored gold layer or derived from bronze on demand."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import total
from epilake.plans.fact import (
    DAY_KEY,
    DAILY_MEASURES,
    FactInputs,
    build_daily_fact,
    join_panels,
    totals_by_country,
    totals_by_day,
    with_rates,
)
from epilake.plans.gold import (
    COUNTRY_ENRICHED,
    FACT_TABLE,
    LATEST_VACCINATED,
    derive_enriched,
)
from epilake.plans.silver import CASES
from epilake.sources.tables import TableSource
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize

LABEL_COLUMNS = (*DAY_KEY, "country", "continent")


class GoldModel(Protocol):
    """Interface to gold data, split into separate datasets so each metric computes only what it needs."""

    @property
    def labels(self) -> DataFrame:
        """Every ISO code, date, country name and continent combination in the fact table. May contain duplicates."""

    @property
    def day_totals(self) -> DataFrame:
        """Fact row count (``n_rows``) and total cases, deaths and doses per ISO code and date."""

    @property
    def country_totals(self) -> DataFrame:
        """Total cases and deaths in the fact table per country name and ISO code."""

    @property
    def snapshot_days(self) -> DataFrame:
        """The latest date with vaccination data in the fact table for each ISO code."""

    @property
    def snapshot(self) -> DataFrame:
        """Fact rows for ``snapshot_days``, with at least the rate columns added."""

    @property
    def enriched(self) -> DataFrame:
        """One row per country, with its names and geography."""

    def series(self, codes: Sequence[str]) -> DataFrame:
        """Return the fact rows for the given ISO codes, with all columns."""

    def rates(self, codes: Sequence[str]) -> DataFrame:
        """Return the fact rows for the given ISO codes, with at least the rate columns added."""


@dataclass(frozen=True)
class StoredGold:
    """Gold model backed by the layer written by a refresh. Use this to serve the dashboard."""

    gold: Layer

    @property
    def labels(self) -> DataFrame:
        return self.gold.read(FACT_TABLE).select(*LABEL_COLUMNS)

    @property
    def day_totals(self) -> DataFrame:
        return self._totals(*DAY_KEY)

    @property
    def country_totals(self) -> DataFrame:
        return self._totals("country", "iso_code")

    @property
    def snapshot_days(self) -> DataFrame:
        return _get_latest_dates(
            _filter_vaccination_reports(self.gold.read(FACT_TABLE))
        )

    @property
    def snapshot(self) -> DataFrame:
        return self.gold.read(LATEST_VACCINATED.name)

    @property
    def enriched(self) -> DataFrame:
        return self.gold.read(COUNTRY_ENRICHED.name)

    def series(self, codes: Sequence[str]) -> DataFrame:
        return self.gold.read(FACT_TABLE).filter(F.col("iso_code").isin(list(codes)))

    def rates(self, codes: Sequence[str]) -> DataFrame:
        return self.series(codes)

    def _totals(self, *keys: str) -> DataFrame:
        sums = [total(measure).alias(measure) for measure in DAILY_MEASURES]
        return (
            self.gold.read(FACT_TABLE)
            .groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), *sums)
        )


@dataclass(frozen=True)
class DerivedGold:
    """Gold model derived lazily from bronze, for ad hoc queries that do not warrant a refresh."""

    bronze: TableSource

    @cached_property
    def labels(self) -> DataFrame:
        return CASES.derive(self.bronze).select(*LABEL_COLUMNS)

    @cached_property
    def day_totals(self) -> DataFrame:
        return totals_by_day(self._inputs)

    @cached_property
    def country_totals(self) -> DataFrame:
        return totals_by_country(self._inputs)

    @cached_property
    def snapshot_days(self) -> DataFrame:
        case_keys = self._inputs.cases.select(*DAY_KEY).distinct()
        matched_keys = case_keys.join(
            _filter_vaccination_reports(self._inputs.vaccination),
            list(DAY_KEY),
            "left_semi",
        )
        return materialize(_get_latest_dates(matched_keys), "snapshot_days")

    @cached_property
    def snapshot(self) -> DataFrame:
        return with_rates(join_panels(self._inputs, self.snapshot_days))

    @cached_property
    def enriched(self) -> DataFrame:
        return derive_enriched(self.bronze)

    def series(self, codes: Sequence[str]) -> DataFrame:
        return build_daily_fact(self._inputs.of_codes(codes))

    def rates(self, codes: Sequence[str]) -> DataFrame:
        return with_rates(join_panels(self._inputs.of_codes(codes)))

    @cached_property
    def _inputs(self) -> FactInputs:
        return FactInputs.derived(self.bronze)


def _filter_vaccination_reports(df: DataFrame) -> DataFrame:
    return df.filter(F.col("people_vaccinated").isNotNull())


def _get_latest_dates(df: DataFrame) -> DataFrame:
    return df.groupBy("iso_code").agg(F.max("date").alias("date"))
