"""Silver layer: filter, clean and cast bronze rows. Each table is built in a single scan with no shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from epilake.functions.dates import epoch_day, iso_day
from epilake.functions.numbers import safe_count, safe_double
from epilake.functions.text import clean_text, is_aggregate_code
from epilake.operators.reshape import quote_identifier, union_with_label
from epilake.plans.reports import row_counts, summarize_tables
from epilake.session import map_concurrently
from epilake.sources.tables import TableSource
from epilake.storage.layers import Layer, IncompleteTableError

Cleaner = Callable[[Column, DataType], Column]

AUDIT_COLUMN = "_ingested_at"

_TEMPORAL = (DateType, TimestampNTZType, TimestampType)


class MissingSourceError(RuntimeError):
    """Raised when a bronze table is missing, usually due to a wrong path. Missing tables are never treated as empty."""


def label(value: Column, stored_as: DataType) -> Column:
    """Clean a code or name."""
    return clean_text(verbatim(value, stored_as))


def verbatim(value: Column, stored_as: DataType) -> Column:
    """Return the value as a string without cleaning it."""
    return value if isinstance(stored_as, StringType) else value.cast("string")


def is_day(value: Column, stored_as: DataType) -> Column:
    """Check whether a value is a strict ISO date string or a non-null date or timestamp."""
    return (
        value
        if isinstance(stored_as, _TEMPORAL)
        else iso_day(verbatim(value, stored_as))
    ).isNotNull()


def day(value: Column, stored_as: DataType) -> Column:
    """Cast a value already validated by ``is_day`` to a date."""
    return (
        value if isinstance(stored_as, _TEMPORAL) else verbatim(value, stored_as)
    ).try_cast("date")


def day_of_epoch(value: Column, stored_as: DataType) -> Column:
    """Convert an epoch value to a date. Date and timestamp columns are cast directly."""
    return (
        value.cast("date")
        if isinstance(stored_as, _TEMPORAL)
        else epoch_day(value.try_cast("long"))
    )


# Maps each rejection reason to the column to validate and the predicate that a valid bronze row must satisfy.
ROW_CHECKS: dict[str, tuple[str, Cleaner]] = {
    "null_code": ("iso_code", lambda code, _: code.isNotNull()),
    "bad_date": ("date", is_day),
    "aggregate": (
        "iso_code",
        lambda code, stored_as: ~is_aggregate_code(verbatim(code, stored_as)),
    ),
}


@dataclass(frozen=True)
class SilverTable:
    """Specification for deriving a silver table from its bronze source.

    ``columns`` maps each silver column to its cleaning function, ``read_from`` maps renamed columns to their bronze
    names, and ``checks`` lists the ``ROW_CHECKS`` to apply. Bronze column names are matched case-insensitively, and
    missing columns are read as null.
    """

    name: str
    source: str
    columns: Mapping[str, Cleaner]
    read_from: Mapping[str, str] = field(default_factory=dict)
    checks: Sequence[str] = tuple(ROW_CHECKS)

    @property
    def source_columns(self) -> list[str]:
        """Names of the bronze columns that this table reads."""
        return [self.read_from.get(name, name) for name in self.columns]

    def clean(self, bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Filter and clean a batch or stream of bronze rows. ``carry`` columns come first and are left unchanged."""
        if self.checks:
            bronze = bronze.filter(
                reduce(
                    and_,
                    (
                        _apply_cleaner(bronze, *ROW_CHECKS[check])
                        for check in self.checks
                    ),
                )
            )
        cleaned_columns = [
            _apply_cleaner(bronze, self.read_from.get(name, name), cleaner).alias(name)
            for name, cleaner in self.columns.items()
        ]
        return bronze.select(*carry, *cleaned_columns)

    def derive(self, bronze: TableSource) -> DataFrame:
        """Read and clean the bronze source without writing the result."""
        return self.clean(bronze.read(self.source))

    def rebuild(self, bronze: TableSource, silver: Layer) -> DataFrame:
        """Overwrite the silver table and return its rows."""
        return silver.replace(
            self.name, with_audit_timestamp(self.derive(bronze))
        ).select(*self.columns)

    def stored(self, silver: Layer) -> DataFrame:
        """Read the silver table, excluding audit and version columns."""
        return silver.read(self.name).select(*self.columns)

    def reject_reason(self, bronze: DataFrame) -> Column:
        """Return the name of the first check that a bronze row fails, or null if the row is valid."""
        return F.coalesce(
            *(
                F.when(~_apply_cleaner(bronze, *ROW_CHECKS[check]), check)
                for check in self.checks
            )
        )

    def rejects(self, bronze: DataFrame) -> DataFrame:
        """Return the bronze rows that ``clean`` drops, with all source columns and the rejection ``reason``."""
        return bronze.withColumn("reason", self.reject_reason(bronze)).filter(
            F.col("reason").isNotNull()
        )


def _apply_cleaner(bronze: DataFrame, column: str, cleaner: Cleaner) -> Column:
    """Apply a cleaner to a bronze column, matched case-insensitively, or to a null literal if the column is missing."""
    for schema_field in bronze.schema:
        if schema_field.name.lower() == column:
            return cleaner(
                F.col(quote_identifier(schema_field.name)), schema_field.dataType
            )
    return cleaner(F.lit(None).cast("string"), StringType())


CASES = SilverTable(
    "silver_cases",
    "cases_dataset",
    {
        "iso_code": label,
        "date": day,
        "continent": label,
        "country": label,
        "total_cases": safe_count,
        "new_cases": safe_count,
        "total_deaths": safe_count,
        "new_deaths": safe_count,
        "total_cases_pm": safe_double,
        "total_deaths_pm": safe_double,
    },
    read_from={
        "country": "location",
        "total_cases_pm": "total_cases_per_million",
        "total_deaths_pm": "total_deaths_per_million",
    },
)

TESTS = SilverTable(
    "silver_tests",
    "tests_dataset",
    {
        "iso_code": label,
        "date": day,
        "total_tests": safe_count,
        "new_tests": safe_count,
        "new_tests_per_thousand": safe_double,
        "new_tests_smoothed": safe_double,
        "positive_rate": safe_double,
        "tests_units": label,
    },
)

HOSPITAL = SilverTable(
    "silver_hospital",
    "hospital_dataset",
    {
        "iso_code": label,
        "date": day,
        "icu_patients": safe_count,
        "icu_patients_per_million": safe_double,
        "hosp_patients": safe_count,
        "hosp_patients_per_million": safe_double,
        "weekly_icu_admissions": safe_double,
        "weekly_hosp_admissions": safe_double,
    },
)

VACCINATION = SilverTable(
    "silver_vaccination",
    "vaccination_dataset",
    {
        "iso_code": label,
        "date": day,
        "total_vaccinations": safe_count,
        "people_vaccinated": safe_count,
        "people_fully_vaccinated": safe_count,
        "total_boosters": safe_count,
        "new_vaccinations": safe_count,
    },
)

COUNTRY = SilverTable(
    "silver_dim_country",
    "country_dataset",
    {
        "iso_code": label,
        "population": safe_count,
        "median_age": safe_double,
        "hospital_beds_per_thousand": safe_double,
        "life_expectancy": safe_double,
        "gdp_per_capita": safe_double,
        "diabetes_prevalence": safe_double,
        "hdi": safe_double,
    },
    read_from={"hdi": "human_development_index"},
    checks=("null_code",),
)

COUNTRY_META = SilverTable(
    "silver_dim_country_meta",
    "country_meta",
    {
        "iso_code": label,
        "country_name": label,
        "official_name": label,
        "region": label,
        "subregion": label,
        "capital": label,
        "area_km2": safe_double,
        "lat": safe_double,
        "lon": safe_double,
        "languages": verbatim,
        "currencies": verbatim,
        "population_api": safe_count,
    },
    read_from={"area_km2": "area"},
    checks=(),
)

POLICIES = SilverTable(
    "silver_policies",
    "policy_dataset",
    {
        "iso_code": label,
        "date": day_of_epoch,
        "stringency_index": safe_double,
        "c1_school_closing": safe_double,
        "c2_workplace_closing": safe_double,
        "c3_cancel_public_events": safe_double,
        "c4_restrictions_on_gatherings": safe_double,
        "c6_stay_at_home_requirements": safe_double,
        "h1_public_information_campaigns": safe_double,
        "h2_testing_policy": safe_double,
        "h3_contact_tracing": safe_double,
    },
    read_from={"stringency_index": "stringencyindex"},
    checks=(),
)

PANELS = (CASES, TESTS, HOSPITAL, VACCINATION)

# Inputs to the gold layer. The policies table has its own feed and is rebuilt separately.
LAYER_TABLES = (*PANELS, COUNTRY, COUNTRY_META)


def derive_tables(
    bronze: TableSource, tables: Sequence[SilverTable]
) -> dict[str, DataFrame]:
    """Return silver DataFrames keyed by table name, without writing them. Sources are opened concurrently."""
    return dict(
        map_concurrently(
            bronze.spark, lambda table: (table.name, table.derive(bronze)), tables
        )
    )


def with_audit_timestamp(df: DataFrame) -> DataFrame:
    """Add an audit column recording when the rows were written."""
    return df.withColumn(AUDIT_COLUMN, F.current_timestamp())


def get_incomplete_tables(silver: Layer) -> list[SilverTable]:
    """Return the tables that the layer's latest rebuild has not finished writing."""
    return [table for table in LAYER_TABLES if not silver.is_current(table.name)]


def require_complete(silver: Layer) -> None:
    """Raise ``IncompleteTableError`` unless all six tables come from the same completed rebuild."""
    if missing := get_incomplete_tables(silver):
        raise IncompleteTableError(
            f"Layer {silver.name} still lacks {', '.join(table.name for table in missing)}"
        )


def build_silver(
    bronze: TableSource,
    silver: Layer,
    resume: bool = False,
    stop_after: int | None = None,
) -> None:
    """Overwrite the six silver tables concurrently. If any source is missing, nothing is written.

    ``resume`` continues the latest rebuild and skips its completed tables, even if all are complete. Use it only if
    bronze is unchanged. ``stop_after`` limits the number of tables written in this run, which can be resumed later.
    """

    def read_and_clean(table: SilverTable) -> tuple[str, DataFrame]:
        try:
            source_df = bronze.read(table.source)
        except (AnalysisException, IncompleteTableError) as error:
            raise MissingSourceError(
                f"Bronze has no table {table.source}: {error}"
            ) from error
        return table.name, with_audit_timestamp(table.clean(source_df))

    cleaned_dfs = dict(map_concurrently(silver.spark, read_and_clean, LAYER_TABLES))
    if not resume:
        silver.begin_rebuild()
    pending_names = [table.name for table in get_incomplete_tables(silver)[:stop_after]]
    map_concurrently(
        silver.spark,
        lambda name: silver.replace(name, cleaned_dfs[name]),
        pending_names,
    )


def silver_report(bronze: TableSource, silver: Layer) -> DataFrame:
    """Return the source and output row counts, distinct ISO code count and date range of each silver table."""
    names = [table.name for table in LAYER_TABLES]
    source_dfs = map_concurrently(
        silver.spark, bronze.read, [table.source for table in LAYER_TABLES]
    )
    source_counts_df = row_counts(dict(zip(names, source_dfs))).withColumnRenamed(
        "n_rows", "n_source_rows"
    )
    return source_counts_df.join(
        summarize_tables({name: silver.read(name) for name in names}), "table_name"
    )


def quarantine_rejects(bronze: TableSource, quarantine: Layer) -> DataFrame:
    """Write each panel's full rejected rows to ``<panel>_rejects``, and return their keys and rejection reasons."""

    def write_rejects(panel: SilverTable) -> tuple[str, DataFrame]:
        rejects_df = quarantine.replace(
            f"{panel.source}_rejects", panel.rejects(bronze.read(panel.source))
        )
        raw_code, raw_date = (
            _apply_cleaner(rejects_df, column, verbatim)
            for column in ("iso_code", "date")
        )
        return panel.source, rejects_df.select(
            raw_code.alias("raw_code"), raw_date.alias("raw_date"), "reason"
        )

    return union_with_label(
        dict(map_concurrently(quarantine.spark, write_rejects, PANELS))
    )
