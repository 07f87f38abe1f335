"""Gold layer: the fact table and the four views that the dashboard reads.

Catalog views require SQL text, so each view is defined once in SQL and can also be applied to DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from epilake.operators.joins import join_salted
from epilake.operators.ranking import most_complete_query
from epilake.plans.fact import FACT_COLUMNS, FactInputs, build_daily_fact
from epilake.plans.reports import summarize_tables
from epilake.plans.silver import COUNTRY, COUNTRY_META, derive_tables, require_complete
from epilake.sources.tables import TableSource
from epilake.storage.layers import Layer

FACT_TABLE = "gold_fact_daily"


@dataclass(frozen=True)
class GoldView:
    """A named SQL query with ``{placeholders}`` for its input tables."""

    name: str
    query: str

    def over(self, **tables: DataFrame) -> DataFrame:
        """Apply the view's query to the given input DataFrames."""
        return next(iter(tables.values())).sparkSession.sql(self.query, **tables)

    def publish(self, gold: Layer, **table_names: str) -> DataFrame:
        """Publish the view over the given catalog tables and return its rows."""
        return gold.publish(self.name, self.query.format(**table_names))


def _snapshot_query(condition: str) -> str:
    # Aggregate and join back instead of ranking in a window, so that a large country is processed in parallel. The
    # join is salted by file name because the fact table is written in even slices, which also split duplicate rows.
    return f"""
        WITH salted AS (SELECT *, hash(_metadata.file_name) AS salt FROM {{fact}}),
        spans AS (
            SELECT iso_code, salt, min(date) AS first_date, max(date) AS last_date,
                   max(max(if({condition}, date, NULL))) OVER (PARTITION BY iso_code) AS date
            FROM salted
            GROUP BY iso_code, salt
        )
        SELECT {", ".join(FACT_COLUMNS)}
        FROM salted
        JOIN (SELECT * FROM spans WHERE first_date <= date AND date <= last_date) USING (iso_code, date, salt)
    """


# Each country's rows for its latest date.
LATEST_BY_DATE = GoldView("gold_latest_by_date", _snapshot_query("true"))

# Each country's rows for its latest date with vaccination data. Used as the dashboard snapshot.
LATEST_VACCINATED = GoldView(
    "gold_latest_vaccinated", _snapshot_query("people_vaccinated IS NOT NULL")
)

# Daily values, rolling sums and per-100,000 rates for cases, deaths and doses.
TREND = GoldView(
    "gold_trend",
    """
    SELECT iso_code, country, date,
           new_cases, new_cases_7d, new_cases_per_100k,
           new_deaths, new_deaths_7d, new_deaths_per_100k,
           positive_rate,
           new_vaccinations, new_vaccinations_7d, new_vaccinations_per_100k
    FROM {fact}
    """,
)

# One row per country in the demographics file, enriched with names and geography from the metadata feed.
COUNTRY_ENRICHED = GoldView(
    "gold_country_enriched",
    f"""
    SELECT iso_code, population, country_name AS country_api_name, official_name, region, subregion, capital,
           area_km2, population_api, try_subtract(population_api, population) AS population_diff,
           current_timestamp() AS created_at
    FROM ({most_complete_query("{countries}", "iso_code", list(COUNTRY.columns)[1:])})
    LEFT JOIN ({most_complete_query("{metadata}", "iso_code", list(COUNTRY_META.columns)[1:])}) USING (iso_code)
    """,
)

FACT_VIEWS = (LATEST_BY_DATE, LATEST_VACCINATED, TREND)
GOLD_OBJECTS = (FACT_TABLE, *(view.name for view in (*FACT_VIEWS, COUNTRY_ENRICHED)))


def write_fact(inputs: FactInputs, gold: Layer) -> DataFrame:
    """Overwrite the fact table and return its rows.

    Files are clustered by ISO code and date, so readers can use Parquet statistics to skip other countries.
    """
    return gold.replace(FACT_TABLE, build_daily_fact(inputs))


def derive_enriched(bronze: TableSource) -> DataFrame:
    """Compute the enriched country view directly from bronze without writing any tables."""
    countries_df, metadata_df = derive_tables(bronze, (COUNTRY, COUNTRY_META)).values()
    return COUNTRY_ENRICHED.over(countries=countries_df, metadata=metadata_df)


def publish_enriched(silver: Layer, gold: Layer) -> DataFrame:
    """Publish the enriched country view over the two silver dimension tables."""
    countries_table = silver.registered(COUNTRY.name)
    metadata_table = silver.registered(COUNTRY_META.name)
    return COUNTRY_ENRICHED.publish(
        gold, countries=countries_table, metadata=metadata_table
    )


def publish_views(silver: Layer, gold: Layer) -> None:
    """Publish all four views. Sessions without a persistent catalog call this to access an existing gold layer."""
    for view in FACT_VIEWS:
        view.publish(gold, fact=gold.registered(FACT_TABLE))
    publish_enriched(silver, gold)


def build_gold(silver: Layer, gold: Layer) -> None:
    """Rebuild the fact table from the silver tables, then publish the views. Fails if silver is incomplete."""
    require_complete(silver)
    write_fact(FactInputs.stored(silver), gold)
    publish_views(silver, gold)


def get_country_regions(gold: Layer) -> DataFrame:
    """Return the region for each ISO code from the published enriched country view."""
    return gold.read(COUNTRY_ENRICHED.name).select("iso_code", "region")


def get_metrics_with_region(gold: Layer) -> DataFrame:
    """Return the key metrics and region for every fact row."""
    return join_salted(
        gold.read(FACT_TABLE), get_country_regions(gold), ["iso_code"], "left"
    ).select(
        "iso_code",
        "date",
        "country",
        "region",
        "population",
        "new_cases",
        "new_deaths",
        "new_tests",
        "hosp_patients",
        "people_vaccinated",
        "new_cases_7d",
        "new_cases_per_100k",
        "vaccinated_coverage_pct",
    )


def gold_report(gold: Layer) -> DataFrame:
    """Report the type, row count, ISO code count and date range of the five gold objects, read by published name."""
    return summarize_tables(
        {name: gold.read(name) for name in GOLD_OBJECTS}
    ).selectExpr(
        "table_name AS object_name",
        f"if(table_name = '{FACT_TABLE}', 'table', 'view') AS object_kind",
        "* EXCEPT (table_name)",
    )
