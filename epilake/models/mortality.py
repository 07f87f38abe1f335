"""Expected mortality given a country's demographics, used as a baseline for its reported deaths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.regression import fit_least_squares
from epilake.operators.reshape import create_literal_df
from epilake.storage.layers import Layer
from epilake.storage.scratch import materialize

RISK_FACTORS = (
    "median_age",
    "hospital_beds_per_thousand",
    "diabetes_prevalence",
    "hdi",
)
COEFFICIENT_TABLE = "mortality_coefficients"


def expected_mortality(
    cases: DataFrame, countries: DataFrame, layer: Layer
) -> DataFrame:
    """Regress deaths per 100,000 on the risk factors, write the coefficients, and return actual and fitted rates."""
    deaths = (
        cases.dropna(subset="new_deaths")
        .groupBy("iso_code")
        .agg(F.sum("new_deaths").alias("deaths"))
    )
    enriched = deaths.join(
        countries.filter("population > 0").dropna(subset=list(RISK_FACTORS)), "iso_code"
    )
    death_rate = (F.col("deaths") * 100_000.0 / F.col("population")).alias(
        "deaths_per_100k"
    )
    observations = materialize(
        enriched.select("iso_code", death_rate, *RISK_FACTORS), "mortality"
    )

    model = fit_least_squares(observations, RISK_FACTORS, "deaths_per_100k")
    terms = [("intercept", model.intercept), *model.coefficients.items()]
    layer.replace(
        COEFFICIENT_TABLE,
        create_literal_df(layer.spark, terms, "term string, coefficient double"),
    )
    return observations.select(
        "iso_code", "deaths_per_100k", model.predict().alias("expected_per_100k")
    )
