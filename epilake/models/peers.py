"""Find comparable countries by demographic clustering or by case curve similarity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.aggregates import total, varies
from epilake.functions.dates import week_start
from epilake.functions.text import AGGREGATE_PREFIX
from epilake.operators.neighbours import nearest_neighbours
from epilake.session import map_concurrently
from epilake.storage.scratch import materialize

PEER_FEATURES = (
    "median_age",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "diabetes_prevalence",
    "hdi",
)


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to mean 0 and variance 1; a constant feature becomes 0."""
    stats = [
        F.struct(F.avg(name), F.when(varies(name), F.stddev_pop(name)))
        for name in features
    ]
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, df.agg(*stats).first())
    }
    return df.withColumns(scaled)


def peer_groups(
    countries: DataFrame,
    k: int = 4,
    features: Sequence[str] = PEER_FEATURES,
    n_init: int = 4,
) -> DataFrame:
    """Return each country's k-means ``cluster_no`` and ``distance`` from the centroid, excluding aggregate codes.

    A single run can converge to a poor local optimum, so ``n_init`` seeds are fitted concurrently and the model with
    the lowest training cost is used.
    """
    eligible = (
        countries.filter(~F.col("iso_code").startswith(AGGREGATE_PREFIX))
        .select("iso_code", *features)
        .dropna()
    )
    scaled = standardize(materialize(eligible, "peers"), features)
    points = scaled.withColumn("features", array_to_vector(F.array(*features)))
    if points.filter(F.exists(F.array(*features), lambda value: value != 0)).isEmpty():
        # MLlib needs at least two distinct points.
        return points.select(
            "iso_code", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=0.01,
            predictionCol="cluster_no",
        ).fit(points)

    best_model = min(
        map_concurrently(points.sparkSession, fit, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    assigned = best_model.transform(points)
    centroids = assigned.groupBy("cluster_no").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in features)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in features)
    ).alias("distance")
    return assigned.join(F.broadcast(centroids), "cluster_no").select(
        "iso_code", "cluster_no", distance
    )


def weekly_curves(cases: DataFrame, min_active_weeks: int = 8) -> DataFrame:
    """Build a sparse vector of cases by calendar week for each ISO code with enough weeks of positive counts."""
    week = F.unix_date(week_start(F.col("date"))).alias("week")
    weeks = (
        cases.groupBy("iso_code", week)
        .agg(total("new_cases").cast("double").alias("cases"))
        .filter("cases != 0")
    )
    curves = weeks.groupBy("iso_code").agg(
        F.array_sort(F.collect_list(F.struct("week", "cases"))).alias("curve"),
        F.count_if(F.col("cases") > 0).alias("active"),
    )
    eligible = curves.filter(F.col("active") >= min_active_weeks)
    return eligible.selectExpr(
        "iso_code AS id", "curve.week AS axes", "curve.cases AS weights"
    )


def similar_outbreaks(cases: DataFrame, k: int = 5) -> DataFrame:
    """Find each ISO code's ``k`` nearest neighbours by cosine similarity of weekly cases, which ignores scale."""
    neighbours = nearest_neighbours(weekly_curves(cases), k)
    return neighbours.selectExpr(
        "id AS iso_code", "rank_no", "neighbour AS similar_code", "similarity"
    )
