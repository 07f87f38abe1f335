"""Tests for the distributed operators: correctness against brute-force results and behaviour under key skew."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.operators.components import find_connected_components
from epilake.operators.joins import (
    left_join_panels,
    join_salted,
    join_skewed,
    left_join_salted,
    prefilter,
)
from epilake.operators.neighbours import nearest_neighbours
from epilake.operators.quantiles import quantile_neighbours
from epilake.operators.ranking import (
    deduplicate_by_completeness,
    get_latest_records,
    preview,
    top_k_per_group,
)
from epilake.operators.regression import fit_least_squares
from epilake.operators.reshape import create_literal_df, pivot_means
from epilake.operators.windows import with_rolling_sums
from tests.support import assert_same_rows, get_final_plan, settings, to_tuples

# Make small tables behave like large ones: disable auto-broadcast joins and lower the skewed partition threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.files.maxPartitionBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    "session_settings",
    [
        {},
        {"spark.sql.shuffle.partitions": "1"},
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.shuffle.partitions": "90", **NO_COALESCE_CONF},
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        },
    ],
)
def test_rolling_sums_are_independent_of_partition_boundaries(spark, session_settings):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(9), rng.choice([None, None, *range(5)]))
        for _ in range(100)
    ]
    rows += [("a", 4, 3)] * 30 + [("d", 1, None)] * 2
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (*row[:2], row[2] is None, row[2])),
        key=lambda row: row[0],
    ):
        series = list(group)
        for n, row in enumerate(series):
            window_values = [
                record[2]
                for record in series[max(0, n - 6) : n + 1]
                if record[2] is not None
            ]
            expected.append((*row, sum(window_values) if window_values else None))

    with settings(spark, session_settings):
        df = create_literal_df(spark, rows, "key string, day int, n long")
        assert (
            to_tuples(with_rolling_sums(df, "key", ["day", "n"], {"total": "n"}, 7))
            == expected
        )


def test_rolling_sums_spread_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "0 AS day", "1 AS n"
    )
    with settings(spark, NO_COALESCE_CONF):
        sums_df = with_rolling_sums(skewed_df, "key", ["day"], {"total": "n"}, 7)
        partitions = (
            sums_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_if(F.col("total") == 7))
            .collect()
        )
    assert max(partition[1] for partition in partitions) < 64_000 / 5
    assert sum(partition[2] for partition in partitions) == 32_000 - 6


def test_rolling_sums_are_unchanged_after_shuffle_output_loss(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id % 2 AS key", "id % 5 AS day", "id % 3 AS n"
    )
    with settings(spark, NO_COALESCE_CONF):
        sums_df = with_rolling_sums(df, "key", ["day", "n"], {"total": "n"}, 7)
        expected = sums_df.collect()
        # Simulate executor loss by unregistering all map output, which forces Spark to recompute it.
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sums_df.collect() == expected


@pytest.fixture
def hot_rows(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_splits_hot_key_when_other_side_is_aggregated(spark, hot_rows, how):
    counts_df = hot_rows.groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(
            join_skewed(hot_rows, counts_df, ["key"], how)
        )


def test_left_join_panels_splits_hot_key(spark, hot_rows):
    panels = [
        spark.range(100).selectExpr("id AS key", f"id AS {name}") for name in "abc"
    ]
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(
            left_join_panels(
                hot_rows, hot_rows.select("key").distinct(), panels, ["key"]
            )
        )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_salted_spreads_highly_compressible_duplicate_rows(spark, hot_key):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = skewed_df.distinct().withColumn("label", F.col("key").cast("string"))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "20KB", **NO_COALESCE_CONF}
    ):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], hot_rows=2_000)
        assert_same_rows(joined_df, join_skewed(skewed_df, lookup_df, ["key"]))
        partition_ids_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter(f"key <=> {hot_key}")
            .select("task")
        )
        assert partition_ids_df.distinct().count() > 2


def test_left_join_salted_spreads_right_side_hot_key_without_changing_result(spark):
    left_df = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (5, "c"), (-1, "d"), (None, "e")],
        "key long, name string",
    )
    right_df = spark.range(40_000, numPartitions=8).selectExpr(
        "CASE WHEN id >= 10000 THEN 0 WHEN id < 5000 THEN id END AS key", "id"
    )
    with settings(spark, LARGE_TABLE_CONF | NO_COALESCE_CONF):
        joined_df = left_join_salted(left_df, right_df, ["key"], hot_rows=2_000)
        assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
        assert (
            joined_df.filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 2
        )


@pytest.mark.parametrize("max_keys, n_kept", [(3, 3), (2, 20)])
def test_prefilter_broadcasts_only_key_columns_that_fit_max_keys(
    spark, max_keys, n_kept
):
    df = spark.range(100).selectExpr("id div 10 AS code", "id % 10 AS day")
    keys_df = create_literal_df(spark, [(1, 1), (1, 2), (5, 1)], "code long, day long")
    assert prefilter([df], keys_df, max_keys)[0].count() == n_kept


def test_prefilter_above_max_keys_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id AS code", "int(id % 7) AS day")
    keys_df = df.filter("code % 100 = 0").selectExpr("int(code) AS code", "day")
    (filtered_df,) = prefilter([df], keys_df, max_keys=50)
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("code % 100 = 0").count() == 200
        and filtered_df.count() < 2000
    )


def test_left_join_panels_fans_out_duplicate_keys_and_never_matches_null_keys(spark):
    base_df = create_literal_df(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "n")], "key int, base string"
    )
    panel_df = create_literal_df(
        spark, [(1, 10), (1, 11), (3, 30), (None, 99)], "key int, extra int"
    )
    expected = [
        (1, "x", 10),
        (1, "x", 11),
        (1, "y", 10),
        (1, "y", 11),
        (2, "z", None),
        (None, "n", None),
    ]
    assert_same_rows(
        left_join_panels(
            base_df, base_df.select("key").distinct(), [panel_df], ["key"]
        ),
        expected,
    )


def test_deduplication_keeps_most_complete_row_intact(spark):
    rows = [
        ("a", None, None),
        ("a", None, 1),
        ("a", 5, None),
        ("a", 9, None),
        ("b", 2, 2),
        ("b", 2, 1),
        ("b", 1, None),
    ]
    assert_same_rows(
        deduplicate_by_completeness(
            create_literal_df(spark, rows, "key string, x int, y int"), "key"
        ),
        [("a", 5, None), ("b", 2, 1)],
    )


def test_get_latest_records_preserves_nulls(spark):
    df = create_literal_df(
        spark,
        [(None, 1, 9, 7), (None, 2, 1, 8), (None, 2, 2, None)],
        "key int, at int, id int, x int",
    )
    assert to_tuples(get_latest_records(df, ["key"], ["at", "id"])) == [
        (None, 2, 2, None)
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark, hot_rows):
    plan = get_final_plan(top_k_per_group(hot_rows, "key", [F.asc("payload")], 3))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_k_per_group(hot_rows, "key", [F.asc("payload")], 10**6)


def test_preview_avoids_full_sort_and_orders_nulls_last(spark, hot_rows):
    assert "TakeOrderedAndProject" in get_final_plan(preview(hot_rows, ["key"]))
    df = create_literal_df(
        spark,
        [(None, 1), (math.nan, 1), (2.0, 1), (0.0, None), (2.0, 1)],
        "`a.b` double, n int",
    )
    assert (
        str(to_tuples(preview(df, ["n"], 4)))
        == "[(2.0, 1), (2.0, 1), (nan, 1), (None, 1)]"
    )


def test_pivot_averages_duplicates_drops_empty_rows_and_keeps_empty_columns(spark):
    df = create_literal_df(
        spark,
        [(1, "a", 1), (1, "a", 2), (2, "a", None), (3, "z", 5)],
        "day int, name string, n int",
    )
    assert to_tuples(pivot_means(df, "day", "name", "n", ["a", "b"])) == [
        (1, 1.5, None)
    ]


def test_quantile_neighbours_are_exact_on_edge_case_distributions(spark):
    rng = random.Random(2)
    samples = [
        [4.0],
        [-1.0, 1.0],
        [0.0] * 50 + [-0.0] * 10 + [rng.gauss(0, 1) for _ in range(61)],
        [1e9 + rng.random() * 1e-3 for _ in range(500)],
        [rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308) for _ in range(402)],
        [5e-324, -5e-324, 1.7e308, -1.7e308],
    ]
    fractions = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    values_df = create_literal_df(
        spark,
        [(n, value) for n, sample in enumerate(samples) for value in sample],
        "id int, value double",
    )

    actual = {
        row.id: row for row in quantile_neighbours(values_df, "id", fractions).collect()
    }
    for n, sorted_values in enumerate(map(sorted, samples)):
        for name, fraction in fractions.items():
            position = fraction * (len(sorted_values) - 1)
            assert tuple(actual[n][name]) == (
                sorted_values[math.floor(position)],
                sorted_values[math.ceil(position)],
                position % 1,
            )


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(500, 600)),
        (201, 202),
        (202, 200),
        (200, 201),
        (300, 300),
    ]
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 500) for n in [*range(501, 600), 999]]
        + [(201, 200), (202, 200)]
    )
    assert_same_rows(
        find_connected_components(create_literal_df(spark, edges * 2, "a int, b int")),
        expected,
    )


def search(spark, vectors: np.ndarray, **options) -> list:
    rows = [
        (n, np.flatnonzero(vector).tolist(), vector[vector != 0].tolist())
        for n, vector in enumerate(vectors)
    ]
    vectors_df = create_literal_df(
        spark, rows, "id int, axes array<int>, weights array<double>"
    )
    return nearest_neighbours(vectors_df, 5, **options).collect()


def test_nearest_neighbours_has_high_recall_with_nested_cells_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(4)
    weeks = np.arange(30)
    peaks = rng.uniform(0, 30, (2, 1_500, 1))
    widths = rng.uniform(1, 5, (2, 1_500, 1))
    waves = rng.uniform(20, 100, (2, 1_500, 1)) * np.exp(
        -np.square((weeks - peaks) / widths)
    )
    vectors = waves.sum(axis=0).round()
    vectors[:500] = vectors[0]
    vectors[-1] = -np.ones(30)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_similarity = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    fifth_best = np.sort(exact_similarity, axis=1)[:, -5]

    actual = search(spark, vectors, cell_size=150)
    assert (
        len({(row.id, row.neighbour) for row in actual})
        == len({(row.id, row.rank_no) for row in actual})
        == 5 * 1_500
    )
    assert all(
        row.similarity
        == pytest.approx(exact_similarity[row.id, row.neighbour], abs=1e-12)
        for row in actual
    )
    assert (
        np.mean([row.similarity >= fifth_best[row.id] - 1e-9 for row in actual]) > 0.97
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_vectors(
    spark, n_vectors
):
    assert len(search(spark, np.eye(n_vectors))) == n_vectors * (n_vectors - 1)


def test_least_squares_fits_collinear_and_constant_features_exactly(spark):
    x, z, noise = np.random.default_rng(5).normal(size=(3, 40))
    data = np.column_stack([x * 1e6, 0.3 - x, np.full(40, 0.1), z, 2 * x - z + noise])
    df = create_literal_df(
        spark,
        [tuple(row) for row in data.tolist()],
        "a double, b double, c double, d double, y double",
    )
    design_matrix = np.column_stack([np.ones(40), x, z])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, data[:, -1])[0]

    model = fit_least_squares(df, list("abcd"), "y")
    assert [
        value for (value,) in to_tuples(df.select(model.predict()))
    ] == pytest.approx(expected, abs=1e-9)
    for n_rows in (0, 1):
        assert fit_least_squares(df.limit(n_rows), ["a"], "y").coefficients == {"a": 0}
