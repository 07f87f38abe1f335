"""Test the pivot index against a brute-force maximum inner product search."""

import math
from operator import mul
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from epilake.llm import pivot_search, queries
from epilake.llm.pivot_search import build_index, to_fixed_point, search_shard, top_k
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, assert_same_table, run_sql_definition


def search_with_index(spark, rows: list[tuple], k: int):
    vectors_df = to_fixed_point(
        with_clashing_columns(
            table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
        )
    )
    return top_k(
        build_index(vectors_df, n_pivots=6), vectors_df.filter("vec_id % 10 = 0"), k
    )


def search_brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_hits = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in scores.items()
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_hits, 1)
        ]
    return results


def test_matches_reference_sql_on_source_embeddings(spark, data_dir):
    assert_same_table(
        queries.nearest_vectors(spark, data_dir),
        run_sql_definition(data_dir, "highest_inner_products"),
    )


def test_handles_clusters_duplicates_and_varying_norms_across_shards_and_blocks(
    spark, monkeypatch
):
    for name, size in {
        "SHARD_VECTORS": 60,
        "ANNULUS_VECTORS": 8,
        "BLOCK_QUERIES": 30,
    }.items():
        monkeypatch.setattr(pivot_search, name, size)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 3))[rng.integers(8, size=900)] + rng.normal(
        scale=0.1, size=(900, 3)
    )
    points[::3] = 1.5 * points[0]
    rows = list(zip(range(-200, 700), points.round(1).tolist()))
    assert_same_rows(
        search_with_index(spark, rows + rows[:100], 5), search_brute_force(rows, 5)
    )


def test_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [0.0, 0.0]),
        (1, []),
        (10, [1.0]),
        (11, [1.0, 2.0, -0.0001]),
        (20, [2e6 + 0.001, 3.0]),
    ]
    valid_rows += [
        (21, [2e6, 1.0]),
        (30, [-1e12, 5.0]),
        (31, [-1e12, 0.0]),
        (32, [1e12]),
    ]
    invalid_rows = [
        (40, None),
        (50, [1.0, None]),
        (60, [math.nan, 1.0]),
        (70, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    assert_same_rows(
        search_with_index(spark, valid_rows + invalid_rows, 10),
        search_brute_force(valid_rows, 10),
    )


def test_returns_no_rows_without_candidates(spark):
    assert search_with_index(spark, [], 3).isEmpty()
    assert search_with_index(spark, [(0, [1.0])], 3).isEmpty()


def test_score_bounds_terminate_search_early():
    angles = np.linspace(0, np.pi, 4000)
    points = (1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(np.int64)
    pivot = points[0].astype(float)
    vector_stats = {
        "radius": np.linalg.norm(points - pivot, axis=1),
        "norm": np.linalg.norm(points, axis=1),
    }
    shard = pa.record_batch(
        {"id": np.arange(4000), "vector": points.tolist(), **vector_stats}
    )
    query = pa.record_batch(
        {"id": [-1], "vector": [points[1500].tolist()], "floor": [-(2**63)]}
    )
    hits, n_scored = search_shard(shard, query, pivot, 3)
    assert (
        hits["vec_id"].to_pylist()
        == np.argsort(-points @ points[1500], kind="stable")[:3].tolist()
    )
    assert n_scored < 400


def test_skips_merge_for_duplicates_that_lose_tie_break(monkeypatch):
    monkeypatch.setattr(
        pivot_search, "_merged", merge_spy := Mock(wraps=pivot_search._merged)
    )
    vector_stats = {"radius": np.zeros(4000), "norm": np.full(4000, 5.0)}
    shard = pa.record_batch(
        {"id": np.arange(4000), "vector": [[3, 4]] * 4000, **vector_stats}
    )
    query = pa.record_batch({"id": [1], "vector": [[3, 4]], "floor": [-(2**63)]})
    hits, _ = search_shard(shard, query, np.array([3.0, 4.0]), 3)
    assert hits["vec_id"].to_pylist() == [0, 2, 3] and merge_spy.call_count == 1
