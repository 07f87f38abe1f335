"""Exact top-k inner product search over a pivot-distance index (iDistance; Jagadish et al., TODS 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are hash-partitioned into
shards of bounded size, each sorted by distance, so any contiguous range forms an annulus. By the triangle inequality,
a vector is at least as far from a query as its annulus is, which gives an upper bound on its score. A query scans
annuli in descending order of that bound and stops once the bound falls below its k-th best score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    iter_sorted_groups,
)
from epilake.session import get_shuffle_partitions
from epilake.storage.scratch import materialize

# Shards and query blocks are replicated for every (shard, block) pair searched. Equal sizes minimize shuffle volume.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
ANNULUS_VECTORS = 128

_LLOYD_STEPS = 4
_LONG = np.iinfo(np.int64)
_SHARD = ("pivot", "shard")
_HITS_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class PivotIndex:
    """Materialized index ``entries``, their ``pivots``, and the per-pivot statistics used to bound scores."""

    entries: DataFrame
    pivots: np.ndarray
    n_shards: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize embeddings to ``floor(scale * x)`` so that scores are exact regardless of summation order.

    Returns ``vec_id`` and the integer ``vector``. Rows with a null id or ``embedding``, or with a null, infinite or
    NaN component, are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, n_pivots: int = 256, sample_size: int = 16_384
) -> PivotIndex:
    """Index the output of ``to_fixed_point``, using k-means centroids of up to ``sample_size`` vectors as pivots."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _fit_centroids(_to_matrix(sample).astype(float), n_pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, centroids = _pad_to_same_width(
                _to_matrix(batch["vector"]).astype(float), pivots
            )
            nearest = _pairwise_distances(points, centroids).argmin(axis=1)
            radius = np.linalg.norm(points - centroids[nearest], axis=1)
            norm = np.linalg.norm(points, axis=1)
            yield pa.record_batch(
                [*batch.columns, nearest, radius, norm],
                [*batch.schema.names, *index_fields],
            )

    index_fields = {"pivot": "long", "radius": "double", "norm": "double"}
    schema = "vec_id long, vector array<long>, " + ", ".join(
        map(" ".join, index_fields.items())
    )
    entries = materialize(
        vectors.select("vec_id", "vector").mapInArrow(assign_pivots, schema),
        "pivot_entries",
    )

    pivot_stats = np.zeros((len(pivots), 4))
    agg_exprs = (
        F.ceil(F.count("*") / SHARD_VECTORS),
        F.min("radius"),
        F.max("radius"),
        F.max("norm"),
    )
    for pivot, *stats in entries.groupBy("pivot").agg(*agg_exprs).collect():
        pivot_stats[pivot] = stats
    n_shards = pivot_stats[:, 0].astype(np.int64)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)[F.col("pivot")])
    return PivotIndex(
        entries.withColumn("shard", shard), pivots, n_shards, *pivot_stats[:, 1:].T
    )


def top_k(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries come from ``to_fixed_point``. Each first searches its home shard, one shard of its highest-scoring pivot.
    The k-th score found there is the threshold for pruning pivots in the second pass. Queries are processed in blocks,
    so neither the queries nor the index need to fit on a single node.

    A vector with the same id as the query is excluded. Ties are broken by the smaller id, and a query with fewer than
    ``k`` candidates returns them all. Duplicate ids are deduplicated, keeping the highest score. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range. The result is empty if there are no queries or vectors.
    """
    query_df = queries.select(
        F.col("vec_id").alias("query_id"), "vector", F.lit(_LONG.min).alias("floor")
    )
    query_df = materialize(query_df, "queries")
    n_blocks = max(1, -(-query_df.count() // BLOCK_QUERIES))
    home_hits = materialize(
        _best(_search(index, query_df, k, n_blocks, at_home=True), k), "nearby_hits"
    )
    thresholds = home_hits.filter(F.col("rank") == k).select("query_id", "score")
    bounded_df = query_df.join(thresholds, "query_id", "left").selectExpr(
        "query_id", "vector", "coalesce(score, floor) AS floor"
    )
    return _best(
        home_hits.drop("rank").unionByName(
            _search(index, bounded_df, k, n_blocks, at_home=False)
        ),
        k,
    )


def score_bounds(
    query_norms: np.ndarray,
    distances: np.ndarray,
    min_radii: np.ndarray,
    max_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given the query-to-pivot distances."""
    min_distance = np.maximum(
        np.maximum(distances - max_radii, min_radii - distances), 0
    )
    norms = query_norms[:, None]
    bounds = np.minimum(
        (norms**2 + max_norms**2 - min_distance**2) / 2, norms * max_norms
    )
    # Add a tolerance so that floating-point error never prunes a tie.
    return bounds + 1e-6 * (norms + distances + max_radii + max_norms) ** 2


def search_shard(
    shard: pa.RecordBatch, queries: pa.RecordBatch, pivot: np.ndarray, k: int
) -> tuple[pa.RecordBatch, int]:
    """Search a shard sorted by ``radius`` for each query's top ``k`` hits that score at least its ``floor``.

    Returns the hits and the number of query-vector pairs scored.
    """
    points, query_vecs, pivot = _pad_to_same_width(
        _to_matrix(shard["vector"]), _to_matrix(queries["vector"]), pivot[None]
    )
    ids, radii, norms = (shard[name].to_numpy() for name in ("id", "radius", "norm"))
    query_norms = np.linalg.norm(query_vecs.astype(float), axis=1)
    starts = np.arange(0, len(ids), ANNULUS_VECTORS)
    annuli = (
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(norms, starts),
    )
    bounds = score_bounds(
        query_norms, _pairwise_distances(query_vecs.astype(float), pivot), *annuli
    )
    exact_dtype = float if query_norms.max() * norms.max() < 2**52 else object
    points = points.astype(exact_dtype)
    query_vecs = query_vecs.astype(exact_dtype)

    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    best: list[dict[int, int]] = [{} for _ in query_ids]
    # Ties at the threshold are accepted only up to this id, which avoids needless merges of heavily duplicated vectors.
    max_tie_ids = np.full(len(query_ids), _LONG.max)
    n_scored = 0
    for next_annuli in np.argsort(-bounds, axis=1, kind="stable").T:
        active_rows = np.flatnonzero(
            _can_reach_threshold(
                bounds[np.arange(len(bounds)), next_annuli], thresholds
            )
        )
        # Score all queries that scan the same annulus in one batch.
        for annulus in np.unique(next_annuli[active_rows]).tolist():
            rows = active_rows[next_annuli[active_rows] == annulus]
            span = slice(annulus * ANNULUS_VECTORS, (annulus + 1) * ANNULUS_VECTORS)
            scores = query_vecs[rows] @ points[span].T
            scores = (
                scores if exact_dtype is float else scores.clip(_LONG.min, _LONG.max)
            ).astype(np.int64)
            wins_tie = (scores == thresholds[rows, None]) & (
                ids[span] <= max_tie_ids[rows, None]
            )
            is_hit = ((scores > thresholds[rows, None]) | wins_tie) & (
                ids[span] != query_ids[rows, None]
            )
            n_scored += scores.size
            for i in np.flatnonzero(is_hit.any(axis=1)).tolist():
                row = rows[i]
                best[row] = _merged(
                    best[row], ids[span][is_hit[i]], scores[i, is_hit[i]], k
                )
                if len(best[row]) == k:
                    max_tie_ids[row], thresholds[row] = next(
                        reversed(best[row].items())
                    )
    hits = [
        (query_id, *hit)
        for query_id, query_hits in zip(query_ids.tolist(), best)
        for hit in query_hits.items()
    ]
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.record_batch(list(columns), ["query_id", "vec_id", "score"]), n_scored


def _can_reach_threshold(bounds: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.maximum(bounds, _LONG.min) >= thresholds


def _merged(
    best: dict[int, int], ids: np.ndarray, scores: np.ndarray, k: int
) -> dict[int, int]:
    for vec_id, score in zip(ids.tolist(), scores.tolist()):
        best[vec_id] = max(score, best.get(vec_id, score))
    return dict(sorted(best.items(), key=lambda hit: (-hit[1], hit[0]))[:k])


def _search(
    index: PivotIndex, queries: DataFrame, k: int, n_blocks: int, at_home: bool
) -> DataFrame:
    """Search each query's home shard if ``at_home``, else all other shards whose pivot's bound meets its ``floor``."""
    pivots = index.pivots
    n_shards = index.n_shards
    extents = (index.inner, index.outer, index.longest)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, centroids = _pad_to_same_width(
                _to_matrix(batch["vector"]).astype(float), pivots
            )
            home_pivot = np.where(n_shards > 0, points @ centroids.T, -np.inf).argmax(
                axis=1
            )
            bounds = score_bounds(
                np.linalg.norm(points, axis=1),
                _pairwise_distances(points, centroids),
                *extents,
            )
            is_candidate = _can_reach_threshold(
                bounds, batch["floor"].to_numpy()[:, None]
            )
            is_target = (n_shards > 0) & (
                home_pivot[:, None] == np.arange(len(pivots))
                if at_home
                else is_candidate
            )
            target_pivots = pa.ListArray.from_arrays(
                lengths_to_offsets(is_target.sum(axis=1)), is_target.nonzero()[1]
            )
            yield batch.append_column("home", pa.array(home_pivot)).append_column(
                "due", target_pivots
            )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, [*_SHARD, "block"]):
            n_queries = tile["radius"].null_count
            if 0 < n_queries < len(tile):
                yield search_shard(
                    tile[n_queries:],
                    tile[:n_queries],
                    pivots[tile["pivot"][0].as_py()],
                    k,
                )[0]

    routed = queries.mapInArrow(
        route_queries,
        "query_id long, vector array<long>, floor long, home long, due array<long>",
    )
    shard_count = F.lit(n_shards)[F.col("pivot")]
    home_shard = F.when(
        F.col("pivot") == F.col("home"), F.pmod(F.xxhash64("query_id"), shard_count)
    )
    shards = (
        F.array(home_shard)
        if at_home
        else F.array_except(F.sequence(F.lit(0), shard_count - 1), F.array(home_shard))
    )
    probes = routed.withColumn("pivot", F.explode("due")).withColumn(
        "shard", F.explode(shards)
    )
    block = F.pmod(F.hash("query_id"), F.lit(n_blocks)).alias("block")
    probes = probes.select(
        *_SHARD, block, F.col("query_id").alias("id"), "vector", "floor"
    )

    # Replicate each shard only to the query blocks that probe it.
    tile_keys = probes.select(*_SHARD, "block").distinct()
    entries = index.entries.withColumnRenamed("vec_id", "id").join(
        tile_keys, list(_SHARD)
    )
    tiles = probes.unionByName(entries, allowMissingColumns=True)
    tiles = tiles.repartition(
        get_shuffle_partitions(queries.sparkSession), *_SHARD, "block"
    )
    tiles = tiles.sortWithinPartitions(
        *_SHARD, "block", F.asc_nulls_first("radius"), "id"
    )
    return tiles.mapInArrow(search_tiles, _HITS_SCHEMA)


def _best(hits: DataFrame, k: int) -> DataFrame:
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return unique_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    rows = offsets_to_run_ids(offsets)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_centroids(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit k-means with at most one centroid per ``ANNULUS_VECTORS`` rows. Return the origin if the sample is empty."""
    if not len(sample):
        return np.zeros((1, 1))
    centroids = np.unique(
        sample[: min(n_pivots, -(-len(sample) // ANNULUS_VECTORS))], axis=0
    )
    for _ in range(_LLOYD_STEPS):
        nearest = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids
