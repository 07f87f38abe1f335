"""Approximate nearest neighbours by cosine similarity, in near-linear time in the number of vectors.

Vectors are recursively partitioned into overlapping cells. An oversized cell is split by sampling some members as
leaders and assigning each member to its few most similar leaders. Similar vectors almost always share a leader. Once
cells are small enough they are searched exactly, and each task emits only the top matches per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.joins import join_skewed
from epilake.operators.ranking import top_k_per_group
from epilake.operators.reshape import union_all
from epilake.session import register_modules_by_value, get_shuffle_partitions
from epilake.storage.scratch import materialize

register_modules_by_value(__name__)

MAX_LEADERS = 512

# Number of leaders a vector is assigned to at each depth. The last value applies to all deeper levels.
FAN_OUT = (4, 3)

# Members are assigned to leaders in blocks of this size, to distribute a large cell across many tasks.
_BLOCK_SIZE = 4_096

# Each vector also joins a random fallback cell of about k times this size, so even outliers get k neighbours.
_RESERVE_PER_NEIGHBOUR = 16

_MEMBER_COLUMNS = ("cell", "id", "axes", "weights")


def nearest_neighbours(vectors: DataFrame, k: int, cell_size: int = 1_024) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ``id`` as ``neighbour``, exact ``similarity`` and ``rank_no``.

    ``vectors`` must be sparse and non-zero, with distinct integer indices in ``axes`` and values in ``weights``. No
    task compares more than ``cell_size`` vectors pairwise, and the search is exact for inputs up to that size.
    """
    members = materialize(
        vectors.withColumn("cell", F.lit(0).cast("long")).select(*_MEMBER_COLUMNS),
        "vectors",
    )
    cells, n_vectors = [], members.count()
    if n_vectors > cell_size:
        n_fallback_cells = max(1, n_vectors // (k * _RESERVE_PER_NEIGHBOUR))
        cells.append(
            members.withColumn(
                "cell", F.pmod(F.xxhash64("id"), F.lit(n_fallback_cells))
            )
        )
        cells.extend(_partition_into_cells(members, cell_size))

    id_type = members.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbour {id_type}, similarity double"
    candidates = (
        union_all(cells or [members])
        .groupBy("cell")
        .applyInArrow(lambda cell: _find_cell_neighbours(cell, k), schema)
    )
    deduplicated = candidates.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(
        deduplicated, "id", [F.desc("similarity"), F.asc("neighbour")], k
    )


def _partition_into_cells(members: DataFrame, cell_size: int) -> list[DataFrame]:
    """Split cells until none exceeds ``cell_size``, and return the members of the leaf cells at each depth."""
    leaf_cells = []
    while True:
        sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        oversized = materialize(
            sizes.filter(F.col("size") > cell_size), "crowded_cells"
        )
        if oversized.isEmpty():
            return [*leaf_cells, members]
        fan_out = FAN_OUT[min(len(leaf_cells), len(FAN_OUT) - 1)]
        leaf_cells.append(join_skewed(members, oversized, ["cell"], "left_anti"))
        members = materialize(
            _split_cells(join_skewed(members, oversized, ["cell"]), cell_size, fan_out),
            "cells",
        )


def _split_cells(members: DataFrame, cell_size: int, fan_out: int) -> DataFrame:
    hashed = members.withColumn("draw", F.xxhash64("id", "cell"))
    n_blocks = F.ceil(F.col("size") / _BLOCK_SIZE)
    # Hashes are uniform over 64 bits, so a threshold selects the lowest ones without ranking all members.
    candidates = hashed.filter(
        F.col("draw") / 2.0**64 + 0.5 < 2 * MAX_LEADERS / F.col("size")
    )
    ranked = top_k_per_group(
        candidates, "cell", [F.asc("draw"), F.asc("id")], MAX_LEADERS
    )
    n_half_full_cells = F.ceil(F.col("size") * 2 * fan_out / cell_size)
    leaders = ranked.filter(F.col("rank_no") <= n_half_full_cells)
    leaders = leaders.repartition(get_shuffle_partitions(members.sparkSession), "draw")
    blocks = union_all(
        [
            leaders.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1))),
            hashed.withColumn("block", F.pmod("draw", n_blocks)),
        ]
    )
    schema = members.select(*_MEMBER_COLUMNS).schema
    return blocks.groupBy("cell", "block").applyInArrow(
        lambda block: _assign_to_leaders(block, fan_out), schema
    )


def _assign_to_leaders(block: pa.Table, fan_out: int) -> pa.Table:
    is_leader = block["rank_no"].is_valid().to_numpy()
    unit_vectors = _to_normalized_matrix(block)
    hashes = block["draw"].to_numpy()
    # Break ties with tiny, deterministic per-pair noise to spread identical vectors across equally similar leaders.
    noise = np.outer(hashes[~is_leader], hashes[is_leader] | 1) * (1e-12 / 2**63)
    leader_idx = _top_n_indices(
        unit_vectors[~is_leader] @ unit_vectors[is_leader].T + noise, fan_out
    )
    members = block.take(
        np.repeat(np.flatnonzero(~is_leader), leader_idx.shape[1])
    ).select(_MEMBER_COLUMNS)
    return members.set_column(
        0, "cell", pa.array(hashes[is_leader][leader_idx].ravel())
    )


def _find_cell_neighbours(cell: pa.Table, k: int) -> pa.Table:
    unit_vectors = _to_normalized_matrix(cell)
    similarities = np.clip(unit_vectors @ unit_vectors.T, -1, 1)
    np.fill_diagonal(similarities, -np.inf)
    neighbour_idx = _top_n_indices(similarities, min(k, len(cell) - 1))
    row_idx = np.repeat(np.arange(len(cell)), neighbour_idx.shape[1])
    col_idx = neighbour_idx.ravel()
    ids = cell["id"]
    return pa.table(
        {
            "id": ids.take(row_idx),
            "neighbour": ids.take(col_idx),
            "similarity": similarities[row_idx, col_idx],
        }
    )


def _to_normalized_matrix(vectors: pa.Table) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with L2-normalized rows, keeping only the dimensions in use."""
    axes = vectors["axes"].combine_chunks()
    unique_axes, col_idx = np.unique(axes.flatten().to_numpy(), return_inverse=True)
    dense = np.zeros((len(vectors), len(unique_axes)))
    dense[axes.value_parent_indices().to_numpy(), col_idx] = (
        vectors["weights"].combine_chunks().flatten().to_numpy()
    )
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    n = min(n, scores.shape[1])
    return np.argpartition(-scores, max(n - 1, 0), axis=1)[:, :n]
