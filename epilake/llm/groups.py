"""Skew-tolerant operations on groups of rows, where a single group may hold a large share of the table."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import iter_sorted_groups
from epilake.session import get_shuffle_partitions
from epilake.storage.scratch import materialize

# Builds a tile's edge predicate, which maps a row index and candidate indices to a mask of the adjacent candidates.
EdgePredicateFactory = Callable[
    [pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]
]

# Approximate number of members of a multi-block group that are replicated to every block to connect the blocks.
_ANCHORS = 16

# All salts used by a group are collected in a single task, so the salt count must not grow with cluster size.
_MAX_SALTS = 1024

_TILE_KEY = ("group", "block", "visit")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window function, and drop groups that fail ``having``.

    To avoid collecting a whole group in one task, rows are salted by ``salt_cols`` and the aggregates are replicated
    to each salt the group uses. Rows with a null key are dropped.
    """
    salt = F.pmod(
        F.xxhash64(*salt_cols),
        F.lit(min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)),
    ).cast("int")
    salted = df.withColumn("_salt", salt)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = (
        salted.groupBy(*keys)
        .agg(*agg_exprs, F.collect_set("_salt").alias("_salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, make_predicate: EdgePredicateFactory
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as an all-pairs comparison within each group.

    ``members`` has the long columns ``group`` and ``node``, plus ``weight``, the fraction of a block the node occupies.
    ``payloads`` has ``node`` and any columns that ``make_predicate`` reads.

    Each task holds at most two blocks, skips already connected pairs, and emits a spanning forest instead of all pairs.
    Multi-block groups are first connected within each block. Only members outside the largest component are then
    compared across blocks, so a very large group of near duplicates is processed in linear time.
    """
    # Sum as decimal: float addition is order-dependent, so a retried task could compute a different block count.
    members = members.withColumn("weight", F.col("weight").cast("decimal(8, 5)"))
    aggregates = {
        "size": F.count("*"),
        "n_blocks": F.ceil(F.sum("weight")).cast("long"),
    }
    with_sizes = with_group_aggregates(
        members, ["group"], ["node"], aggregates, "size > 1"
    )
    is_anchor = (F.col("n_blocks") > 1) & (_hash_bucket("anchor", "size") < _ANCHORS)
    assignments = with_sizes.withColumns(
        {"is_anchor": is_anchor, "home": _hash_bucket("block", "n_blocks")}
    ).withColumns(
        {
            "root": F.col("node"),
            "visit": F.lit(0),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )
    blocks = F.when(F.col("is_anchor"), _all_buckets("n_blocks")).otherwise(
        F.array("home")
    )
    is_pending = (F.col("n_blocks") > 1) & (F.col("block") == F.col("home"))
    assignments = assignments.withColumn("block", F.explode(blocks)).withColumn(
        "is_open", is_pending
    )
    block_edges = materialize(
        _connect_tiles(assignments, payloads, make_predicate), "block_links"
    )
    edges = block_edges.select("node", "root")
    pending = block_edges.filter("is_open")
    if not pending.isEmpty():
        edges = edges.union(
            _connect_tiles(
                _build_cross_block_tiles(pending), payloads, make_predicate
            ).select("node", "root")
        )
    return edges.filter("node != root")


def _hash_bucket(seed: str, count_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group", "node"), F.col(count_col))


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair the members outside a group's largest component with every block of that group."""
    weighted = with_group_aggregates(
        members, ["group", "root"], ["node"], {"component_weight": F.sum("weight")}
    )
    largest = F.max(F.struct("component_weight", "root"))
    aggregates = {
        "core": largest["root"],
        "n_visits": F.ceil(F.sum("weight") - largest["component_weight"]).cast("long"),
    }
    pending = with_group_aggregates(
        weighted, ["group"], ["node"], aggregates, "n_visits > 0"
    )
    pending = materialize(pending.withColumn("is_open", F.lit(False)), "open_members")
    targets = pending.withColumn(
        "visit", F.explode(_all_buckets("n_visits"))
    ).withColumn("asks", F.lit(False))
    probes = pending.filter("root != core").withColumn(
        "block", F.explode(_all_buckets("n_blocks"))
    )
    probes = probes.withColumns(
        {"visit": _hash_bucket("visit", "n_visits"), "asks": F.lit(True)}
    )
    return targets.unionByName(probes).withColumns(
        {"is_anchor": F.col("asks"), "answers": ~F.col("asks")}
    )


def _connect_tiles(
    assignments: DataFrame, payloads: DataFrame, make_predicate: EdgePredicateFactory
) -> DataFrame:
    """Compare each probe row (``asks``) with later target rows (``answers``) in its tile, merging roots on a match."""
    schema = assignments.select(
        "group", "block", "n_blocks", "weight", "is_open", "node", "root"
    ).schema
    passthrough_cols = schema.names[:-2]

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for tile in iter_sorted_groups(batches, _TILE_KEY):
            old_roots = tile["root"].to_numpy()
            new_roots = _merge_roots(tile, make_predicate(tile))
            edges = pa.record_batch(
                [*tile.select(passthrough_cols).columns, old_roots, new_roots],
                schema.names,
            )
            buffer.append(
                edges.filter(
                    (new_roots != old_roots) | _get_bool_array(tile, "is_open")
                )
            )
            buffer_size += 1 + buffer[-1].num_rows
            if buffer_size >= 10_000:
                yield pa.concat_batches(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    tiles = assignments.select(
        *schema.names, "visit", "is_anchor", "asks", "answers"
    ).join(payloads, "node")
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(assignments.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, F.desc("is_anchor"), "node")
    return sorted_tiles.mapInArrow(connect_partition, schema.toNullable())


def _get_bool_array(tile: pa.RecordBatch, name: str) -> np.ndarray:
    return tile[name].to_numpy(zero_copy_only=False)


def _merge_roots(
    tile: pa.RecordBatch, has_edge: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each row, the root of the first row in its connected component."""
    roots = tile["root"].to_numpy()
    is_target = _get_bool_array(tile, "answers")
    _, first_indices, inverse = np.unique(roots, return_index=True, return_inverse=True)
    labels = first_indices[inverse]
    for probe in np.flatnonzero(_get_bool_array(tile, "asks")):
        candidates = (
            probe
            + 1
            + np.flatnonzero((is_target & (labels != labels[probe]))[probe + 1 :])
        )
        if len(candidates) and len(matches := candidates[has_edge(probe, candidates)]):
            is_merged = np.zeros(len(labels), bool)
            is_merged[labels[matches]] = is_merged[labels[probe]] = True
            labels[is_merged[labels]] = is_merged.argmax()
            if not labels.any():
                break
    return roots[labels]
