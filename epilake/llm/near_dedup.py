"""Cluster near duplicates using MinHash LSH and odd sketch filtering (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch compresses a document's MinHash signature into a bitmap by flipping one bit per sample. Samples shared by
two documents cancel in the XOR of their bitmaps, so the result encodes only the few samples that differ.

1. Deduplicate rows with identical shingle sets into one node, regardless of id.
2. Compare the sketches of nodes that share an LSH band, and group similar nodes into candidate clusters.
3. Shuffle only the texts in candidate clusters, and verify their edges against the full shingle sets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import (
    bounded_slices,
    hash_strings,
    mix64,
    lengths_to_offsets,
    run_indices,
    split_words,
    text_slices,
)
from epilake.llm.expressions import sanitize_text
from epilake.llm.groups import find_spanning_edges, with_group_aggregates
from epilake.operators.components import find_connected_components
from epilake.operators.joins import prefilter
from epilake.storage.scratch import materialize

# Block sizes for splitting LSH buckets and candidate clusters. They do not affect results.
BLOCK_SKETCHES = 1024
BLOCK_TEXTS = 128
BLOCK_BYTES = 8 << 20

# Number of shingles permuted at a time, chosen to fit in the CPU cache.
_CACHED_SHINGLES = 100_000

# Key on both id and text hash to distinguish different texts that share an id.
_TEXT_KEY = ["doc_id", "version"]
_SKETCH_SCHEMA = "doc_id long, version long, n_bytes long, n_shingles long, digest binary, bands array<long>, sketch array<long>"


@dataclass(frozen=True)
class OddMinHash:
    """Similarity criteria and sketch sizes for near-duplicate detection.

    The LSH bands and the sketch cutoff are derived from these settings. Each misses a pair exactly at ``threshold``
    with a probability of about ``miss_chance``. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_samples: int = 384
    sketch_words: int = 16
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie between 0 and 1, and a shingle needs a word at least"
            )

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The number of bands and samples per band, using the longest bands that ``n_samples`` allows."""
        shape = (self.n_samples, 1)
        for band_size in range(1, self.n_samples + 1):
            n_bands = math.ceil(
                math.log(self.miss_chance) / math.log1p(-(self.threshold**band_size))
            )
            if n_bands * band_size > self.n_samples:
                break
            shape = (n_bands, band_size)
        return shape

    @cached_property
    def least_estimate(self) -> float:
        """The minimum similarity estimate for a candidate pair, from the exact distribution of the XOR popcount."""
        n_bits = 64 * self.sketch_words
        clear_probs = np.arange(n_bits + 1) / n_bits

        def apply_bit_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * clear_probs, -1) + np.roll(
                probs * (1 - clear_probs), 1
            )

        probs = np.eye(1, n_bits + 1)[0]
        for _ in range(self.n_samples):
            probs = self.threshold * probs + (1 - self.threshold) * apply_bit_flip(
                apply_bit_flip(probs)
            )
        return float(
            self._similarity(np.searchsorted(np.cumsum(probs), 1 - self.miss_chance))
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.codes]
        counts = np.diff(words.offsets)
        n_shingles = np.maximum(counts - self.shingle_words + 1, counts > 0)
        starts = run_indices(words.offsets[:-1], n_shingles)
        ends = np.repeat(words.offsets[1:], n_shingles)
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            shingles = mix64(shingles) + hashes.take(starts + step, mode="clip") * (
                starts + step < ends
            )
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[offsets[:-1][n_shingles > 0]] = True
        return shingles[is_new], lengths_to_offsets(is_new)[offsets]

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures: each set's minimum per permutation, hashed with that permutation's seed."""
        seeds = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        bounds = np.append(offsets[non_empty], offsets[-1])
        minima = np.zeros((self.n_samples, len(non_empty)), np.uint32)
        for chunk in bounded_slices(bounds, _CACHED_SHINGLES):
            values = (
                mix64(shingles[bounds[chunk.start] : bounds[chunk.stop]]) | 1
            ).astype(np.uint32)
            starts = bounds[chunk] - bounds[chunk.start]
            permuted = np.empty_like(values)
            for row, multiplier in zip(minima, (seeds | 1).astype(np.uint32)):
                row[chunk] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
        signatures = np.zeros((len(offsets) - 1, self.n_samples), np.uint64)
        signatures[non_empty] = mix64(minima.T + seeds)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band. Two sets share a key when all their samples in that band match."""
        n_bands, band_size = self.band_shape
        return (
            signatures[:, : n_bands * band_size]
            .reshape(len(signatures), n_bands, band_size)
            .sum(axis=2)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a bitmap per signature, where a bit is set if an odd number of samples hash to it."""
        bits = signatures % (64 * self.sketch_words)
        sketches = np.zeros((len(signatures), self.sketch_words), np.uint64)
        np.bitwise_xor.at(
            sketches,
            (np.arange(len(signatures))[:, None], bits >> 6),
            np.uint64(1) << (bits & 63),
        )
        return sketches

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one set and each of the others from their odd sketches."""
        return self._similarity(np.bitwise_count(other_sketches ^ sketch).sum(axis=-1))

    def _similarity(self, hamming_distance: np.ndarray) -> np.ndarray:
        n_bits = 64 * self.sketch_words
        parity_bias = np.maximum(
            1 - 2.0 * hamming_distance / n_bits, np.finfo(float).tiny
        )
        return np.maximum(1 + n_bits / (4 * self.n_samples) * np.log(parity_bias), 0)


def find_near_duplicate_clusters(
    docs: DataFrame, minhash: OddMinHash = OddMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle yields one shingle. Two
    documents are connected if the Jaccard similarity of their full shingle sets is at or above the threshold.

    Texts that are null or contain no words have no shingles or edges. Rows with a null id are dropped. Duplicate rows
    produce duplicate results. Different texts that share an id are clustered independently. Other columns are ignored,
    and empty input returns no rows.
    """
    clusters = _with_cluster_representative(docs, minhash)
    return clusters.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id = first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OddMinHash = OddMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``find_near_duplicate_clusters``, with all its columns.

    Dissimilar texts that share an id are all kept. Among near duplicates that share an id, the smallest hash is kept.
    """
    representatives = (
        _with_cluster_representative(docs, minhash)
        .filter(F.struct(*_TEXT_KEY) == F.col("first"))
        .select(*_TEXT_KEY)
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *_text_key()).dropDuplicates(
        _TEXT_KEY
    )
    return keyed_docs.join(representatives, _TEXT_KEY, "left_semi").select("row.*")


def _text_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("version")]


def _with_cluster_representative(docs: DataFrame, minhash: OddMinHash) -> DataFrame:
    """Return each row's ``doc_id``, ``version`` and ``n_shingles``, with its cluster's smallest key as ``first``."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        *_text_key(), sanitize_text().alias("text")
    )
    doc_sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, minhash), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    nodes = _deduplicate_shingle_sets(doc_sketches)

    buckets = nodes.select(
        F.explode("bands").alias("group"),
        "node",
        F.lit(1 / BLOCK_SKETCHES).alias("weight"),
    )
    sketches = nodes.select("node", "sketch")
    candidate_roots = find_connected_components(
        find_spanning_edges(
            buckets, sketches, lambda tile: _make_sketch_predicate(tile, minhash)
        )
    )
    candidates = candidate_roots.union(
        candidate_roots.selectExpr("root AS node", "root").distinct()
    ).toDF("node", "group")
    members = materialize(candidates.join(nodes.drop("bands"), "node"), "neighbours")
    roots = find_connected_components(_verify_candidate_edges(members, texts, minhash))

    text_key = F.struct(*_TEXT_KEY)
    member_roots = members.join(roots, "node", "left").select(
        *_TEXT_KEY, F.coalesce("root", "node").alias("root")
    )
    representatives = with_group_aggregates(
        member_roots, ["root"], _TEXT_KEY, {"reached": F.min(text_key)}
    ).drop("root")
    assignments = doc_sketches.join(
        materialize(representatives, "linked_sets"), _TEXT_KEY, "left"
    ).select(
        *_TEXT_KEY,
        "n_shingles",
        F.coalesce("reached", text_key).alias("reached"),
        F.when(F.col("n_shingles") > 0, F.col("digest"))
        .otherwise(F.unhex(F.hex("doc_id")))
        .alias("digest"),
    )
    return with_group_aggregates(
        assignments, ["digest"], _TEXT_KEY, {"first": F.min("reached")}
    )


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    """Keep the first text per shingle set and assign it a unique ``node`` id, so joins on ``node`` cannot fan out."""
    first_text = F.min(F.struct(*_TEXT_KEY, "n_bytes", "bands", "sketch")).alias(
        "first"
    )
    distinct_sets = (
        doc_sketches.filter("n_shingles > 0").groupBy("digest").agg(first_text)
    )
    return materialize(
        distinct_sets.select("first.*", F.monotonically_increasing_id().alias("node")),
        "distinct_sets",
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: OddMinHash
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
        )

    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in text_slices(batch["text"])):
            shingles, offsets = minhash.shingle_sets(chunk["text"])
            signatures = minhash.samples(shingles, offsets)
            columns = {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                "bands": to_list_array(minhash.band_keys(signatures)),
                "sketch": to_list_array(minhash.odd_sketches(signatures)),
            }
            yield pa.record_batch(columns)


def _verify_candidate_edges(
    members: DataFrame, texts: DataFrame, minhash: OddMinHash
) -> DataFrame:
    """Return spanning edges among the ``members`` of each candidate cluster, verified by exact Jaccard similarity."""
    (candidate_texts,) = prefilter([texts], members.select("doc_id"))
    members = materialize(
        candidate_texts.dropDuplicates(_TEXT_KEY).join(members, _TEXT_KEY),
        "neighbour_texts",
    )
    weight = F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)).alias(
        "weight"
    )
    payloads = members.select("node", "sketch", "text")
    return find_spanning_edges(
        members.select("group", "node", weight),
        payloads,
        lambda tile: _make_exact_predicate(tile, minhash),
    )


def _make_sketch_predicate(
    tile: pa.RecordBatch, minhash: OddMinHash
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    return (
        lambda probe, candidates: minhash.estimate(
            sketches[probe], sketches[candidates]
        )
        >= minhash.least_estimate
    )


def _make_exact_predicate(
    tile: pa.RecordBatch, minhash: OddMinHash
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketch_predicate = _make_sketch_predicate(tile, minhash)
    shingles, offsets = minhash.shingle_sets(tile["text"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    threshold = Fraction(minhash.threshold).limit_denominator(10**6)

    def has_edge(probe: int, candidates: np.ndarray) -> np.ndarray:
        is_match = sketch_predicate(probe, candidates) & (sizes[candidates] > 0)
        if len(candidates := candidates[is_match]):
            in_probe = np.zeros(len(unique_shingles), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            is_shared = in_probe[
                codes[run_indices(offsets[candidates], sizes[candidates])]
            ]
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match[is_match] = (
                n_shared * threshold.denominator
                >= (sizes[probe] + sizes[candidates] - n_shared) * threshold.numerator
            )
        return is_match

    return has_edge
