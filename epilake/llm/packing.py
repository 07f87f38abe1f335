"""Pack documents into training sequences using multiway largest differencing (Karmarkar and Karp, 1982).

Each sequence is a bin, and each document piece starts as its own partial partition. The two most imbalanced partitions
are merged repeatedly, pairing the heaviest bin of one with the lightest of the other so that their imbalances cancel.
"""

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import lengths_to_offsets, offsets_to_run_ids
from epilake.llm.expressions import sanitize_text
from epilake.llm.tokenizing import Encoder

# Each task packs documents in pools of roughly this many sequences. Larger pools would barely reduce padding.
POOL_WINDOWS = 512
POOL_DOCUMENTS = 50_000

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def pack_sequences(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full and pack the token ids into sequences of similar length, without a shuffle.

    Returns ``sequence_id``, ``n_tokens``, ``token_ids`` (little-endian uint32, padded to ``capacity``) and ``pieces``.
    A piece places ``length`` tokens, from ``start`` in document ``doc_id`` of ``doc_tokens`` tokens, at ``offset`` in
    the sequence. Only documents longer than ``capacity`` are split, into full sequences and a remainder.

    A null or empty text is encoded as just the end token. All rows are packed, including duplicates and rows with a
    null id. Equal-length pieces are taken in input order. Other columns are ignored, and empty input returns no rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(encoder.documents(batches), POOL_WINDOWS * capacity):
            sequences = _pack_pool(pool, capacity, pad_id, next_id)
            next_id += len(sequences)
            yield sequences

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def balance_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of ``lengths`` into evenly loaded bins that do not exceed ``capacity``.

    The bin count starts at a lower bound and grows in doubling steps until no bin overflows. A binary search over the
    last step then refines it.
    """
    if not len(lengths):
        return []
    if max(lengths) > capacity:
        raise ValueError(f"A length of {max(lengths)} fits no window of {capacity}")

    def try_pack(n_bins: int) -> list[list[int]] | None:
        bins = partition_by_largest_differencing(lengths, n_bins)
        return [indices for _, indices in bins] if bins[-1][0] <= capacity else None

    high = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    low, step = high - 1, 1
    while (best := try_pack(high)) is None:
        low, high, step = high, high + step, 2 * step
    while high - low > 1:
        mid = (low + high) // 2
        if bins := try_pack(mid):
            best, high = bins, mid
        else:
            low = mid
    return best


def partition_by_largest_differencing(
    lengths: Sequence[int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Apply the largest differencing method and return each non-empty bin's load and indices, by ascending load."""
    # Partial partitions store only non-empty bins, so merging a single piece does not require scanning every bin.
    heap = [
        (-length, index, [(length, [index])]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # Each partition's heaviest bins pair with the other's empty bins. The lightest are merged in opposite order.
        n_merged = max(0, len(larger) + len(smaller) - n_bins)
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in zip(
                larger, reversed(smaller[:n_merged])
            )
        ]
        del larger[:n_merged]
        for bin_entry in merged + smaller[n_merged:]:
            insort(larger, bin_entry)
        imbalance = larger[-1][0] - (larger[0][0] if len(larger) == n_bins else 0)
        heapq.heappush(heap, (-imbalance, tiebreaker, larger))
    return heap[0][2]


def _iter_pools(
    documents: Iterable[tuple[int, np.ndarray]], pool_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[1])
        if n_tokens >= pool_tokens or len(pool) >= POOL_DOCUMENTS:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(
    pool: list[tuple[int, np.ndarray]], capacity: int, pad_id: int, first_id: int
) -> pa.RecordBatch:
    doc_ids, documents = zip(*pool)
    doc_tokens = np.array([len(ids) for ids in documents])
    piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_run_ids(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    short_pieces = np.flatnonzero(lengths < capacity)
    bins = [*np.flatnonzero(lengths == capacity)[:, None]]
    bins += [
        short_pieces[indices]
        for indices in balance_bins(lengths[short_pieces].tolist(), capacity)
    ]
    order = np.concatenate(bins)
    bounds = lengths_to_offsets([len(indices) for indices in bins])
    doc_indices, starts, lengths, rows = (
        doc_indices[order],
        starts[order],
        lengths[order],
        offsets_to_run_ids(bounds),
    )
    cumulative_lengths = lengths_to_offsets(lengths)
    offsets = cumulative_lengths[:-1] - cumulative_lengths[bounds[rows]]

    tokens = np.full((len(bins), capacity), pad_id, "<u4")
    for row, offset, doc_index, start, length in np.column_stack(
        [rows, offsets, doc_indices, starts, lengths]
    ).tolist():
        tokens[row, offset : offset + length] = documents[doc_index][
            start : start + length
        ]
    fields = [
        pa.array(doc_ids, pa.int64()).take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        offsets,
    ]
    columns = {
        "sequence_id": first_id + np.arange(len(bins)),
        "n_tokens": np.diff(cumulative_lengths[bounds]),
        "token_ids": [row.tobytes() for row in tokens],
        "pieces": pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
        ),
    }
    return pa.record_batch(columns)
