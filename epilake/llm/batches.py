"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is processed in slices of this size to bound task memory regardless of Spark's batch size.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated element indices of the given runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive runs into slices of at most ``limit`` elements. A longer run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``limit`` bytes of text. A longer text gets its own slice."""
    for row_slice in bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), limit
    ):
        yield row_slice
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return Words(words.dictionary, words.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group in a partition sorted by numeric keys. Cheaper than ``applyInArrow`` for small groups."""
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = run_starts(*(batch[key].to_numpy() for key in keys)).tolist()
        for start, stop in pairwise(starts):
            yield batch.slice(start, stop - start)
        pending_group = batch.slice(starts[-1]) if starts else None
    if pending_group is not None:
        yield pending_group
