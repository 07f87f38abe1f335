"""Encode text with a Hugging Face ``tokenizers`` file, caching the token ids of each distinct word."""

import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epilake.llm.batches import lengths_to_offsets, string_bytes, text_slices

# Size limit of each Python worker's word cache (about 40 bytes per entry). The cache is cleared when it exceeds this.
MAX_CACHE_BYTES = 40 << 20

_MAX_PARTS = 1000
_WORDS_PER_CALL = 2000

# Words made only of these letters are a single pre-token, so they are passed directly to the tokenizer's model.
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x100)) if letter.isalpha()
)

# Per-word encoding is used only if it matches full-text encoding on this text. Otherwise, texts are encoded whole.
_PROBE_TEXT = (
    "It's  the end of the line,\n\n  isn't it? ¿Sí! 12 345 <b> New York, e.g.\nthe camelCase...\nOne,two "
    f"e\u0301 \u0301 \u00a0 ΟΔΟΣ 語 語. {_PLAIN_LETTERS} "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


class Encoder:
    """Encodes full texts and appends ``end_id`` to each. The tokenizer file is read on the driver and broadcast.

    If ``specials_as_text`` is set, special token strings inside a document are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.specials_as_text = specials_as_text
        tokenizer = self._load(tokenizer_json)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_word = (
            _encode_words(tokenizer, _pretokenize(probe)[0])
            .flatten()
            .equals(_encode_texts(tokenizer, probe).flatten())
        )
        # Workers reuse broadcast values across tasks, so this dict also holds the loaded tokenizer and word cache.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Encode each row's ``text`` and yield ``(doc_id, token_ids)`` in input order."""
        for batch in batches:
            for rows in text_slices(batch["text"]):
                token_ids, offsets = self.encode(batch["text"][rows])
                yield from zip(
                    batch["doc_id"][rows].to_pylist(),
                    np.split(token_ids, offsets[1:-1]),
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = self._load(worker_state["definition"])
        if self.by_word:
            words, text_offsets = _pretokenize(texts)
            words = words.dictionary_encode()
            id_lists = _encode_with_cache(worker_state, words.dictionary).take(
                words.indices
            )
        else:
            id_lists = _encode_texts(worker_state["tokenizer"], texts)
            text_offsets = np.arange(len(texts) + 1)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())[text_offsets]
        return np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _load(self, tokenizer_json: str) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token crosses, returning the words and each text's offset into them.

    Splits occur before a space that follows a visible character, between a letter and a comma or full stop, and
    between a single newline and a letter.
    """
    data, offsets = string_bytes(texts)
    ends_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] = ends_visible[:-1] & (data[1:] == ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.large_list(pa.uint32()))]
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = (
            texts[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], chunks[0].type)
        )
    return pa.concat_arrays(chunks)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words. Letter-only words use a translation table, as preprocessing costs far more than the model."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return "".join(pre_token for pre_token, _ in pre_tokens)

    char_map = {
        ord(char): preprocess(f"{char}a").removesuffix(preprocess("a"))
        for char in f" {_PLAIN_LETTERS}"
    }
    is_plain = pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$")
    tokenize = tokenizer.model.tokenize
    token_ids, offsets = array("I"), array("q", [0])
    for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
        token_ids.extend([token.id for token in tokenize(word.translate(char_map))])
        offsets.append(len(token_ids))
    plain_ids = pa.LargeListArray.from_arrays(np.array(offsets), np.array(token_ids))
    input_order = np.argsort(
        np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
    )
    return pa.concat_arrays(
        [plain_ids, _encode_texts(tokenizer, words.filter(pc.invert(is_plain)))]
    ).take(input_order)


def _encode_with_cache(worker_state: dict[str, Any], words: pa.Array) -> pa.Array:
    """Return the token ids of distinct words, encoding only the cache misses."""
    # Keep the cache in separate chunks, since concatenating them would double peak memory.
    cache = worker_state.setdefault("known", [])
    if (
        len(cache) > _MAX_PARTS
        or sum(chunk.nbytes for chunk in cache) > MAX_CACHE_BYTES
    ):
        cache.clear()
    positions = []
    token_ids = []
    is_miss = np.ones(len(words), bool)
    if cache:
        word_indices = (
            pc.index_in(pa.chunked_array([chunk["word"] for chunk in cache]), words)
            .fill_null(-1)
            .to_numpy()
        )
        for chunk, idx in zip(
            cache,
            np.split(
                word_indices, lengths_to_offsets([len(chunk) for chunk in cache])[1:]
            ),
        ):
            positions.append(idx[idx >= 0])
            token_ids.append(chunk["ids"].take(np.flatnonzero(idx >= 0)))
            is_miss[positions[-1]] = False
    positions.append(np.flatnonzero(is_miss))
    token_ids.append(_encode_words(worker_state["tokenizer"], words.filter(is_miss)))
    cache.append(pa.record_batch({"word": words.filter(is_miss), "ids": token_ids[-1]}))
    return pa.concat_arrays(token_ids).take(np.argsort(np.concatenate(positions)))
