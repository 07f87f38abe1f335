"""Test encoding, token files and sequence packing against a reference that tokenizes each text individually."""

import io
import json
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from epilake.llm import packing, queries
from epilake.llm.__main__ import main
from epilake.llm.packing import (
    partition_by_largest_differencing,
    balance_bins,
    pack_sequences,
)
from epilake.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from epilake.llm.token_store import read_tokens, write_tokens
from epilake.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import documents, read_source_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan, to_tuples

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_ROWS = [
    (9, None),
    (-4, ""),
    (7, "b"),
    (7, "a"),
    (3, "Twice."),
    (3, "Twice."),
    (5, generate_text(5, 60_000)),
    (2, " 語😀 "),
]


def encoded(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def stored(rows: list[tuple]) -> list[tuple]:
    rows = sorted((doc_id, text or "") for doc_id, text in rows)
    encodings = encoded(BYTES, [text for _, text in rows], 0)
    starts = accumulate(map(len, encodings), initial=0)
    return [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, _), ids, start in zip(rows, encodings, starts)
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    parts = [
        *"   \n\t\r'sdaZ1.,é語😀ΣİßÿÞµª×\u00a0\u0085\u2003\u3000\u0301\x1f",
        "<|endoftext|>",
        "'ll",
    ]
    encoder = Encoder(spark, tokenizer_file(name), end_id=1)
    assert encoder.by_word
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == encoded(name, texts, 1)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    definition = json.loads(Path(tokenizer_file(BYTES)).read_text())
    (tmp_path / "own.json").write_text(
        json.dumps(definition | {"normalizer": {"type": "Prepend", "prepend": "#"}})
    )
    encoder = Encoder(spark, str(tmp_path / "own.json"), end_id=0)
    assert (
        encoder.encode(pa.array(["a b"]))[0].tolist() == encoded(BYTES, ["#a b"], 0)[0]
    )


def test_source_documents_round_trip_through_token_files(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("epilake.llm.__main__.build_session", lambda: spark)
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in stored(read_source_rows(small_dir, "documents", "doc_id", "text"))
    ]
    main(["token_files", small_dir, f"{tmp_path}/digests", f"{tmp_path}/tokens"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/digests"), expected)
    assert any((tmp_path / "tokens").glob("*.zst"))


def test_edge_case_rows_round_trip_and_support_lookup_by_doc_id(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(i, 80)) for i in range(200)]
    location = tmp_path / "a store"
    encoder = Encoder(spark, tokenizer_file(BYTES), end_id=0)
    write_tokens(
        documents(spark, [*rows, (None, "lost")]),
        encoder,
        str(location),
        frame_bytes=900,
        file_tokens=3000,
    )
    token_files = sorted(location.glob("*.zst"))
    decompressed = b"".join(zstandard.open(path).read() for path in token_files)
    assert len(token_files) > 8 and as_bytes(
        np.frombuffer(decompressed, "<u2")
    ) == b"".join(row[3] for row in stored(rows))

    # Simulate a partial file left behind by a failed task.
    (location / "tokens-000000-0000-lost.zst").write_bytes(
        token_files[0].read_bytes()[:20]
    )
    assert_same_rows(read_tokens(spark, str(location)), stored(rows))
    lookup_df = documents(spark, [(doc_id, None) for doc_id in (7, 7, 250, 1000, None)])
    assert_same_rows(
        read_tokens(spark, str(location), lookup_df),
        [row for row in stored(rows) if row[0] in (7, 250)],
    )


def test_empty_tables(spark, tmp_path):
    encoder = Encoder(spark, tokenizer_file(BYTES), end_id=0)
    write_tokens(documents(spark, []), encoder, str(tmp_path / "store"))
    assert read_tokens(spark, str(tmp_path / "store")).isEmpty()
    assert pack_sequences(documents(spark, []), encoder).isEmpty()


def test_detects_corruption_only_in_frames_that_are_read():
    stream = io.BytesIO()
    ids = np.random.default_rng(0).integers(1 << 32, size=(10, 100))
    writer = TokenFileWriter(stream, id_bytes=4, frame_bytes=800)
    for doc_id, doc_tokens in enumerate(ids):
        writer.add(doc_id, doc_tokens)
    writer.finish()
    # Flip one bit to corrupt the first frame.
    corrupted = bytearray(stream.getvalue())
    corrupted[100] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted), "broken.zst")
    assert [
        (doc_id, start, *doc_tokens)
        for doc_id, start, doc_tokens in reader.documents([5])
    ] == [(5, 500, *ids[5])]
    with pytest.raises(
        CorruptTokenFile, match="broken.zst fails the checksum of frame 0"
    ):
        list(reader.documents([1]))
    for truncated in (b"", stream.getvalue()[:-3], stream.getvalue()[500:]):
        with pytest.raises(CorruptTokenFile):
            TokenFileReader(io.BytesIO(truncated), "cut.zst")


def test_packing_preserves_all_tokens_with_low_padding(spark, data_dir):
    doc_ids, texts = zip(*read_source_rows(data_dir, "documents", "doc_id", "text"))
    ids = dict(zip(doc_ids, encoded(WORDS, texts, 1)))
    segments = to_tuples(queries.packed_sequences(spark, data_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, digest, n_doc_tokens, *_ in sorted(segments):
        assert (start, n_doc_tokens) == (doc_lengths[doc_id], len(ids[doc_id]))
        assert digest == zlib.crc32(as_bytes(ids[doc_id][start : start + length]))
        doc_lengths[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*segment[5:], segment[2]) for segment in segments
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in ids.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.96 * 2048 * len(sequence_lengths)


def test_packs_edge_case_rows_in_multiple_pools_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_WINDOWS", 4)
    rows = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (10, "a " * 63),
        *((100 + i, generate_text(i, 9)) for i in range(90)),
    ]
    sequences_df = pack_sequences(
        documents(spark, rows),
        Encoder(spark, tokenizer_file(WORDS), 1),
        capacity=64,
        pad_id=7,
    )
    assert "Exchange" not in get_physical_plan(sequences_df)
    actual, packed_rows = [], to_tuples(sequences_df)
    for _, n_tokens, token_ids, segments in packed_rows:
        ids = np.frombuffer(token_ids, "<u4").tolist()
        assert ids[n_tokens:] == [7] * (64 - n_tokens) and n_tokens == sum(
            segment["length"] for segment in segments
        )
        actual += [
            (
                segment["doc_id"],
                segment["start"],
                ids[segment["offset"] :][: segment["length"]],
            )
            for segment in segments
        ]
    encoded_rows = zip(rows, encoded(WORDS, [text for _, text in rows], 1))
    assert_same_rows(
        actual,
        [
            (row[0], start, ids[start : start + 64])
            for row, ids in encoded_rows
            for start in range(0, len(ids), 64)
        ],
    )
    assert len({sequence[0] for sequence in packed_rows}) == len(packed_rows)


def test_largest_differencing_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(200):
        lengths, n_bins = rng.sample(
            range(1, 10**9), rng.randrange(1, 40)
        ), rng.randrange(2, 8)
        partitions = [[0] * (n_bins - 1) + [length] for length in lengths]
        while len(partitions) > 1:
            partitions.sort(key=lambda loads: loads[-1] - loads[0])
            partitions.append(
                sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
            )
        bins = partition_by_largest_differencing(lengths, n_bins)
        assert [load for load, _ in bins] == [load for load in partitions[0] if load]
        assert all(
            load == sum(lengths[index] for index in indices) for load, indices in bins
        )


def test_bin_count_increases_until_all_items_fit():
    assert len(balance_bins([4] * 10, 10)) == 5
    assert sorted(map(sorted, balance_bins([8, 7, 3, 2], 10))) == [[0, 3], [1, 2]]
    with pytest.raises(ValueError):
        balance_bins([11], 10)
