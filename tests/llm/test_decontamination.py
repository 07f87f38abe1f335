"""Test phrase search and decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from epilake.llm import phrase_index, queries
from epilake.llm.decontamination import (
    benchmark_matches,
    contamination_report,
    drop_contaminated,
    index_documents,
)
from tests.llm.corpus import (
    documents,
    read_source_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_report(
    rows: list[tuple], items: list[tuple], window_words: int = 10
) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words(text)) - window_words + 1, bool(words(text)))):
            items_by_ngram[words(text)[start : start + window_words]].add(item_id)
    report = []
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[tokens[start : start + length]]
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return report


def benchmark(spark, items):
    return with_clashing_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def test_matches_brute_force_on_source_documents(spark, data_dir):
    rows = read_source_rows(data_dir, "documents", "doc_id", "text")
    items = read_source_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *id_and_counts,
            len(matched_ids),
            hashlib.sha256(
                ",".join(sorted(map(str, matched_ids))).encode()
            ).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, matched_ids, is_contaminated in compute_expected_report(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items"), expected
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_handles_edge_cases_and_repetitive_texts(spark, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(phrase_index, "MAX_BROADCAST_KEYS", -1)
        monkeypatch.setattr(phrase_index, "prefilter", lambda tables, wanted: tables)
    rng = random.Random(0)

    def generate_repetitive_text(word_limit: int) -> str:
        return "".join(
            rng.choice("abAcéÉ") + rng.choice([" ", "_", ".\n"])
            for _ in range(rng.randrange(1, word_limit))
        )

    items = [(item_id, generate_repetitive_text(9)) for item_id in range(25)] + [
        (30, None),
        (31, "?!"),
        (32, "Naïve"),
        (33, "no such"),
    ]
    items += [
        (34, generate_text("item", 12)),
        (34, generate_text("item", 12)),
        (None, "without id"),
    ]
    rows = [(doc_id, generate_repetitive_text(60)) for doc_id in range(80)] + [
        (90, None),
        (91, ""),
        (92, "NAïVE"),
        (92, "NAïVE"),
    ]
    rows += [
        (93, "NAÏVE"),
        (94, f"{generate_text('long', 100_000)} {generate_text('item', 12)}"),
    ]
    rows += [(95, "without id"), (96, "a " * 3000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = contamination_report(
            documents(spark, [*rows, (None, "a")]),
            benchmark(spark, items),
            window_words=4,
        )
        assert_same_rows(
            report_df.drop("near_items"), compute_expected_report(rows, items, 4)
        )


def test_proximity_search_matches_within_slop(spark):
    texts = ["x rare b c d", "rare b x c d", "rare b x x c d", "rare c b d", "rare b c"]
    texts += ["b c d b c d", "rare b x x x c d"]
    postings = index_documents(documents(spark, enumerate(texts)))
    benchmark_df = benchmark(spark, [(7, "rare b c d")])
    matches_df = benchmark_matches(postings, benchmark_df, slop=2).select(
        "doc_id", "start", "end", "distance"
    )
    assert_same_rows(
        matches_df, [(0, 1, 5, 0), (1, 0, 5, 1), (2, 0, 6, 2), (3, 0, 4, 1)]
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, f"So: {generate_text(1, 10).upper()}"),
            (2, generate_text(1, 9)),
            (3, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(0, generate_text(1, 30))]))
    assert_same_rows(clean_df, docs_df.filter("doc_id > 1"))


def test_handles_empty_inputs(spark):
    assert contamination_report(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    report_df = contamination_report(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(report_df, [(1, 2, 0, [], [], False)])
