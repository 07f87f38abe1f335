"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epilake.llm import groups, near_dedup, queries
from epilake.llm.near_dedup import (
    OddMinHash,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    read_source_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, to_tuples


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def cluster_brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= 80 * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_matches_brute_force_on_source_documents(spark, small_dir):
    expected = cluster_brute_force(
        read_source_rows(small_dir, "documents", "doc_id", "text"), 2
    )
    assert not all(is_representative for *_, is_representative in expected)
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    long_text = generate_text("long", 120_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\v",
        "É",
        "é",
        "a b",
        "A\nB",
        "a b",
        "b a",
        "x x x",
        "x x",
    ]
    texts += [
        long_text,
        replace_words(long_text, 1, 3000),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        make_numbered_words(0, 81),
        make_numbered_words(0, 101),
        make_numbered_words(200, 280),
        make_numbered_words(200, 301),
    ]
    texts += [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(12)
    ]
    rows = [
        *zip(range(30, -30, -1), texts),
        (50, "twice over"),
        (50, "twice over"),
        (51, None),
        (51, None),
    ]
    id_edge_cases = [
        (None, "one"),
        (60, "its first text"),
        (60, "another"),
        (61, "another"),
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, rows + id_edge_cases), OddMinHash(shingle_words=2)
    )
    assert_same_rows(
        clusters_df,
        cluster_brute_force(rows, 2)
        + [(60, 2, 60, True), (60, 1, 60, True), (61, 1, 60, False)],
    )


def test_finds_all_matches_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 24)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    texts = [
        replace_words(generate_text("base", 150), i, 1 + i % 5) for i in range(200)
    ]
    texts += [replace_words(text, "again", 1) for text in texts[::4]] + [
        generate_text("same", 30)
    ] * 100
    random.Random(0).shuffle(texts)
    expected = cluster_brute_force(list(enumerate(texts)), 5)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 180
    assert_same_rows(
        find_near_duplicate_clusters(documents(spark, enumerate(texts))), expected
    )


def test_large_fully_connected_group_needs_few_comparisons_and_edges(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(tile):
        return lambda node, candidates: comparisons.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    members_df = spark.range(20_000).selectExpr(
        "7L AS group", "id AS node", "0.002D AS weight"
    )
    edges = (
        groups.find_spanning_edges(
            members_df, members_df.select("node"), make_match_all_predicate
        )
        .distinct()
        .toArrow()
    )
    assert len(edges) == 19_999 and len(edges["root"].unique()) == 1
    assert comparisons.value < 25_000


def test_adds_group_aggregate_to_every_row_of_hot_key(spark):
    skewed_df = table(
        spark, [(i % 3 and i, i) for i in range(3000)], key=pa.int64(), id=pa.int64()
    )
    result_df = groups.with_group_aggregates(
        skewed_df, ["key"], ["id"], {"size": F.count("*")}, "size > 1"
    )
    assert sorted(to_tuples(result_df)) == [(0, i, 1000) for i in range(0, 3000, 3)]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, replace_words(text, 1, 1)),
            (3, replace_words(text, 1, 1)),
            (8, None),
            (9, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, replace_words(text, 1, 1)), (8, None), (9, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("n_shared", "tolerance"), [(400, 0.03), (450, 0.02), (490, 0.01)]
)
def test_odd_sketch_error_decreases_with_similarity(n_shared, tolerance):
    minhash = OddMinHash(shingle_words=1)
    texts = [
        make_numbered_words(start, start + size)
        for start in range(0, 150_000, 500)
        for size in (500, n_shared)
    ]
    samples = minhash.samples(*minhash.shingle_sets(pa.array(texts)))
    sketches = minhash.odd_sketches(samples)
    bands = minhash.band_keys(samples)
    estimates = minhash.estimate(sketches[::2], sketches[1::2])
    assert (
        abs(estimates.mean() - n_shared / 500) < 0.005 and estimates.std() < tolerance
    )
    assert (estimates >= minhash.least_estimate).all() and (
        bands[::2] == bands[1::2]
    ).any(axis=1).all()
    assert (minhash.estimate(sketches[0], sketches[2:]) < minhash.least_estimate).all()


def test_duplicate_ids_do_not_cause_fan_out(spark):
    text = generate_text("repeated", 200)
    duplicate_rows = [(2, text)] * 3000 + [(1, replace_words(text, 0, 1))]
    distinct_rows = [(7, generate_text(i, 100)) for i in range(300)]
    near_duplicate_rows = [
        (8, f"{original_text} more") for _, original_text in distinct_rows
    ]
    docs_df = documents(
        spark,
        duplicate_rows
        + distinct_rows
        + near_duplicate_rows
        + [(8, generate_text("alone", 50))],
    )
    cluster_counts_df = (
        find_near_duplicate_clusters(docs_df).groupBy("doc_id", "component_id").count()
    )
    assert_same_rows(
        cluster_counts_df,
        [(1, 1, 1), (2, 1, 3000), (7, 7, 300), (8, 7, 300), (8, 8, 1)],
    )


def test_drops_only_duplicates_when_texts_share_an_id(spark):
    unique_rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(2, 100)),
        (2, generate_text(3, 100)),
    ]
    docs_df = documents(
        spark,
        [
            *unique_rows,
            unique_rows[1],
            (2, f"{generate_text(1, 100)} more"),
            (3, generate_text(3, 100)),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df).select("doc_id", "text"), unique_rows
    )
