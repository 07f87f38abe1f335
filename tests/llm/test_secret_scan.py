"""Test the secret scanner against Python's regular expressions. All keys and passwords here are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epilake.llm import queries
from epilake.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    train_randomness_model,
)
from tests.llm.corpus import documents, read_source_rows, table
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    get_physical_plan,
    to_tuples,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, regex, group, min_length in PATTERNS
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_randomness_model(
        generate_training_samples(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )


def test_secret_spans_match_regex_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_source_rows(data_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in find_expected_spans(text)
        )
        counts = [serialized_spans.count(kind) for kind, *_ in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    rows = to_tuples(queries.secret_spans(spark, data_dir))
    without_random = [
        (*row[:5], ",".join(span for span in row[5].split(",") if "random" not in span))
        for row in rows
    ]
    assert_same_rows(without_random, expected)
    assert 0 < sum(row[6] for row in rows) <= 1.5 * sum(row[1] for row in rows)


def test_scans_edge_case_texts_without_udfs_or_shuffle(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "Secret",
        "API_KEY",
        "toKen",
        "AKIA",
        "A1B2C3",
        "0123456789abcdef",
        *"==::  \"'\n😀éx.",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "secret=token: abcdefghij", "😀token = '" + "ab" * 16]
    texts += ["passwd:12345678 語 " * 20_000, "f" * 300_000]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "secrets", F.lit(1)
    )
    result_df = find_secrets(docs_df, model)
    assert result_df.columns == docs_df.columns and not re.search(
        "Python|Arrow(Eval|Window)|Exchange", get_physical_plan(result_df)
    )
    for text, secrets in zip(
        texts, result_df.toArrow()["secrets"].to_pylist(), strict=True
    ):
        assert [
            tuple(span.values()) for span in secrets if span["kind"] != "random"
        ] == find_expected_spans(text)
    assert find_secrets(documents(spark, []), model).isEmpty()


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, model):
    expected = {
        "password=1234567": [],
        "password=12345678": [(0, "assign", 17)],
        '😀 "API_KEY" : "' + "ab" * 16 + '"': [(3, "assign", 47), (15, "hex", 47)],
        "\0\ufeff\ufffd\u2028e\u0301\u0130\U0010ffff\r\n token:abcdefgh": [
            (11, "assign", 25)
        ],
    }
    result_df = find_secrets(documents(spark, list(enumerate(expected))), model)
    for text, secrets in to_tuples(result_df.select("text", "secrets")):
        assert [
            tuple(span.values()) for span in secrets if span["kind"] != "random"
        ] == expected[text]


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.hexdigits[:16],
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabets[i % 3], k=32)) for i in range(300)]
    names = [
        "getUserAccountBalance",
        "internationalization",
        "SHUFFLE_PARTITIONS_TOTAL",
        "the_other_rows_to_sort",
    ]
    names += [
        "2021-06-30-120000",
        "4111111111111111",
        "releases/latest/notes",
        "AbstractSingletonInitializer",
    ]
    ratios = evaluate_expression(
        spark, model.log_likelihood_ratio(F.col("x")), keys + names
    )
    assert sum(ratio >= 8 for ratio in ratios[:300]) >= 294 and max(ratios[300:]) < 8
    ((secrets,),) = to_tuples(
        find_secrets(documents(spark, [(1, f"é {names[0]}({keys[0]})")]), model).select(
            "secrets"
        )
    )
    assert secrets == [{"start": 24, "kind": "random", "end": 56}]


def test_log_ratios_are_zero_without_samples_of_both_classes(spark):
    samples_df = table(
        spark,
        [("abc", True), (None, False), ("abc", None)],
        text=pa.string(),
        is_random=pa.bool_(),
    )
    assert not any(train_randomness_model(samples_df).log_ratios)
    assert not any(
        train_randomness_model(
            generate_training_samples(documents(spark, [(1, None)]))
        ).log_ratios
    )
