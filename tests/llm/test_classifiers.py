"""Test the quality and toxicity models on held-out documents and against reference implementations."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epilake.llm import quality, queries
from epilake.llm.quality import score_quality, train_quality
from epilake.llm.string_kernel import SubsequenceKernel
from epilake.llm.toxicity import (
    drop_toxic,
    label_sentences,
    score_toxicity,
    train_toxicity,
)
from epilake.llm.training import Sample, draw_sample
from tests.llm.corpus import documents, read_source_rows, generate_text, table, words
from tests.support import get_physical_plan, to_tuples

# The toxic sentences in this module are synthetic test data.
INSULTS = ["idiot", "stupid", "dimwit", "scoundrel", "numbskull"]

QUERIES = {
    "quality": (queries.quality_scores, 5, 0),
    "toxic": (queries.toxicity_scores, 4, 2),
}


def make_sample(negatives: list[str], positives: list[str]) -> Sample:
    labels = np.arange(len(negatives) + len(positives)) >= len(negatives)
    return Sample(
        pa.array(negatives + positives, pa.string()),
        labels,
        (len(negatives), len(positives)),
    )


def inserted(passage: str, seed: object, n_words: int) -> str:
    tokens = words(seed, n_words)
    tokens.insert(random.Random(repr(seed)).randrange(n_words), passage)
    return " ".join(tokens)


def generate_low_quality_text(seed: object) -> str:
    return " ".join(f"{word.upper()}!!" for word in words(seed, 100))


@pytest.fixture(scope="module")
def toxicity_model():
    toxic_texts = [inserted(INSULTS[i % 5], i, 12) for i in range(150)]
    return train_toxicity(
        make_sample([generate_text(-i, 13) for i in range(1, 600)], toxic_texts),
        n_landmarks=128,
    )


@pytest.fixture(scope="module")
def quality_model():
    low_quality_texts = [
        inserted(generate_low_quality_text(i), i, 100 + 5 * i) for i in range(120)
    ]
    return train_quality(
        make_sample(
            low_quality_texts, [generate_text(-i, 200 + 5 * i) for i in range(1, 121)]
        ),
        steps=300,
    )


@pytest.mark.parametrize(
    ("label", "least_accuracy"), [("quality", 0.97), ("toxic", 0.92)]
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, label, least_accuracy
):
    query, n_folds, fold = QUERIES[label]
    true_labels = dict(read_source_rows(data_dir, "labels", "doc_id", label))
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }
    flipped_labels = [
        1 - value if doc_id in held_out_ids else value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    rows = sorted(to_tuples(query(spark, data_dir)))
    assert rows == sorted(to_tuples(query(spark, str(tmp_path))))
    assert [row[:1] for row in rows] == sorted(
        read_source_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in true_labels
    ]
    assert (
        len(is_correct) == len(held_out_ids) and np.mean(is_correct) >= least_accuracy
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(text: str) -> Counter:
        padded, weights = f"\0{text}\0", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= 3:
                weights[tuple(padded[index] for index in indices)] += 0.7**gaps
        return weights

    strings = ["cat", "cart", "a", "banana", "ananas", "ñandú語", "aaaaaaaaaaaa"]
    gram = np.array(
        [
            [
                sum(extract_features(b)[u] * x for u, x in extract_features(a).items())
                for b in strings
            ]
            for a in strings
        ]
    )
    expected = gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    assert np.allclose(
        SubsequenceKernel(3, 0.7, 3).matrix(strings, strings), expected, atol=1e-5
    )


@pytest.mark.parametrize(
    "insult",
    ["IDIOT!", "i.d.i.o.t", "s t u p i d", "stuupid", "idiiot", "dimxwit", "dim-wits"],
)
def test_detects_obfuscated_insults(toxicity_model, insult):
    obfuscated_score, clean_score = toxicity_model.scores(
        pa.array([inserted(insult, "new", 300), generate_text("new", 300)])
    )
    assert clean_score < 0.1 and obfuscated_score > 0.3


def test_labels_only_insulting_sentences_as_toxic():
    toxic_texts = [
        f"{generate_text(i, 9)}. {inserted('idiot', -i, 9)}!\n{generate_text(i, 5)}"
        for i in range(1, 40)
    ]
    sentences, labels = label_sentences(
        make_sample([generate_text((i,), 25) for i in range(100)], toxic_texts)
    )
    assert (
        labels.sum() == 39
        and [("idiot" in text) for text in sentences.to_pylist()] == labels.tolist()
    )


def test_scores_long_texts_without_truncation(toxicity_model, quality_model):
    long_text = generate_text("long", 100_000)
    clean_score, *toxic_scores = toxicity_model.scores(
        pa.array([long_text, f"{long_text} idiot"])
    )
    assert clean_score < 0.3 < min(toxic_scores)
    high_quality_text = generate_text("good", 1500)
    low_quality_text = (
        f"{generate_text('good', 1500)} {generate_low_quality_text('new')}"
    )
    assert quality_model.scores(
        pa.array([high_quality_text, low_quality_text])
    ).round().tolist() == [1, 0]
    assert quality_model.attention(low_quality_text)[-2:].sum() > 0.5


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in quality.init_weights(rng).items()
    }
    features, bags = quality.passage_features(
        pa.array(
            [generate_text(1, 200), "", inserted(generate_low_quality_text(2), 2, 100)]
        )
    )
    labels = np.array([1, 0, 0])

    def compute_loss(overrides: dict) -> float:
        return np.logaddexp(
            0,
            (1 - 2 * labels)
            * quality.forward(weights | overrides, features, bags)["logits"],
        ).mean()

    for name, gradient in quality.compute_gradients(
        weights, features, bags, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_edge_cases_and_empty_input_without_shuffle(spark, request, name):
    model = request.getfixturevalue(f"{name}_model")
    score_fn = score_quality if name == "quality" else score_toxicity
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (6, "é語" * 50_000),
        (7, "?!"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS score")
    scored_df = score_fn(docs_df, model)
    assert scored_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        scored_df
    )
    scores = [value for (value,) in to_tuples(scored_df.select("score"))]
    assert len(scores) == len(rows) and all(0 <= value <= 1 for value in scores)
    assert scores[:6] == pytest.approx([scores[0]] * 3 + [scores[3]] * 3, rel=1e-4)
    assert score_fn(documents(spark, []), model).isEmpty()


def test_drops_only_toxic_rows(spark, toxicity_model):
    docs_df = documents(
        spark, [(1, None), (2, inserted("dimwit", 2, 20)), (3, generate_text(3, 20))]
    )
    assert to_tuples(drop_toxic(docs_df, toxicity_model, 0.3)) == [
        row for row in to_tuples(docs_df) if row[0] != 2
    ]


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_single_class_or_empty_training_set_gives_constant_score(train):
    texts = pa.array(["", "some words"])
    assert train(make_sample(["a"] * 9, [])).scores(texts) == pytest.approx(
        [0.05, 0.05]
    )
    assert train(make_sample([], ["a"] * 9)).scores(texts) == pytest.approx(
        [0.95, 0.95]
    )
    assert len(set(train(make_sample([], [])).scores(texts))) == 1
    assert np.isfinite(train(make_sample([""], [" "])).scores(texts)).all()


def test_sample_is_size_limited_and_deduplicated(spark):
    rows = [(doc_id, f"{doc_id % 50:010}") for doc_id in range(200)]
    rows += [(200, None), (200, None), (201, "a"), (202, "b")]
    label_rows = [(doc_id, 0) for doc_id in range(201)] + [
        (200, 1),
        (201, None),
        (202, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, rows)
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    sample = draw_sample(docs_df, labels_df, "toxic", max_documents=20, max_bytes=155)
    assert sample.class_sizes == (50, 1) and (~sample.labels).sum() == 15
    assert sample.texts.filter(sample.labels).to_pylist() == [""]
    assert len(draw_sample(docs_df, labels_df.filter("false"), "toxic").texts) == 0
