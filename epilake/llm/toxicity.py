"""Toxicity scoring with a subsequence-kernel SVM trained on labelled sentences.

An insult is only a small part of its sentence, so a sentence's margin is the maximum over its spans. A span is a word
stripped of punctuation, or a word spelt out letter by letter. Multiple-instance learning selects the most toxic span
(the witness) jointly with the SVM (Andrews, Tsochantaridis and Hofmann, NIPS 2002). Because the kernel matches
subsequences, gaps and inserted characters only slightly reduce a span's margin.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epilake.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_starts,
    split_words,
)
from epilake.llm.string_kernel import KernelSvm, SubsequenceKernel, fit_svm
from epilake.llm.training import Sample, score_in_slices, sigmoid, text_score

# Maximum span length in characters. Longer words are split into overlapping spans.
SPAN_CHARACTERS = 32

_SENTENCE_END = r"\pL\pL[.!?]+\s|\n"
_CUES_PER_DOCUMENT = 3
_STEM_CHARACTERS = 5
_STEM_ODDS = 10
_MAX_WITNESSES = 4000
_MAX_HARD_NEGATIVES = 2000
_TRAINING_PASSES = 3
_COST = 4.0
_UNTRAINED_LOGIT = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM (``None`` if untrained) and logistic ``calibration`` weights for the ``evidence`` features."""

    svm: KernelSvm | None
    calibration: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's top two span margins, clipped to [-1, 1], plus an intercept term."""
        top_margins = np.full((len(texts), 2), -1.0)
        if self.svm is not None:
            spans = split_spans(texts)
            margins = self.svm.margins(_to_numpy_strings(spans.vocabulary))[spans.codes]
            candidates = np.flatnonzero(margins > -1)
            row_ids = np.searchsorted(spans.offsets, candidates, "right") - 1
            top_indices, ranks = _top_k_per_group(row_ids, margins[candidates], 2)
            top_margins[row_ids[top_indices], ranks] = np.minimum(
                margins[candidates[top_indices]], 1
            )
        return np.column_stack([top_margins, np.ones(len(texts))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.evidence(texts) @ self.calibration)


def train_toxicity(
    sample: Sample,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Fit the model to a sample of labelled sentences or documents.

    If no span discriminates between the classes, the model predicts the smoothed class prior, or 0.05 without labels.
    """
    sentences, labels = (
        label_sentences(sample)
        if sample.has_both_classes
        else (None, np.zeros(0, bool))
    )
    if not labels.any():
        logit = sample.prior_logit if any(sample.class_sizes) else _UNTRAINED_LOGIT
        return ToxicityModel(None, np.array([0, 0, logit]))
    svm = fit_sentence_svm(sentences, labels, kernel, n_landmarks)
    features = score_in_slices(ToxicityModel(svm, np.zeros(3)).evidence, sample.texts)
    return ToxicityModel(
        svm, _fit_logistic(features, sample.labels) + [0, 0, sample.logit_shift]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with a toxicity score in [0, 1], using every span of ``text`` without truncation.

    Null text and text without words get the baseline score. Rows are scored independently: identical texts get the
    same score, duplicates are preserved, nulls in other columns have no effect and empty input gives empty output.
    """
    return docs.withColumn(column, text_score(model.scores))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, without adding a score column."""
    return docs.filter(text_score(model.scores) < threshold)


def split_spans(texts: pa.Array) -> Words:
    """Split each text into lowercase alphanumeric spans."""
    words = split_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    ).dictionary_encode()
    vocabulary, codes = cleaned.dictionary, cleaned.indices.to_numpy()[words.codes]
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    codes, row_ids, lengths = (
        values[lengths > 0]
        for values in (codes, offsets_to_run_ids(words.offsets), lengths)
    )

    single_chars = np.flatnonzero(lengths == 1)
    bounds = np.append(
        run_starts(single_chars - np.arange(len(single_chars)), row_ids[single_chars]),
        len(single_chars),
    )
    char_runs = [
        single_chars[bounds[run] : bounds[run + 1]]
        for run in np.flatnonzero(np.diff(bounds) >= 3)
    ]
    positions, extra_spans = [], []
    for run in [*char_runs, *np.flatnonzero(lengths > SPAN_CHARACTERS)[:, None]]:
        word = "".join(vocabulary.take(codes[run]).to_pylist())
        for start in range(
            0, max(1, len(word) - SPAN_CHARACTERS // 2), SPAN_CHARACTERS // 2
        ):
            positions.append(run[0])
            extra_spans.append(word[start : start + SPAN_CHARACTERS])
    keep_mask = np.insert(lengths <= SPAN_CHARACTERS, positions, True)
    codes = np.insert(codes, positions, len(vocabulary) + np.arange(len(extra_spans)))[
        keep_mask
    ]
    row_ids = np.insert(row_ids, positions, row_ids[positions])[keep_mask]
    truncated = pc.utf8_slice_codeunits(vocabulary, 0, SPAN_CHARACTERS)
    spans = pa.concat_arrays(
        [truncated, pa.array(extra_spans, truncated.type)]
    ).dictionary_encode()
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return Words(spans.dictionary, spans.indices.to_numpy()[codes], offsets)


def label_sentences(sample: Sample) -> tuple[pa.Array, np.ndarray]:
    """Propagate document labels to sentences.

    All sentences in a clean document are labelled clean. Each toxic document contributes as cues its top few spans
    significantly associated with toxicity. Its sentences are labelled toxic if they contain a cue, and are otherwise
    dropped as unlabelled.
    """
    splits = pc.split_pattern(
        pc.replace_substring_regex(sample.texts, _SENTENCE_END, "\\0\n"), "\n"
    )
    sentences = splits.flatten()
    doc_offsets = lengths_to_offsets(splits.value_lengths().to_numpy())
    spans = split_spans(sentences)
    row_ids, codes, scores = _score_span_associations(
        spans._replace(offsets=spans.offsets[doc_offsets]), sample.labels
    )
    threshold = np.log(1 + (np.bincount(codes) > 1).sum())
    significant = sample.labels[row_ids] & (scores[codes] > threshold)
    cues = codes[significant][
        _top_k_per_group(
            row_ids[significant], scores[codes[significant]], _CUES_PER_DOCUMENT
        )[0]
    ]
    has_cue = np.diff(lengths_to_offsets(np.isin(spans.codes, cues))[spans.offsets]) > 0
    is_toxic = sample.labels[offsets_to_run_ids(doc_offsets)]
    is_labelled = (has_cue | ~is_toxic) & (np.diff(spans.offsets) > 0)
    return sentences.filter(is_labelled), is_toxic[is_labelled]


def fit_sentence_svm(
    sentences: pa.Array, labels: np.ndarray, kernel: SubsequenceKernel, n_landmarks: int
) -> KernelSvm:
    """Fit a multiple-instance SVM so that toxic sentences have a high-margin span and clean sentences have none.

    Each pass selects one witness span per toxic sentence and adds the previous model's highest-scoring clean spans as
    hard negatives. The landmarks are the most frequent witnesses and the hardest negatives.
    """
    spans = split_spans(sentences)
    strings = _to_numpy_strings(spans.vocabulary)
    row_ids, codes, association_scores = _score_span_associations(spans, labels)
    clean_counts = np.bincount(codes[~labels[row_ids]], minlength=len(strings))
    clean, row_ids, codes = (
        np.flatnonzero(clean_counts),
        row_ids[labels[row_ids]],
        codes[labels[row_ids]],
    )
    scores = association_scores
    hardness = np.zeros(len(strings))
    negatives = clean[
        np.argsort(-clean_counts[clean], kind="stable")[:_MAX_HARD_NEGATIVES]
    ]
    for _ in range(_TRAINING_PASSES):
        witnesses, witness_counts = np.unique(
            codes[_top_k_per_group(row_ids, scores[codes], 1)[0]], return_counts=True
        )
        most_frequent = np.argsort(-witness_counts, kind="stable")[:_MAX_WITNESSES]
        witnesses = witnesses[most_frequent]
        witness_counts = witness_counts[most_frequent]
        landmarks = np.concatenate([witnesses[: n_landmarks // 2], negatives])[
            :n_landmarks
        ]
        examples = np.concatenate([witnesses, negatives])
        costs = _COST * np.log1p(
            np.concatenate([witness_counts, clean_counts[negatives]])
        )
        svm = fit_svm(
            kernel,
            strings[examples],
            np.arange(len(examples)) < len(witnesses),
            costs,
            strings[landmarks],
        )
        scores = svm.margins(strings)
        hardness += np.maximum(scores + 1, 0)
        negatives = np.union1d(
            negatives,
            clean[np.argsort(-scores[clean], kind="stable")[:_MAX_HARD_NEGATIVES]],
        )
        negatives = negatives[np.argsort(-hardness[negatives], kind="stable")]
    return svm


def _to_numpy_strings(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _top_k_per_group(
    group_ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the top ``k`` values in each group."""
    order = np.lexsort([-values, group_ids])
    ranks = np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
    return order[ranks < k], ranks[ranks < k]


def _score_span_associations(
    spans: Words, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, span) pairs and each span's association score with label 1.

    To compensate for rare word forms, a positive score is boosted by its stem's score if the stem is mostly toxic.
    """
    pairs = np.sort(offsets_to_run_ids(spans.offsets) << 32 | spans.codes)
    pairs = pairs[run_starts(pairs)]
    row_ids = (pairs >> 32).astype(np.int32)
    codes = pairs.astype(np.int32)
    counts = np.array(
        [
            np.bincount(codes[labels[row_ids] == y], minlength=len(spans.vocabulary))
            for y in (0, 1)
        ]
    )
    stems = (
        pc.utf8_slice_codeunits(spans.vocabulary, 0, _STEM_CHARACTERS)
        .dictionary_encode()
        .indices.to_numpy()
    )
    span_scores, _ = _compute_association_stats(counts)
    stem_scores, stem_odds = _compute_association_stats(
        np.array([np.bincount(stems, row) for row in counts])
    )
    return (
        row_ids,
        codes,
        span_scores
        + (span_scores > 0) * (stem_scores * (stem_odds > _STEM_ODDS))[stems],
    )


def _compute_association_stats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's signed log-likelihood ratio and odds ratio for label 1 from its per-class counts."""
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    llr = (
        counts
        * np.log(np.maximum(counts, 1) / (priors * np.maximum(counts.sum(axis=0), 1)))
    ).sum(axis=0)
    rates = counts / priors + 1
    return np.where(rates[1] > rates[0], llr, -llr), rates[1] / rates[0]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Newton's method. L2 regularisation keeps the weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (features * (probs * (1 - probs))[:, None]) + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, (probs - labels) @ features + weights)
    return weights
