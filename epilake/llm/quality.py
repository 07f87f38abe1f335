"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Labels exist only at the document level, but a single bad passage can make a document low quality. The model therefore
encodes every passage, weights the passages with gated attention, and scores the weighted mean of their encodings.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epilake.llm.batches import (
    Words,
    hash_strings,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_indices,
    split_words,
    text_slices,
)
from epilake.llm.training import Sample, sigmoid, text_score

PASSAGE_WORDS = 64

# Number of bins in each per-passage word histogram: length, shape, hash bucket and repetition gap.
_LENGTHS = 14
_SHAPES = 20
_BUCKETS = 32
_GAPS = 20
_N_FEATURES = _LENGTHS + _SHAPES + _BUCKETS + _GAPS + 2

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_DOCUMENTS = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A classifier made of a passage encoder, gated attention pooling and a logistic output layer."""

    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return sigmoid(
            forward(self.weights, *passage_features(texts))["logits"].astype(float)
        )

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in a text."""
        return forward(self.weights, *passage_features(pa.array([text])))["attention"]


def train_quality(sample: Sample, steps: int = 800, seed: int = 0) -> QualityModel:
    """Fit the model to a sample with Adam. If a class is missing, the model predicts the smoothed prior of label 1."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not sample.has_both_classes:
        return QualityModel(
            weights
            | {
                "output": weights["output"] * 0,
                "bias": np.float32([sample.prior_logit]),
            }
        )

    chunks = [
        passage_features(sample.texts[rows]) for rows in text_slices(sample.texts)
    ]
    features = np.concatenate([features for features, _ in chunks])
    sizes = np.concatenate([np.diff(bag_offsets) for _, bag_offsets in chunks])
    starts = lengths_to_offsets(sizes)
    feature_means = features.mean(axis=0)
    features -= feature_means
    avg, avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(sizes), size=_BATCH_DOCUMENTS)
        passages = features[run_indices(starts[batch], sizes[batch])]
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name, grad in compute_gradients(
            weights, passages, lengths_to_offsets(sizes[batch]), sample.labels[batch]
        ).items():
            grad = grad + _WEIGHT_DECAY * weights[name]
            avg[name] += 0.1 * (grad - avg[name])
            avg_sq[name] += 0.01 * (grad**2 - avg_sq[name])
            weights[name] -= (
                lr
                * avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
    weights["encoder_bias"] -= feature_means @ weights["encoder"]
    weights["bias"] += sample.logit_shift
    return QualityModel(weights)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1, computed over all passages of each document's ``text`` without truncation.

    A text that is null or has no words is treated as one empty passage. Rows are scored independently: identical texts
    get the same score, duplicate rows are preserved, nulls in other columns have no effect and empty input gives empty
    output. An existing column named ``column`` is overwritten.
    """
    return docs.withColumn(column, text_score(model.scores))


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly sized passages. Return one feature row per passage and the row offsets of each text."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_ids = offsets_to_run_ids(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bag_offsets = lengths_to_offsets(n_passages)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        bag_offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=bag_offsets[-1])

    def build_histogram(bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=bag_offsets[-1] * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None])

    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LENGTHS) - 1
    buckets = (hash_strings(words.vocabulary) % _BUCKETS).astype(np.int8)
    columns = [
        build_histogram(lengths[words.codes], _LENGTHS),
        build_histogram(_classify_word_shapes(words.vocabulary)[words.codes], _SHAPES),
        build_histogram(buckets[words.codes], _BUCKETS),
        build_histogram(_classify_repetitions(words, positions), _GAPS),
        np.log1p(sizes) / 4,
        np.repeat(np.log(n_passages), n_passages) / 8,
    ]
    return np.column_stack(columns).astype(np.float32), bag_offsets


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the weights with small random values and the output bias with zero."""
    shapes = {
        "encoder": (_N_FEATURES, _ENCODING_SIZE),
        "encoder_bias": (_ENCODING_SIZE,),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
        "output": (_ENCODING_SIZE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {"bias": np.zeros(1, np.float32)}


def forward(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass, returning the ``logits`` for each bag of passages and the intermediate activations."""
    starts = bag_offsets[:-1]
    bag_ids = offsets_to_run_ids(bag_offsets)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    logits = pooled @ weights["output"] + weights["bias"]
    return dict(
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        logits=logits,
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags with respect to each weight."""
    activations = forward(weights, features, bag_offsets)
    bag_ids = offsets_to_run_ids(bag_offsets)
    encoded, content, gate, attention = (
        activations[name] for name in ("encoded", "content", "gate", "attention")
    )
    d_logits = (sigmoid(activations["logits"]) - labels) / len(labels)
    d_passage = d_logits[bag_ids] * attention
    d_attn_logits = d_passage * (
        (encoded - activations["pooled"][bag_ids]) @ weights["output"]
    )
    d_product = np.outer(d_attn_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded_attn = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_preactivation = (np.outer(d_passage, weights["output"]) + d_encoded_attn) * (
        1 - encoded**2
    )
    return {
        "encoder": features.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_logits @ (content * gate),
        "output": d_logits @ activations["pooled"],
        "bias": d_logits.sum(keepdims=True),
    }


def _classify_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Classify each word by its case (lower, title, upper, other) and the type of its last character."""
    last = pc.utf8_slice_codeunits(vocabulary, -1)
    cases = [
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_upper(vocabulary),
    ]
    endings = [
        pc.utf8_is_alpha(last),
        pc.utf8_is_digit(last),
        pc.equal(last, "."),
        pc.equal(last, ","),
    ]

    def find_first_true(masks: list[pa.Array]) -> np.ndarray:
        return np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in masks],
            range(len(masks)),
            len(masks),
        )

    return (
        find_first_true(cases) * (len(endings) + 1) + find_first_true(endings)
    ).astype(np.int8)


def _classify_repetitions(words: Words, positions: np.ndarray) -> np.ndarray:
    """Classify each word by the gap since it last occurred in its text and whether the previous word has that gap."""
    keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(positions)))
    gaps = np.zeros(len(positions), np.int64)
    gaps[keys[1:] & 0xFFFFFFFF] = np.diff(keys)
    gaps[gaps > positions] = 0
    continues_repeat = (gaps > 0) & (gaps == np.roll(gaps, 1))
    return 2 * np.minimum(np.frexp(gaps)[1], _GAPS // 2 - 1) + continues_repeat
