"""Size-limited samples of labelled documents for training classifiers."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import text_slices
from epilake.llm.expressions import sanitize_text
from epilake.storage.scratch import materialize

# Per-class limits on the number of documents and bytes of text in a sample.
MAX_SAMPLE_DOCUMENTS = 3000
MAX_SAMPLE_BYTES = 12 << 20


@dataclass(frozen=True)
class Sample:
    """Full texts with boolean labels, plus the distinct text counts for classes 0 and 1 before sampling."""

    texts: pa.Array
    labels: np.ndarray
    class_sizes: tuple[int, int]

    @property
    def has_both_classes(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_logit(self) -> float:
        """The smoothed log-odds of label 1 before sampling."""
        return math.log((self.class_sizes[1] + 0.5) / (self.class_sizes[0] + 0.5))

    @property
    def logit_shift(self) -> float:
        """The prior correction to add to fitted logits, since the sample over-represents the minority class."""
        return self.prior_logit - math.log(
            (self.labels.sum() + 0.5) / ((~self.labels).sum() + 0.5)
        )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> Sample:
    """Draw a deterministic stratified sample of at most ``max_documents`` distinct texts and ``max_bytes`` per class.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Values other than 0 and 1 are ignored,
    and a document with both is labelled 1. Texts are deduplicated so that one document cannot dominate the sample.
    """
    valid_labels = labels.filter(F.col(label_col).cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    metadata = texts.select(
        "doc_id", "draw", F.octet_length("text").alias("n_bytes")
    ).join(valid_labels, "doc_id")
    deduplicated = metadata.groupBy("label", "draw", "n_bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize(deduplicated, "labelled_texts")

    strata = []
    class_sizes = dict(deduplicated.groupBy("label").count().collect())
    for label in class_sizes:
        candidates = deduplicated.filter(
            (F.col("label") == label) & (F.col("n_bytes") <= max_bytes)
        )
        stratum = candidates.orderBy("draw").limit(max_documents).toArrow()
        strata.append(
            stratum.filter(np.cumsum(stratum["n_bytes"].to_numpy()) <= max_bytes)
        )
    if not strata:
        return Sample(pa.array([], pa.string()), np.zeros(0, bool), (0, 0))
    sampled = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(pa.concat_tables(strata))),
        ["doc_id", "draw"],
    )
    rows = (
        sampled.dropDuplicates(["draw", "label"])
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    sizes = (class_sizes.get(0, 0), class_sizes.get(1, 0))
    return Sample(rows["text"].combine_chunks(), rows["label"].to_numpy() == 1, sizes)


def score_in_slices(
    score_fn: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply ``score_fn`` to size-limited batches of full texts and concatenate the per-text results."""
    return np.concatenate(
        [score_fn(texts[rows]) for rows in text_slices(texts)] or [np.zeros(0)]
    )


def text_score(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column expression that scores each row's full ``text`` with ``score_fn``."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(score_in_slices(score_fn, texts), pa.float64())

    return score_texts(sanitize_text())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
