"""Secret detection in text, using known regex patterns and a classifier for random-looking tokens.

Tokens are scored by the log-likelihood ratio of two first-order character Markov models, one for random strings and
one for ordinary identifiers. Counting and scanning use only built-in Spark functions, and the scan needs no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.expressions import let, cumulative_sums, sanitize_text

# Token characters, grouped by class. The models back off to class-level transitions for rare bigrams.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_SHARE = 0.5

RANDOM = "random"
MIN_TOKEN_LENGTH = 16


@dataclass(frozen=True)
class Pattern:
    """A detection rule. Reports each full ``regex`` match whose ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)

_TOKEN = Pattern(RANDOM, f"[A-Za-z0-9+/_=-]{{{MIN_TOKEN_LENGTH},}}")


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratio of each character bigram's transition probability in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token's randomness in nats, ignoring bigrams with a character outside the alphabet."""
        # Pass the table as a single string literal, which Spark constant-folds into an array once.
        lookup = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return F.aggregate(
            _bigram_ids(token),
            F.lit(0.0),
            lambda acc, bigram_id: acc + lookup[bigram_id],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``text`` and the boolean label ``is_random``, ignoring rows where either is null.

    Only bigram counts are collected to the driver. If either class has no samples, all log ratios are zero.
    """
    bigrams = samples.dropna(subset="is_random").select(
        "is_random", F.explode(_bigram_ids(F.col("text"))).alias("pair")
    )
    counts: dict[bool, Counter] = {False: Counter(), True: Counter()}
    for is_random, bigram_id, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(bigram_id, len(_ALPHABET))] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            math.log(p_random / p_identifier)
            for p_random, p_identifier in probabilities
        )
    )


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic labelled samples from up to ``max_documents`` documents of an unlabelled corpus.

    Negative samples join corpus words in the style of identifiers and URLs, so they reflect the corpus's languages.
    Each is paired with a positive sample: a hash of the same words in an encoding commonly used for keys.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi").select(
        F.lower(sanitize_text()).alias("text")
    )
    phrases = texts.select(
        F.explode(
            F.regexp_extract_all("text", F.lit("[a-z]+(?: [a-z]+){1,3}"), 0)
        ).alias("words")
    )
    words = F.col("words")
    words_hash = F.xxhash64("words")
    digest = F.sha1("words")
    number = F.pmod(words_hash, F.lit(10**12)).cast("string")
    encoded = F.base64(F.unhex(digest))

    def join_words(text: Column, separator: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(separator))

    negatives = [join_words(words, separator) for separator in ("", "_", "-", "/")]
    negatives += [
        join_words(F.initcap(words), ""),
        join_words(F.upper(words), "_"),
        join_words(F.upper(words), ""),
    ]
    negatives += [
        F.concat_ws("_", join_words(words, "_"), F.substring(number, 1, 4)),
        number,
    ]
    positives = [digest, F.upper(digest), encoded, F.translate(encoded, "+/=", "-_")]
    positives += [
        case_fn(F.translate(encoded, "+/=", "")) for case_fn in (F.upper, F.lower)
    ]

    def choose_sample(variants: list[Column], is_random: bool) -> Column:
        variant = F.array(*variants)[F.pmod(F.hash("words"), F.lit(len(variants)))]
        return F.struct(variant.alias("text"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(
            F.array(choose_sample(negatives, False), choose_sample(positives, True))
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: tuple[Pattern, ...] = KNOWN_PATTERNS,
    min_log_ratio: float = 8.0,
) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``kind`` and ``end`` of each finding in the full ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each kind reports its leftmost
    non-overlapping matches, but different kinds may overlap. Tokens with a log-likelihood ratio of at least
    ``min_log_ratio`` are reported as ``random``. Findings are sorted by start, then by pattern order with ``random``
    last.

    Null or empty text has no findings. Rows are scanned independently: duplicate rows are preserved, nulls in other
    columns have no effect and empty input gives empty output. An existing ``secrets`` column is overwritten.
    """
    findings = [
        _find_match_spans(sanitize_text(), pattern, rank)
        for rank, pattern in enumerate(patterns)
    ]
    tokens = _find_match_spans(sanitize_text(), _TOKEN, len(patterns))
    findings.append(
        F.filter(
            tokens,
            lambda token: model.log_likelihood_ratio(token["secret"]) >= min_log_ratio,
        )
    )
    sorted_findings = F.sort_array(F.concat(*findings))
    return docs.withColumn(
        "secrets",
        F.transform(sorted_findings, lambda span: span.dropFields("rank", "secret")),
    )


def _find_match_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Return a pattern's match spans, computing end offsets as the cumulative sum of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        secrets = (
            F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        candidates = F.zip_with(
            F.zip_with(matches, secrets, build_match), ends, build_span
        )
        spans = F.filter(
            candidates, lambda span: F.length(span["secret"]) >= pattern.min_length
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_match(match: Column, secret: Column) -> Column:
        return F.struct(F.length(match).alias("length"), secret.alias("secret"))

    def build_span(match: Column, end: Column) -> Column:
        start = (end - match["length"]).alias("start")
        kind = F.lit(pattern.kind).alias("kind")
        return F.struct(
            start,
            F.lit(rank).alias("rank"),
            kind,
            end.alias("end"),
            match["secret"].alias("secret"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches)


def _bigram_ids(token: Column) -> Column:
    """Return the id of each character bigram in a token, skipping those with a character outside the alphabet."""

    def encode_bigrams(char_ids: Column) -> Column:
        return F.transform(
            char_ids,
            lambda char_id, index: F.get(char_ids, index - 1) * len(_ALPHABET)
            + char_id,
        )

    def encode_char(char: Column) -> Column:
        position = F.position(char, F.lit(_ALPHABET))
        return F.when(position > 0, position - 1)

    return F.filter(
        let(F.transform(F.split(token, ""), encode_char), encode_bigrams),
        lambda x: x.isNotNull(),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by interpolating character-level and class-level bigram estimates."""
    classes = [class_id for class_id, chars in enumerate(_CHAR_CLASSES) for _ in chars]
    char_totals = Counter()
    class_bigrams = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        char_totals[src] += count
        class_bigrams[classes[src], classes[dst]] += count
        class_totals[classes[src]] += count
    probabilities = []
    for src, dst in product(range(len(_ALPHABET)), repeat=2):
        p_class = (class_bigrams[classes[src], classes[dst]] + 1) / (
            class_totals[classes[src]] + len(_CHAR_CLASSES)
        )
        # Give every class transition a minimum probability so that one bigram cannot dominate a token's score.
        p_backoff = (0.96 * p_class + 0.04 / len(_CHAR_CLASSES)) / len(
            _CHAR_CLASSES[classes[dst]]
        )
        p_char = (counts[src, dst] + p_backoff) / (char_totals[src] + 1)
        probabilities.append(_CLASS_SHARE * p_backoff + (1 - _CLASS_SHARE) * p_char)
    return probabilities
