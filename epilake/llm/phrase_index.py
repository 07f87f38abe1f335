"""A positional inverted index, with phrase and proximity search, in built-in functions only.

The postings are stored in segments: each task sorts those of its own documents by term. So building the index takes no
shuffle, and the list of a very common word is spread over all segments.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.expressions import sanitize_text
from epilake.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_salted,
    join_skewed,
    prefilter,
)
from epilake.storage.scratch import materialize

# Every ASCII character but the letters and digits parts two words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokenize_words(text: Column | str) -> Column:
    """The words of a text, as written. A null text has none."""
    return F.array_remove(F.split(sanitize_text(text), _SEPARATORS), "")


def term_of(word: Column) -> Column:
    """The 64-bit key under which a word is indexed. It ignores the case of A-Z and of no other letter."""
    is_ascii = F.octet_length(word) == F.length(word)
    slowly = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(slowly))


def build_postings(docs: DataFrame) -> DataFrame:
    """The ``term``, ``doc_id`` and ``position`` of every word, laid out for storing. Rows without an id have none."""
    words = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(tokenize_words("text")).alias("position", "word")
    )
    return words.select(
        term_of(F.col("word")).alias("term"), "doc_id", "position"
    ).sortWithinPartitions("term")


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search stored postings for ``phrases``, each a unique ``phrase`` key with a non-empty array of ``terms``.

    Returns ``phrase``, ``doc_id``, the positions ``start`` and ``end`` (excluded) and ``distance``. A match is an
    occurrence of the phrase's rarest term from which every other term lies at most ``slop`` positions off its place.
    ``distance`` is the furthest that one is off, so 0 is the exact phrase.

    The lists of the two rarest terms are intersected first. The long lists of the others are then consulted only for
    the documents that are left.
    """
    slots = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    slots = materialize(slots, "phrase_terms")
    (postings,) = prefilter(
        [postings], materialize(slots.select("term").distinct(), "vocabulary")
    )
    candidates = materialize(
        _intersect_rarest(postings, _find_rarest_term_pairs(postings, slots), slop),
        "candidates",
    )

    place = F.col("origin") + F.col("offset")
    needed = _with_positions(
        join_phrase_table(candidates, slots, ["phrase"]), place, slop
    )
    (nearby,) = prefilter(
        [postings],
        materialize(candidates.select("doc_id").distinct(), "candidate_documents"),
    )
    found = needed.join(nearby, ["doc_id", "position", "term"], "left_semi")

    match = ("phrase", "doc_id", "origin", "length")
    nearest = F.min(
        F.struct(F.abs(F.col("position") - place).alias("off"), "position")
    ).alias("nearest")
    terms = found.groupBy(*match, "offset").agg(nearest)
    extent = F.min("nearest.position").alias("start"), (
        F.max("nearest.position") + 1
    ).alias("end")
    matches = terms.groupBy(*match).agg(
        F.count("*").alias("n_found"), *extent, F.max("nearest.off").alias("distance")
    )
    return matches.filter("n_found = length").select(
        "phrase", "doc_id", "start", "end", "distance"
    )


def join_phrase_table(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a stored table that grows only with the phrases: by broadcast if it is counted small, else with salts."""
    if stored.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(stored), list(keys))
    return join_salted(rows, stored, keys)


def _find_rarest_term_pairs(postings: DataFrame, slots: DataFrame) -> DataFrame:
    """Each phrase's rarest ``term`` at ``offset``, and its ``second`` rarest ``gap`` further on.

    A single term is its own second. Phrases with a term that the corpus lacks are dropped.
    """
    counted = join_skewed(slots, postings.groupBy("term").count(), ["term"], "left")
    by_rarity = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = counted.withColumns(
        {
            "rank": F.row_number().over(by_rarity),
            "second": F.coalesce(F.lead("term").over(by_rarity), "term"),
            "gap": F.coalesce(F.lead("offset").over(by_rarity), "offset")
            - F.col("offset"),
        }
    )
    rarest = ranked.filter("rank = 1 AND count IS NOT NULL").select(
        "phrase", "offset", "term", "second", "gap"
    )
    return materialize(rarest, "rarest_terms")


def _intersect_rarest(postings: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """The ``doc_id`` and ``origin`` at which a ``phrase`` would start, wherever its two rarest terms fit."""
    # Overlapping windows of a text mostly share their rarest pair, which is then looked up once for all of them.
    pair = ["term", "second", "gap"]
    pairs = materialize(rarest.select(*pair).distinct(), "term_pairs")
    anchors = join_phrase_table(
        postings.withColumnRenamed("position", "anchor"), pairs, ["term"]
    )
    (seconds,) = prefilter(
        [postings.withColumnRenamed("term", "second")], pairs.select("second")
    )
    expected = _with_positions(anchors, F.col("anchor") + F.col("gap"), slop)
    fitting = (
        expected.join(seconds, ["doc_id", "position", "second"], "left_semi")
        .drop("position")
        .distinct()
    )
    return join_phrase_table(fitting, rarest, pair).selectExpr(
        "phrase", "doc_id", "anchor - offset AS origin"
    )


def _with_positions(rows: DataFrame, place: Column, slop: int) -> DataFrame:
    return rows.withColumn(
        "position", F.explode(F.sequence(place - slop, place + slop)) if slop else place
    )
