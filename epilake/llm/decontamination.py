"""Detect benchmark contamination in training documents by searching a positional index for each item's n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.expressions import let
from epilake.llm.phrase_index import (
    find_phrases,
    join_phrase_table,
    build_postings,
    term_of,
    tokenize_words,
)
from epilake.operators.joins import broadcast_if_small
from epilake.storage.scratch import materialize

WINDOW_WORDS = 10


def index_documents(docs: DataFrame) -> DataFrame:
    """Materialise document postings in scratch storage. For a persistent index, write ``build_postings`` to Parquet."""
    return materialize(build_postings(docs), "postings")


def benchmark_matches(
    postings: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find all matches of the n-grams in each item's ``text``, returning ``item_id`` and the ``find_phrases`` columns.

    An item shorter than ``window_words`` yields one n-gram; a null or wordless one yields none. Duplicates count once.
    """

    def build_ngrams(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, window_words))

    terms = F.explode(
        let(F.transform(tokenize_words("text"), term_of), build_ngrams)
    ).alias("terms")
    ngrams = (
        benchmark.select("item_id", terms)
        .filter("size(terms) > 0")
        .withColumn("phrase", F.xxhash64("terms"))
    )
    matches = find_phrases(postings, ngrams.select("phrase", "terms").distinct(), slop)
    phrase_items = materialize(
        ngrams.select("phrase", "item_id").distinct(), "phrase_items"
    )
    return join_phrase_table(matches, phrase_items, ["phrase"]).drop("phrase")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``near_items`` and ``contaminated`` for each row.

    ``n_hit`` counts the words covered by any exact n-gram match in the text, and ``items`` holds the sorted IDs of
    the benchmark items with an exact match. ``near_items`` holds those that match only within ``slop``.

    Null or empty text has zero words. Rows with a null ID are dropped. Rows with the same ID are indexed as one
    document and share its result. Items with a null ID count toward ``n_hit`` but are not listed. Other columns are
    ignored. Empty input returns no rows, and an empty benchmark produces no hits.
    """
    postings = index_documents(docs)
    is_exact = F.col("distance") == 0
    positions = F.collect_set(F.when(is_exact, F.sequence("start", F.col("end") - 1)))
    exact_items = F.collect_set(F.when(is_exact, F.col("item_id")))
    hits = benchmark_matches(postings, benchmark, window_words, slop).groupBy("doc_id")
    hits = hits.agg(
        F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
        F.sort_array(exact_items).alias("items"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    word_counts = postings.groupBy("doc_id").agg(
        (F.max("position") + 1).alias("n_words")
    )
    report = (
        docs.select("doc_id")
        .dropna()
        .join(word_counts, "doc_id", "left")
        .join(hits, "doc_id", "left")
    )
    count_cols = [
        F.coalesce(name, F.lit(0)).cast("long").alias(name)
        for name in ("n_words", "n_hit")
    ]
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("items", "near_items")
    ]
    return report.select("doc_id", *count_cols, *array_cols).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match a benchmark n-gram. Rows with a null ID cannot be checked and are also dropped."""
    matches = benchmark_matches(index_documents(docs), benchmark, window_words, slop)
    matched_ids = broadcast_if_small(
        materialize(matches.select("doc_id").distinct(), "contaminated")
    )
    return docs.filter("doc_id IS NOT NULL").join(
        matched_ids, docs["doc_id"] == matched_ids["doc_id"], "left_anti"
    )
