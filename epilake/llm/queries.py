"""Queries that run each corpus operator on a folder of tables with standard parameters and return auditable results.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm import pivot_search, secret_scan
from epilake.llm.decontamination import contamination_report
from epilake.llm.line_dedup import delete_repeated_runs
from epilake.llm.near_dedup import OddMinHash, find_near_duplicate_clusters
from epilake.llm.packing import pack_sequences
from epilake.llm.quality import score_quality, train_quality
from epilake.llm.token_store import read_tokens, write_tokens
from epilake.llm.tokenizing import Encoder, tokenizer_file
from epilake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from epilake.llm.training import draw_sample
from epilake.llm.url_filter import Rule, classify_urls
from epilake.sources.tables import TableFolder
from epilake.storage.scratch import scratch_path

# Decision threshold: both classifiers predict label 1 at or above this score.
THRESHOLD = 0.3

SITE_RULES = (
    Rule.site("allow", "com", "/"),
    Rule.site("block", "example.com", "/en/"),
    Rule.site("allow", "www.example.com", "/en/"),
    Rule.site("block", "net", "/es/"),
    Rule.site("block", "net", "/fr/"),
)

# Maps each label to (number of folds, fold held out from training).
_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets are at least 80% similar, and flag the one to keep in each cluster."""
    return find_near_duplicate_clusters(
        TableFolder(spark, data_dir).read("documents"), OddMinHash(shingle_words=2)
    )


def token_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and checksum each document's token ids."""
    location = location or scratch_path(spark, "tokens")
    encoder = Encoder(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    write_tokens(TableFolder(spark, data_dir).read("documents"), encoder, location)
    return read_tokens(spark, location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each piece."""
    return packed_pieces(TableFolder(spark, data_dir).read("documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a fifth of the labels held out, then score every document."""
    tables = TableFolder(spark, data_dir)
    docs = tables.read("documents")
    train_labels = tables.read("labels").filter(~_is_held_out("quality"))
    return _select_predictions(
        score_quality(docs, train_quality(draw_sample(docs, train_labels, "quality"))),
        "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    tables = TableFolder(spark, data_dir)
    return _select_predictions(
        score_toxicity(tables.read("documents"), toxicity_model(tables)), "toxic"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts per kind and a hash of known-pattern spans."""
    docs = TableFolder(spark, data_dir).read("documents")
    scanned_df = secret_scan.find_secrets(
        docs,
        secret_scan.train_randomness_model(secret_scan.generate_training_samples(docs)),
    )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secrets", lambda span: span.kind != secret_scan.RANDOM)
    return scanned_df.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.KNOWN_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and the items it approximately matches."""
    tables = TableFolder(spark, data_dir)
    report = contamination_report(
        tables.read("documents"), tables.read("benchmark"), slop=1
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest site rule that matches its unresolved host and path."""
    classified_df = classify_urls(
        TableFolder(spark, data_dir).read("pages"), SITE_RULES, resolve=False
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = pivot_search.to_fixed_point(
        TableFolder(spark, data_dir).read("embeddings")
    )
    return pivot_search.top_k(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each text with its deleted line numbers."""
    deduped_df = delete_repeated_runs(
        TableFolder(spark, data_dir).read("documents").select("doc_id", "text")
    )
    return deduped_df.withColumn(
        "n_deleted_lines", F.size("deleted_lines").cast("long")
    )


def toxicity_model(tables: TableFolder) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the held-out fold."""
    train_labels = tables.read("labels").filter(~_is_held_out("toxic"))
    return train_toxicity(draw_sample(tables.read("documents"), train_labels, "toxic"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum of its token ids in the packed sequence."""
    sequences = pack_sequences(
        docs, Encoder(docs.sparkSession, tokenizer_file("word_bpe_49k.json"), end_id=1)
    )

    def add_checksum(piece: Column) -> Column:
        first_byte = (4 * piece["offset"] + 1).cast("int")
        n_bytes = (4 * piece["length"]).cast("int")
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("token_ids", first_byte, n_bytes))
        )

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", add_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out(label: str) -> Column:
    n_folds, fold = _FOLDS[label]
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(scored_df: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(label).alias("held_out"), "score", predicted
    )
